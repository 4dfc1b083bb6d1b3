"""What players do: sessions, retention, the way to a purchase, daily figures and the ads that earn money.

All reports use the messages that ingest accepts and that name a player.
One player may hold a large part of them (load tests do), so each report
reduces a player's messages before it puts them in order.
"""

from __future__ import annotations

import string

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.text import trim_ascii_ws
from eventlake.operators.messages import fence
from eventlake.operators.sessions import cut_sessions, latest_before
from eventlake.plans.context import Tables
from eventlake.plans.ingest import ingest_outcome

#: The way from login to a purchase.
PURCHASE_STEPS = ("player_login", "store_view", "item_purchase")


def text_field(name: str) -> Column:
    """A top-level field's text; null where it is absent or no JSON string."""
    value = F.try_variant_get("document", f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("document", f"$.{name}", "string"))


def player_messages(spark: SparkSession, tables_dir: str, *fields: Column) -> DataFrame:
    """``message_id, publish_ts, event_type, player_id`` and ``fields`` of accepted messages with a player."""
    t = Tables(spark, tables_dir)
    accepted = ingest_outcome(t.envelopes, t.fields).outcome.where(F.col("error_code").isNull())
    read = accepted.select("message_id", "publish_ts", "event_type", text_field("PlayerId").alias("player_id"), *fields)
    return fence(read, "players").where(F.col("player_id") != "")


def first_sent(messages: DataFrame) -> DataFrame:
    """One row per event: the earliest of the messages that share its type and ``event_id``.

    A message without an event id is an event of its own.
    """
    own = F.when(F.coalesce("event_id", F.lit("")) == "", F.col("message_id"))
    columns = F.struct("publish_ts", "message_id", *[name for name in messages.columns if name not in ("publish_ts", "message_id")])
    first = messages.groupBy("event_type", "event_id", own.alias("own")).agg(F.min_by(columns, F.struct("publish_ts", "message_id")).alias("first"))
    return first.select("first.*")


def player_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Play sessions: a player's messages with pauses of at most ``gap`` seconds."""
    return cut_sessions(player_messages(spark, tables_dir), "player_id", "publish_ts", gap, "event_type")


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first appearance, how many of its players are active on each later day."""
    days = player_messages(spark, tables_dir).select("player_id", F.to_date("publish_ts").alias("day")).distinct()
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("player_id")))
    active = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("n_players"))
    # Everybody is active on the day they first appear.
    size = F.max("n_players").over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size)


def player_funnel(spark: SparkSession, tables_dir: str, steps: tuple[str, ...] = PURCHASE_STEPS) -> DataFrame:
    """How many players take each of ``steps``, one after the other."""
    at = F.struct("publish_ts", "message_id").alias("at")
    messages = player_messages(spark, tables_dir).where(F.col("event_type").isin(*steps)).select("player_id", "event_type", at)
    messages = messages.persist(StorageLevel.MEMORY_AND_DISK)
    reached, counts = None, None
    for number, name in enumerate(steps, 1):
        taken = messages.where(F.col("event_type") == name)
        if reached is not None:
            taken = taken.join(reached, "player_id").where(F.col("at") > F.col("since"))
        reached = taken.groupBy("player_id").agg(F.min("at").alias("since"))
        count = reached.agg(F.lit(number).alias("step"), F.lit(name).alias("event_type"), F.count(F.lit(1)).alias("n_players"))
        counts = count if counts is None else counts.unionByName(count)
    # One row per step.
    entered = F.first("n_players").over(Window.orderBy("step"))
    return counts.withColumn("share", F.try_divide(F.col("n_players").cast("double"), entered))


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, new players, matches, purchases and crashes per day and platform, and per day in total."""
    platform = F.translate(trim_ascii_ws(text_field("Platform")), string.ascii_uppercase, string.ascii_lowercase)
    events = first_sent(
        player_messages(spark, tables_dir, text_field("EventId").alias("event_id"), F.nullif(platform, F.lit("")).alias("platform"))
    )
    kinds = {"n_matches": "match_end", "n_purchases": "item_purchase", "n_crashes": "client_crash"}
    per_player = events.groupBy(F.to_date("publish_ts").alias("day"), "platform", "player_id").agg(
        *[F.count(F.when(F.col("event_type") == kind, 1)).alias(name) for name, kind in kinds.items()]
    )
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("player_id"))
    per_player = per_player.withColumn("newcomer", F.when(is_new, F.col("player_id")))
    figures = [F.count_distinct("player_id").alias("n_players"), F.count_distinct("newcomer").alias("n_new_players")]
    figures += [F.sum(name).alias(name) for name in kinds]
    by_platform = per_player.groupingSets([["day", "platform"], ["day"]], "day", "platform")
    report = by_platform.agg((F.grouping("platform") == 1).alias("is_total"), *figures)
    return report.select("day", "is_total", "platform", "n_players", "n_new_players", *kinds)


def ad_revenue(spark: SparkSession, tables_dir: str, window: int = 86400) -> DataFrame:
    """Purchases by the ad that the player clicked last, at most ``window`` seconds before."""
    value = F.try_element_at("fields", F.lit("Amount"))
    amount = F.coalesce(F.try_variant_get(value, "$", "double"), text_field("Amount").try_cast("double"))
    fields = {"event_id": text_field("EventId"), "placement": text_field("Placement"), "currency": text_field("Currency"), "amount": amount}
    messages = player_messages(spark, tables_dir, *[column.alias(name) for name, column in fields.items()])
    messages = messages.where(F.col("event_type").isin("item_purchase", "ad_click")).persist(StorageLevel.MEMORY_AND_DISK)
    purchases = first_sent(messages.where("event_type = 'item_purchase'")).drop("placement")
    clicks = messages.where("event_type = 'ad_click'")
    credited = latest_before(purchases, clicks, "player_id", ("publish_ts", "message_id"), window, "placement")
    return credited.groupBy(F.col("matched").alias("from_ad"), "placement", "currency").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("amount")
    )
