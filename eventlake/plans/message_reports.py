"""Message-level queries: types, parsing, value classes and stream statistics.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame; nothing is collected.  All of them start from the
deduplicated message frame (one row per message id) unless they describe
deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.attributes import first_attribute
from eventlake.functions.classify import RECORD_TEXT, is_numeric_text, iso_instant
from eventlake.functions.jsontext import json_container_kind, parse_object
from eventlake.functions.pyjson import lenient_container_kind
from eventlake.functions.text import trim_ascii_ws, trim_json_ws
from eventlake.operators.messages import INVALID_JSON, distinct_messages, present, usable, with_delivery_counts
from eventlake.operators.pseudonyms import player_ids, pseudonymised
from eventlake.plans.context import Tables

#: Unicode white space at either end of a text.
PADDED = r"(?U)^\s|\s$"


def extract_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type and type error of each message, with its payload decoded as UTF-8."""
    frame = Tables(spark, tables_dir).frame(cells=False)
    return frame.select("message_id", "event_type", F.col("type_error").alias("error_code"), "payload_text")


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload is exactly one JSON object, its key count and the error."""
    frame = Tables(spark, tables_dir).frame(cells=False)
    return frame.select(
        "message_id",
        "is_object",
        F.col("n_keys").cast("int").alias("n_keys"),
        F.when(~F.col("is_object"), F.lit(INVALID_JSON)).alias("error_code"),
    )


def pseudonymise_messages(spark: SparkSession, tables_dir: str, salt: str = "share-1") -> DataFrame:
    """All messages with stable pseudonyms for player ids, so that they can be shared without naming players."""
    messages = distinct_messages(Tables(spark, tables_dir).envelopes)
    return messages.select(
        "message_id", "publish_ts", pseudonymised(F.col("payload"), salt).alias("payload"), F.size(player_ids(F.col("payload"))).alias("n_replaced")
    )


def json_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload is one JSON object or array (repeated keys allowed)."""
    t = Tables(spark, tables_dir)
    df = distinct_messages(t.envelopes)
    trimmed = trim_json_ws(F.make_valid_utf8(F.col("payload").cast("string")))
    df = df.select("message_id", trimmed.alias("_t"))
    df = df.withColumn("_v", parse_object(F.col("_t")))
    jvm_kind = json_container_kind(F.col("_t"), F.col("_v"))
    # Only texts the variant parser refused but that open like a container go to Python.
    doubtful = F.col("_v").isNull() & (F.col("_t").startswith("{") | F.col("_t").startswith("["))
    kind = F.coalesce(jvm_kind, lenient_container_kind(F.when(doubtful, F.col("_t"))))
    return df.select("message_id", kind.isNotNull().alias("json_valid"), kind.alias("kind"))


def explode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level key of every valid payload, with its JSON kind."""
    frame = Tables(spark, tables_dir).frame()
    cells = frame.filter("is_object").select("message_id", F.explode("cells").alias("c"))
    return cells.select(
        "message_id",
        F.col("c.name").alias("field_name"),
        F.col("c.kind").alias("json_kind"),
        F.col("c.text").alias("string_value"),
        F.col("c.n_sub").cast("int").alias("n_subfields"),
    )


def attributes_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message attributes as ordered key/value rows."""
    df = distinct_messages(Tables(spark, tables_dir).envelopes)
    rows = df.select("message_id", F.posexplode("attributes").alias("_pos", "_a"))
    return rows.select(
        "message_id", (F.col("_pos") + 1).cast("int").alias("pos"), F.col("_a.key").alias("key"), F.col("_a.value").alias("value")
    )


def classify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse class of every present top-level value."""
    frame = Tables(spark, tables_dir).frame().filter("is_object")
    cells = frame.select("message_id", F.explode(present(F.col("cells"))).alias("c"))
    return cells.select("message_id", F.col("c.name").alias("field_name"), F.col("c.cls").alias("class"))


def classify_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every present subfield of a record value (one level deep)."""
    frame = Tables(spark, tables_dir).frame().filter("is_object")
    records = frame.select(
        "message_id", F.explode(F.filter(present(F.col("cells")), lambda c: c["cls"] == "RECORD")).alias("c")
    )
    subs = records.select("message_id", F.col("c.name").alias("parent"), F.explode(present(F.col("c.subs"))).alias("s"))
    return subs.select("message_id", "parent", F.col("s.name").alias("field_name"), F.col("s.cls").alias("class"))


def _string_values(frame: DataFrame) -> DataFrame:
    """Every JSON string at the top level or directly inside a top-level object."""
    cells = frame.filter("is_object").select(F.col("cells"))
    top = F.transform(F.filter(F.col("cells"), lambda c: c["kind"] == "string"), lambda c: c["text"])
    subs = F.flatten(
        F.transform(
            F.filter(F.col("cells"), lambda c: c["subs"].isNotNull()),
            lambda c: F.transform(F.filter(c["subs"], lambda s: s["kind"] == "string"), lambda s: s["text"]),
        )
    )
    return cells.select(F.explode(F.concat(top, subs)).alias("value"))


def detect_numeric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payload strings and whether each reads as a decimal number."""
    values = _string_values(Tables(spark, tables_dir).frame())
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_values"))
    return counted.select("value", is_numeric_text(F.col("value")).alias("is_numeric"), "n_values")


def detect_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-numeric payload strings: ISO date/instant or not, and the instant."""
    values = _string_values(Tables(spark, tables_dir).frame()).distinct()
    values = values.filter(~is_numeric_text(F.col("value")))
    instant = iso_instant(F.col("value"))
    return values.select("value", instant.isNotNull().alias("is_timestamp"), instant.alias("instant"))


def detect_record_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level object and string values: a record by structure, and by the old text rule."""
    frame = Tables(spark, tables_dir).frame().filter("is_object")
    cells = frame.select(
        "message_id", F.explode(F.filter("cells", lambda c: c["kind"].isin("object", "string"))).alias("c")
    )
    return cells.select(
        "message_id",
        F.col("c.name").alias("field_name"),
        ((F.col("c.kind") == "object") & (F.col("c.n_sub") > 0)).alias("is_record"),
        F.coalesce(F.col("c.text").rlike(RECORD_TEXT), F.lit(False)).alias("is_record_by_text"),
        F.col("c.n_sub").cast("int").alias("n_subfields"),
    )


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message with how many times it was delivered."""
    df = with_delivery_counts(Tables(spark, tables_dir).envelopes)
    return df.select(
        "message_id", "publish_ts", "payload", F.size("attributes").cast("int").alias("n_attributes"), "n_deliveries"
    )


def top_string(name: str):
    """The decoded value of top-level key ``name`` when it is a non-empty JSON string."""
    cell = F.get(F.filter("cells", lambda c: c["name"] == name), 0)
    return F.when((cell["kind"] == "string") & (cell["text"] != ""), cell["text"])


def resend_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events published more than once under different message ids."""
    frame = usable(Tables(spark, tables_dir).frame())
    df = frame.select("event_type", top_string("EventId").alias("event_id"), "message_id", "publish_ts", "payload")
    df = df.filter(F.col("event_id").isNotNull())
    grouped = df.groupBy("event_type", "event_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min_by("message_id", F.struct("publish_ts", "message_id")).alias("first_message_id"),
        ((F.unix_micros(F.max("publish_ts")) - F.unix_micros(F.min("publish_ts"))) / 1e6).alias("span_seconds"),
        (F.min("payload") == F.max("payload")).alias("identical_payloads"),
    )
    return grouped.filter(F.col("n_messages") >= 2).select(
        "event_type", "event_id", "n_messages", "first_message_id", "span_seconds", "identical_payloads"
    )


def attribute_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute keys with their value spread, nulls, repeats and padded values."""
    df = distinct_messages(Tables(spark, tables_dir).envelopes)
    attrs = df.select("message_id", F.explode("attributes").alias("a")).select(
        "message_id", F.col("a.key").alias("key"), F.col("a.value").alias("value")
    )
    per_message = attrs.groupBy("message_id", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("value").isNull().cast("int")).alias("has_null"),
        F.max(F.coalesce(F.col("value").rlike(PADDED), F.lit(False)).cast("int")).alias("has_padded"),
    )
    per_key = per_message.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("has_null").cast("bigint").alias("n_null_values"),
        F.sum((F.col("n") >= 2).cast("int")).cast("bigint").alias("n_repeated"),
        F.sum("has_padded").cast("bigint").alias("n_padded"),
    )
    distinct_values = (
        attrs.filter(F.col("value").isNotNull())
        .select("key", "value")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_distinct_values"))
    )
    out = per_key.join(distinct_values, "key", "left")
    return out.select(
        "key",
        "n_messages",
        F.coalesce("n_distinct_values", F.lit(0)).cast("bigint").alias("n_distinct_values"),
        "n_null_values",
        "n_repeated",
        "n_padded",
    )


def case_variant_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type spellings that differ only by case or surrounding white space."""
    df = distinct_messages(Tables(spark, tables_dir).envelopes)
    raw = df.select(first_attribute(F.col("attributes"), "event_type").alias("raw_type")).filter(
        F.col("raw_type").isNotNull()
    )
    canonical = F.lower(F.regexp_replace("raw_type", r"(?U)^\s+|\s+$", ""))
    per_raw = raw.groupBy("raw_type").agg(F.count(F.lit(1)).alias("n_messages")).withColumn("canonical", canonical)
    variants = per_raw.groupBy("canonical").agg(F.count(F.lit(1)).alias("n_variants"))
    out = per_raw.join(variants.filter(F.col("n_variants") >= 2), "canonical")
    return out.select("raw_type", "canonical", "n_messages", "n_variants")


def _players(t: Tables) -> DataFrame:
    frame = usable(t.frame())
    return frame.select("message_id", "event_type", "publish_ts", top_string("PlayerId").alias("player_id")).filter(
        F.col("player_id").isNotNull()
    )


def approx_distinct_players(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct players per day and event type, from mergeable HLL sketches.

    A sketch with ``2**lg_config_k`` buckets keeps exact coupon lists for small
    groups and about 0.8% relative error for large ones, and partial sketches
    merge map-side, so hot players or types do not concentrate work.
    """
    df = _players(Tables(spark, tables_dir))
    return df.groupBy(F.to_date("publish_ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).alias("approx_players"),
    )


def top_players(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` players with the most messages, with their share of all messages."""
    df = _players(Tables(spark, tables_dir))
    total = df.select(F.count(F.lit(1))).scalar()
    per_player = df.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("event_type").alias("n_types")
    )
    top = per_player.orderBy(F.desc("n_messages"), F.asc("player_id")).limit(k)
    from pyspark.sql.window import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_messages"), F.asc("player_id"))))
    return ranked.select(
        F.col("rank").cast("int"), "player_id", "n_messages", "n_types", (F.col("n_messages") / total).alias("share")
    )


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between the payload's event time and publish time, per event type."""
    frame = usable(Tables(spark, tables_dir).frame())
    cell = F.get(F.filter("cells", lambda c: c["name"] == "Timestamp"), 0)
    event_time = F.when(cell["cls"] == "TIMESTAMP", iso_instant(cell["text"]))
    df = frame.select("event_type", "publish_ts", event_time.alias("event_time"))
    lateness = (F.unix_micros("publish_ts") - F.unix_micros("event_time")) / 1e6
    df = df.withColumn("lateness", lateness)
    return df.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("event_time").alias("n_with_time"),
        F.count(F.when(F.col("lateness") > 3600, 1)).alias("n_late_1h"),
        F.count(F.when(F.col("lateness") < 0, 1)).alias("n_ahead"),
        F.max("lateness").alias("max_lateness_s"),
    )


def peak_rate_seconds(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest publish seconds by deliveries."""
    env = Tables(spark, tables_dir).envelopes
    per_second = env.groupBy(F.date_trunc("second", "publish_ts").alias("second_start")).agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.countDistinct("message_id").alias("n_messages")
    )
    top = per_second.orderBy(F.desc("n_deliveries"), F.asc("second_start")).limit(k)
    from pyspark.sql.window import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_deliveries"), F.asc("second_start"))))
    return ranked.select(F.col("rank").cast("int"), "second_start", "n_deliveries", "n_messages")


def payload_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate payload-size quantiles per event type (rank error at most 1/accuracy)."""
    frame = Tables(spark, tables_dir).frame(cells=False)
    df = frame.select("event_type", F.octet_length("payload").cast("bigint").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_messages"), F.max("size").alias("max_bytes"), q.alias("q"))
    return out.select(
        "event_type", "n_messages", "max_bytes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def type_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and distinct messages per publish minute and event type."""
    env = Tables(spark, tables_dir).envelopes
    trimmed = trim_ascii_ws(first_attribute(F.col("attributes"), "event_type"))
    df = env.select(
        F.date_trunc("minute", "publish_ts").alias("minute"), F.when(trimmed != "", trimmed).alias("event_type"), "message_id"
    )
    return df.groupBy("minute", "event_type").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.countDistinct("message_id").alias("n_messages")
    )


def parse_failures(frame: DataFrame) -> DataFrame:
    """Messages failing before any schema check, with their error code."""
    error = F.coalesce(F.col("type_error"), F.when(~F.col("is_object"), F.lit(INVALID_JSON)))
    return frame.withColumn("error_code", error).filter(F.col("error_code").isNotNull())


def parse_failures_per_window(spark: SparkSession, tables_dir: str, width: str = "10 minutes") -> DataFrame:
    """Pre-schema failures per 10-minute publish window and error code."""
    failures = parse_failures(Tables(spark, tables_dir).frame(cells=False))
    out = failures.groupBy(F.window("publish_ts", width).alias("w"), "error_code").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("event_type").alias("n_types")
    )
    return out.select(F.col("w.start").alias("window_start"), "error_code", "n_messages", "n_types")



#: One row per message with its delivery count.
DEDUPE_REDELIVERIES_SQL = """
SELECT message_id, any_value(publish_ts) AS publish_ts, any_value(payload) AS payload,
       CAST(len(any_value(attributes)) AS INTEGER) AS n_attributes, count(*) AS n_deliveries
FROM envelopes GROUP BY message_id
"""

#: Message attributes as ordered key/value rows.
ATTRIBUTES_TO_ROWS_SQL = """
WITH m AS (SELECT message_id, any_value(attributes) AS attributes FROM envelopes GROUP BY message_id)
SELECT message_id, CAST(i AS INTEGER) AS pos, attributes[i].key AS key, attributes[i].value AS value
FROM m, range(1, len(attributes) + 1) t(i)
"""

#: The ten busiest publish seconds.
PEAK_RATE_SECONDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_deliveries DESC, second_start) AS INTEGER) AS rank, second_start, n_deliveries, n_messages
FROM (SELECT date_trunc('second', publish_ts) AS second_start, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages
      FROM envelopes GROUP BY 1)
ORDER BY rank LIMIT 10
"""
