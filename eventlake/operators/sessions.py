"""Event streams cut and joined along time, spread over tasks even where one key holds much of the data.

Both operators first divide time into slots as wide as the span they look
over.  What a slot has to know of its neighbours is then a single row, so a
key's events never have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(ts: str, seconds: int) -> Column:
    """Number of the slot of ``seconds`` that column ``ts`` lies in; whole numbers keep it exact."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(seconds * 1_000_000))) / (seconds * 1_000_000)).cast("bigint")


def cut_sessions(events: DataFrame, key: str, ts: str, gap: int, kind: str) -> DataFrame:
    """Longest runs of a key's ``events`` in which each comes at most ``gap`` seconds after the one before.

    Returns ``key, session_start, session_end, n_events, n_types``, the last
    counting distinct values of ``kind``.  Events of one slot are never more
    than ``gap`` apart, so only slots are put in order, not events.
    """
    slots = events.groupBy(key, time_slot(ts, gap).alias("_slot")).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n"), F.collect_set(kind).alias("_kinds")
    )
    in_order = Window.partitionBy(key).orderBy("_slot")
    pause = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(in_order))
    begins = slots.withColumn("_begins", F.when(pause > gap * 1_000_000, 1).otherwise(0))
    numbered = begins.withColumn("_session", F.sum("_begins").over(in_order))
    return numbered.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_kinds")))).cast("bigint").alias("n_types"),
    ).drop("_session")


def latest_before(events: DataFrame, marks: DataFrame, key: str, order: tuple[str, str], within: int, value: str) -> DataFrame:
    """``events`` with the ``value`` of the key's latest row of ``marks`` up to each, at most ``within`` seconds before it.

    ``order`` names the time and the column that breaks ties.  ``matched``
    tells whether there is such a row, since its value may be null.  That row
    lies in the event's own slot or is the last of the slot before.
    """
    ts, tie = order
    slot = time_slot(ts, within)
    mark = F.struct(F.col(ts).alias("at"), F.col(tie).alias("tie"), F.col(value).alias("value"))
    known = marks.select(key, slot.alias("_slot"), ts, mark.alias("_mark"))
    last = known.groupBy(key, (F.col("_slot") + 1).alias("_slot")).agg(F.max("_mark").alias("_before"))
    both = events.withColumn("_slot", slot).unionByName(known, allowMissingColumns=True).withColumn("_is_event", F.col("_mark").isNull())
    # A row of marks at the very time of an event counts as before it.
    so_far = Window.partitionBy(key, "_slot").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_mark", F.max("_mark").over(so_far)).where("_is_event").join(last, [key, "_slot"], "left")
    latest = F.coalesce("_mark", "_before")
    near = F.unix_micros(ts) - F.unix_micros(latest["at"]) <= within * 1_000_000
    return found.select(*events.columns, F.coalesce(near, F.lit(False)).alias("matched"), F.when(near, latest["value"]).alias(value))
