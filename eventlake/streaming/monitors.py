"""Running monitors over the message stream.

All are incremental aggregations whose state Spark keeps in the checkpoint,
so a restarted query neither loses nor double-counts rows.  Redeliveries
are dropped with streaming deduplication on ``message_id`` (exact, so its
state grows with distinct ids; a RocksDB state store keeps it off-heap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.attributes import first_attribute
from eventlake.functions.text import trim_ascii_ws
from eventlake.operators.conformance import conformance, drop_lookup
from eventlake.operators.messages import (
    INVALID_JSON,
    UNKNOWN_FIELD,
    decode_payload,
    explode_present_cells,
    extract_event_type,
    usable,
    with_cells,
)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Drop redeliveries whatever micro-batch they arrive in."""
    return stream.dropDuplicates(["message_id"])


def stream_frame(stream: DataFrame, fields: DataFrame, cells: bool = True) -> DataFrame:
    """Deduplicated streaming messages with type, payload validity and cells."""
    df = decode_payload(extract_event_type(first_deliveries(stream), fields))
    return with_cells(df) if cells else df


def field_profile_counts(stream: DataFrame, fields: DataFrame) -> DataFrame:
    """Running rows per (event type, parent, field, class)."""
    long = explode_present_cells(usable(stream_frame(stream, fields)), ["event_type"])
    return long.groupBy("event_type", "parent", "field_name", F.col("cls").alias("class")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _stream_event_type(stream: DataFrame) -> DataFrame:
    trimmed = trim_ascii_ws(first_attribute(F.col("attributes"), "event_type"))
    return stream.withColumn("event_type", F.when(trimmed != "", trimmed)).withColumn(
        "minute", F.date_trunc("minute", "publish_ts")
    )


def deliveries_per_minute(stream: DataFrame) -> DataFrame:
    """Running deliveries per publish minute and event type (late rows kept in their minute)."""
    return _stream_event_type(stream).groupBy("minute", "event_type").agg(F.count(F.lit(1)).alias("n_deliveries"))


def messages_per_minute(stream: DataFrame) -> DataFrame:
    """Running distinct messages per publish minute and event type."""
    return (
        _stream_event_type(first_deliveries(stream))
        .groupBy("minute", "event_type")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def parse_failure_counts(stream: DataFrame, fields: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Running counts of pre-schema failures per publish window and error code."""
    frame = stream_frame(stream, fields, cells=False)
    error = F.coalesce(F.col("type_error"), F.when(~F.col("is_object"), F.lit(INVALID_JSON)))
    failures = frame.withColumn("error_code", error).filter(F.col("error_code").isNotNull())
    out = failures.groupBy(F.window("publish_ts", width).alias("w"), "error_code").agg(
        F.count(F.lit(1)).alias("n_messages"), F.collect_set("event_type").alias("_types")
    )
    return out.select(F.col("w.start").alias("window_start"), "error_code", "n_messages", F.size("_types").cast("bigint").alias("n_types"))


def drifted_window_counts(stream: DataFrame, fields: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Drifted messages per publish-time window and type, with zero allowed lateness.

    The watermark is the largest publish time seen, so a row whose window has
    ended by then is dropped, and each count comes out once, when its window
    has ended (append mode).  A redelivery repeats its publish time, so it is
    looked for in its own window only, and ids leave the state with their window.
    """
    timed = stream.withWatermark("publish_ts", "0 seconds").withColumn("w", F.window("publish_ts", width))
    first = timed.dropDuplicates(["message_id", "w"])
    frame = with_cells(decode_payload(extract_event_type(first, fields)))
    rows = drop_lookup(conformance(usable(frame), fields)).where(F.col("status") == UNKNOWN_FIELD)
    out = rows.groupBy("w", "event_type").agg(F.count(F.lit(1)).alias("n_messages"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "n_messages")
