"""Dead-letter table queries: rendered times and a daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.attributes import has_attribute
from eventlake.operators.deadletter import format_error_timestamp as render_time
from eventlake.plans.context import Tables


def format_error_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dead letter's time as UTC text with microseconds."""
    dl = Tables(spark, tables_dir).read("dead_letters")
    return dl.select("timestamp", render_time(F.col("timestamp")).alias("timestamp_text"))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per UTC day and error kind (digits folded to '#')."""
    dl = Tables(spark, tables_dir).read("dead_letters")
    kind = F.coalesce(F.regexp_replace("errorMessage", "[0-9]+", "#"), F.lit("(none)"))
    return dl.groupBy(F.to_date("timestamp").alias("day"), kind.alias("error_kind")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("payloadBytes").alias("n_distinct_payloads"),
        F.count(F.when(~has_attribute(F.col("attributes"), "event_type"), 1)).alias("n_without_type"),
        F.count("stacktrace").alias("n_with_trace"),
    )


#: Dead letters per UTC day and error kind.
DEAD_LETTER_SUMMARY_SQL = """
SELECT CAST(timestamp AS DATE) AS day,
       coalesce(regexp_replace(errorMessage, '[0-9]+', '#', 'g'), '(none)') AS error_kind,
       count(*) AS n_rows, count(DISTINCT payloadBytes) AS n_distinct_payloads,
       count(*) FILTER (WHERE NOT list_contains(list_transform(attributes, lambda a: a.key), 'event_type')) AS n_without_type,
       count(stacktrace) AS n_with_trace
FROM dead_letters GROUP BY ALL
"""

#: Dead-letter times rendered as UTC text with microseconds.
FORMAT_ERROR_TIMESTAMP_SQL = """
SELECT timestamp, strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS timestamp_text FROM dead_letters
"""
