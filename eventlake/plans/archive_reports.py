"""Raw-archive queries: building cells, key collisions and the served view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.archive import archive_cells
from eventlake.operators.messages import distinct_messages
from eventlake.plans.context import Tables


def archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as an archive cell keyed by type and publish millisecond."""
    messages = distinct_messages(Tables(spark, tables_dir).envelopes)
    return archive_cells(messages).select("message_id", "row_key", "family", "qualifier", "value")


def archive_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys shared by several distinct messages (one-cell-per-key stores lose them)."""
    cells = archive_cells(distinct_messages(Tables(spark, tables_dir).envelopes))
    out = cells.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("value").alias("n_payloads"),
        F.min("message_id").alias("first_message_id"),
    )
    return out.filter(F.col("n_messages") >= 2)


def latest_archive_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest cell per row key (ties: smallest value as unsigned bytes)."""
    cells = Tables(spark, tables_dir).read("archive_cells")
    order = F.struct((-F.unix_micros("cell_ts")).alias("k"), F.col("value").alias("v"), F.col("cell_ts").alias("t"))
    out = cells.groupBy("row_key", "family", "qualifier").agg(F.min(order).alias("_m"), F.count(F.lit(1)).alias("n_versions"))
    return out.select(
        "row_key", "family", "qualifier", F.col("_m.t").alias("cell_ts"), F.col("_m.v").alias("value"), "n_versions"
    )


#: The newest cell per row key; ties go to the smallest value.
LATEST_ARCHIVE_CELL_SQL = """
SELECT row_key, family, qualifier, cell_ts, value, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC, value ASC) AS rn,
         count(*) OVER (PARTITION BY row_key, family, qualifier) AS n_versions
  FROM archive_cells) WHERE rn = 1
"""

#: Archive keys shared by several distinct messages.
ARCHIVE_KEY_COLLISIONS_SQL = """
WITH m AS (SELECT message_id, any_value(attributes) AS attributes, any_value(publish_ts) AS publish_ts,
                  any_value(payload) AS payload FROM envelopes GROUP BY message_id),
k AS (SELECT message_id, payload,
             coalesce(list_filter(attributes, lambda a: a.key = 'event_type')[1].value, 'null') || '#' || CAST(epoch_ms(publish_ts) AS VARCHAR) AS row_key
      FROM m)
SELECT row_key, count(*) AS n_messages, count(DISTINCT payload) AS n_payloads, min(message_id) AS first_message_id
FROM k GROUP BY row_key HAVING count(*) >= 2
"""
