"""Readers for the event warehouse's tables, each under a fixed schema, and the writer of partitioned ones.

Reading with a declared schema (rather than inferring) keeps every job's plan
stable when files of different ages sit side by side, and lets Parquet prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTRIBUTES = "array<struct<key:string,value:string>>"

#: The message envelope: id, publish time, ordered attributes and raw payload bytes.
ENVELOPE_SCHEMA = f"message_id string, publish_ts timestamp, attributes {ATTRIBUTES}, payload binary"

SCHEMAS = {
    "envelopes": ENVELOPE_SCHEMA,
    "import_lines": "file_path string, modified_ts timestamp, line_no bigint, line binary",
    "table_catalog": "table_name string, dataset string, created_ts timestamp, modified_ts timestamp",
    "table_fields": "table_name string, parent string, field_name string, field_type string, version int, added_ts timestamp",
    "staged_rows": (
        f"staging_table string, message_id string, publish_ts timestamp, attributes {ATTRIBUTES}, "
        "payload binary, written_at timestamp, batch_id bigint"
    ),
    "dead_letters": (
        f"timestamp timestamp, payloadString string, payloadBytes binary, attributes {ATTRIBUTES}, "
        "errorMessage string, stacktrace string"
    ),
    "archive_cells": "row_key string, family string, qualifier string, value binary, cell_ts timestamp",
}

#: Short type codes some staging schemas carry, and the warehouse type each stands for.
TYPE_ALIASES = {"s": "STRING", "n": "FLOAT"}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table, which is one file or a folder of part files."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the warehouse tables under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` in partitions by ``columns``, replacing only those partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def normalize_field_types(fields: DataFrame) -> DataFrame:
    """Map short type codes to warehouse type names; other types pass unchanged."""
    col = F.col("field_type")
    for code, name in TYPE_ALIASES.items():
        col = F.when(F.col("field_type") == code, F.lit(name)).otherwise(col)
    return fields.withColumn("field_type", col)


def read_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored schemas (field table) exactly as stored."""
    return read_table(spark, tables_dir, "table_fields")
