"""Streaming sources: the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.tables import ENVELOPE_SCHEMA


def message_stream(spark: SparkSession, topic_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes appended to a topic folder, read as a stream under the fixed envelope schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_dir)
