"""Synthetic load queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans.context import Tables
from eventlake.sources.generate import generate_batch


def generate_events(
    spark: SparkSession,
    tables_dir: str,
    event_type: str = "match_end",
    n: int = 100_000,
    qps: int = 1000,
    seed: int = 0,
    start: str = "2026-03-15T00:00:00Z",
) -> DataFrame:
    """``n`` messages of ``event_type`` at ``qps`` per second, fitting the type's stored schema."""
    t = Tables(spark, tables_dir)
    df = generate_batch(spark, t.fields, event_type, n, qps, seed, start)
    return df.select("message_id", "publish_ts", "event_type", "payload")


def generate_drift(
    spark: SparkSession,
    tables_dir: str,
    event_type: str = "client_crash",
    n: int = 100_000,
    qps: int = 1000,
    seed: int = 0,
    start: str = "2026-03-15T00:00:00Z",
    drift_rate: float = 0.1,
) -> DataFrame:
    """Like :func:`generate_events`, with ``drift_rate`` of messages carrying State or ZipCode."""
    t = Tables(spark, tables_dir)
    df = generate_batch(spark, t.fields, event_type, n, qps, seed, start, drift_rate)
    return df.select("message_id", "publish_ts", "event_type", "attributes", "payload")
