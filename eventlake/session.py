"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC instants and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "eventlake",
    driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    every task; it only applies when this call starts the JVM, like
    ``checkpoint_dir``, the folder shared by all executors for checkpoints.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, as named in ``spark.checkpoint.dir``.

    It must be shared by the driver and all executors, so there is no
    local default: sessions without the setting get an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured
