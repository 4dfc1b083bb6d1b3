"""Running a streaming query to completion over what is available, into a table.

Used by reports that are defined as "the final result of a stream": the
stream runs with ``availableNow`` (every available file, in as many
micro-batches as the source limits allow), writes through ``foreachBatch``
into a folder under the session's checkpoint root, and the folder is read
back as a batch DataFrame.  Rerunning with the same checkpoint resumes
where the last run stopped without re-reading finished input.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import checkpoint_root
from eventlake.sources.paths import path_exists
from eventlake.sources.tables import overwrite_partitions


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output and checkpoint, under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def run_complete(stream: DataFrame, folder: str, query_name: str | None = None) -> DataFrame:
    """Run an aggregating stream in complete mode; each batch replaces the output table."""
    out = os.path.join(folder, "result")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = stream.writeStream.outputMode("complete").foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    return stream.sparkSession.read.parquet(out)


def run_append(
    stream: DataFrame,
    folder: str,
    output_mode: str = "append",
    each: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Run a stream, appending ``each`` micro-batch's rows (tagged with ``batch_id``) to the output table.

    It ends when all available input is read; with ``trigger_seconds`` it polls
    for more until it is stopped.
    """
    out = os.path.join(folder, "result")
    spark: SparkSession = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch owns its partition, so a replayed batch overwrites instead of duplicating.
        overwrite_partitions(each(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")), out, "batch_id")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write)
    writer = writer.option("checkpointLocation", os.path.join(folder, "checkpoint"))
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    writer.start().awaitTermination()
    if not path_exists(spark, out):
        columns = each(spark.createDataFrame([], stream.schema)).schema
        return spark.createDataFrame([], columns.add("batch_id", "bigint"))
    return spark.read.parquet(out)
