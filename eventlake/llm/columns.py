"""Helpers shared by the text operators: functions over Arrow batches, checked broadcasts, blocks of turns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows of a few short columns that are sent to every executor.
BROADCAST_ROWS = 200_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, worked out once and counted: to be broadcast up to ``BROADCAST_ROWS``, else joined by a shuffle.

    For rows of a few short columns; needs a checkpoint folder.
    """
    kept = rows.checkpoint()
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def turn_block(turn: str, size: int) -> Column:
    """The number of the block of ``size`` turn numbers that a turn is in; turns below 0 or without a number are in 0."""
    return F.greatest(F.floor(F.col(turn) / size), F.lit(0)).cast("bigint")


def batch_function(
    spark: SparkSession, shared: Any, work: Callable[[Any, list], list], kind: str, arrow: pa.DataType
) -> Callable[[Column], Column]:
    """A column function that maps each batch of values by ``work(shared, values)``.

    ``shared`` travels to the tasks once, by broadcast, so its size must be
    bounded; ``kind`` and ``arrow`` name the same result type for Spark and Arrow.
    """
    sent = spark.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(work(sent.value, batch.to_pylist()), arrow)

    # arrow_udf tells its kinds apart by real types, which postponed annotations hide.
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)
