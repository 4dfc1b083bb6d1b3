"""Messages grouped by shape, so that a schema is tested, and widened, once for each shape.

A shape holds the names and classes of a payload's present values.  Schemas
look at nothing else, and clients send few shapes however many messages they
send.  Where every message is different, there are as many shapes as messages,
and their verdicts are joined back by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.shapes import object_shape
from eventlake.operators.messages import fence

#: Tables of up to this many shapes are broadcast back to the messages.
BROADCAST_MAX_SHAPES = 50_000


def with_shape(decoded: DataFrame) -> DataFrame:
    """Put ``cells`` with only ``name``, ``cls`` and ``subs`` of present values in place of the parsed columns."""
    shape = object_shape(F.when(F.col("is_object"), F.col("payload_text")))
    return fence(decoded.withColumn("cells", shape).drop("document", "fields", "n_keys", "payload_text"), "shaped")


def by_shape(frame: DataFrame, *keys: str) -> DataFrame:
    """One row per event type, ``keys`` and ``cells``, with ``n_messages`` and the id and time of the earliest message.

    The rows are a message frame themselves.
    """
    columns = ["event_type", *keys, "type_error", "is_object", "cells"]
    # Rows are sorted for the minimum: by a number first, which is faster than by nested values.
    grouped = frame.groupBy(F.xxhash64("event_type", "cells").alias("_hash"), *columns)
    grouped = grouped.agg(F.min(F.struct("publish_ts", "message_id")).alias("_first"), F.count(F.lit(1)).alias("n_messages"))
    return grouped.select(*columns, "n_messages", "_first.*")


def join_shapes(frame: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """``frame`` with the columns of ``found``, which has one row per ``event_type`` and ``cells``; cells are dropped."""
    if found.count() <= BROADCAST_MAX_SHAPES:
        found = F.broadcast(found)
    return frame.join(found, ["event_type", "cells"], how).drop("cells")
