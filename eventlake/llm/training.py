"""Bounded training samples, and models fitted by one task over such a sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Drawn above the wanted size so that the final cut has enough rows.
_MARGIN = 1.2


def drawn_rows(rows: DataFrame, by: list[str], size: int) -> DataFrame:
    """At most ``size`` of ``rows``, chosen by a hash of the columns ``by``: equal input gives an equal sample."""
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.lit("draw"), *by), F.lit(1 << 32))
    share = min(1.0, _MARGIN * size / max(total, 1) + 20 / max(total, 1))
    return rows.where(draw < F.lit(int(share * (1 << 32)))).orderBy(draw, *by).limit(size)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, size: int
) -> DataFrame:
    """(text, label) of at most ``size`` rows of ``labels`` with a document.

    Only the drawn ids are broadcast, so no document is shuffled.  Rows
    without an id or label are left out; of repeated ids one row counts.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    drawn = F.broadcast(drawn_rows(known, ["id"], size))
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(drawn, "id").dropDuplicates(["id"]).select("text", "label")


def fitted(sample: DataFrame, fit: Callable[[Iterator[dict]], bytes]) -> bytes:
    """The model that ``fit`` makes of the rows of a bounded sample, read in a fixed random order by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(row for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_pydict({"model": pa.array([model], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64(*sample.columns))
    row = ordered.mapInArrow(run, "model binary").first()
    return row[0] if row else fit(iter(()))
