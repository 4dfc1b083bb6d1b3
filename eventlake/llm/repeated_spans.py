"""Cut long passages that stand anywhere else, byte for byte, out of texts.

Whether the ``LENGTH`` bytes from a position (its window) stand elsewhere
shows in a suffix array: an equal window is then a neighbour.  To keep the
suffix arrays small, positions are first gathered in runs whose windows
share their smallest inner gram, the run's anchor; equal windows have equal
anchors.

1. A run whose whole context (all its windows) stands elsewhere is decided
   by that, and a run whose anchor stands nowhere else has no repeats.
2. The contexts of the other runs, those at the edge of a shared passage,
   are brought together by anchor and suffix-sorted in blocks.
3. Where an anchor has more contexts than one block takes, the distinct
   windows of its blocks are counted across blocks as well.

Equal texts are worked on once.  Hashes have 64 bits each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlake.llm.columns import batch_function
from eventlake.llm.components import checkpointed
from eventlake.llm.suffix_groups import suffix_array

#: Length of a repeated passage, and of the grams that anchors are chosen from, in bytes.
LENGTH, GRAM = 200, 100
#: Window positions hashed at once, and bytes of contexts in one suffix array.
PIECE, BLOCK = 1 << 20, 1 << 18
#: What follows an anchor is sorted by slices of so many bytes.
SLICE = 8

_BASE = 0x9E3779B97F4A7C15
_MANY = 1 << 62
#: A run is packed as its first position, how far on its anchor starts, and its number of windows.
_BYTE, _POSITION = 8, 16
_MASK = (1 << _BYTE) - 1


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        factors = np.full(PIECE + LENGTH, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed place, anchor hash and context hash of every run of ``data``."""
    found = [_piece_runs(data[at : at + PIECE + LENGTH - 1], at) for at in range(0, len(data) - LENGTH + 1, PIECE)]
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _piece_runs(data: bytes, at: int) -> tuple[np.ndarray, ...]:
    powers, inverse = _powers()
    size = len(data)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: size - GRAM + 1])
    # The low bits hold the position, so that the smallest value of a window also tells where it is.
    position_bits = np.uint64((PIECE + LENGTH).bit_length())
    lowest = (grams >> position_bits << position_bits) | np.arange(len(grams), dtype=np.uint64)
    width, covered = LENGTH - GRAM + 1, 1
    while covered * 2 <= width:
        lowest = np.minimum(lowest[:-covered], lowest[covered:])
        covered *= 2
    if covered < width:
        lowest = np.minimum(lowest[: len(lowest) - (width - covered)], lowest[width - covered :])
    anchors = (lowest & np.uint64((1 << int(position_bits)) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    counts = np.diff(np.append(starts, len(anchors)))
    contexts = (sums[starts + counts - 1 + LENGTH] - sums[starts]) * inverse[starts]
    places = ((starts + at) << _POSITION) | ((anchors[starts] - starts) << _BYTE) | counts
    return places, grams[anchors[starts]].view(np.int64), _mixed(contexts ^ counts.astype(np.uint64)).view(np.int64)


def _all_runs(texts: DataFrame) -> DataFrame:
    """(anchor, context, key, at) per run and distinct text of a batch; ``at`` packs position, windows and repetition."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, which, copies = np.unique(batch.column(0).to_numpy(), return_index=True, return_counts=True)
            out = [[np.zeros(0, np.int64)] for _ in range(4)]
            for key, at, number in zip(keys, which, copies, strict=True):
                places, anchors, contexts = runs(batch.column(1)[int(at)].as_py())
                places = places | (_MANY if number > 1 else 0)
                for column, values in zip(out, (anchors, contexts, np.full(len(places), key), places), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in out], ["anchor", "context", "key", "at"])

    return texts.mapInArrow(find, "anchor bigint, context bigint, key bigint, at bigint")


def _shared_runs(found: DataFrame) -> DataFrame:
    """(key, at, anchor, whole, sorted): runs whose anchor stands elsewhere too; one of a copied text may come twice.

    ``whole`` runs repeat in full; ``sorted`` ones take part in a suffix array.
    """
    order = ["anchor", "context", "key", "at"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every row is judged by its neighbours, so the last row waits, and the one before it stays for comparison.
        rows, seen = [np.zeros(0, np.int64)] * 4, 0
        for batch in batches:
            rows = [np.concatenate((old, new.to_numpy())) for old, new in zip(rows, batch.columns, strict=True)]
            if len(rows[0]) > seen + 1:
                yield _judged(rows, seen, len(rows[0]) - 1)
                rows, seen = [column[-2:] for column in rows], 1
        yield _judged(rows, seen, len(rows[0]))

    ordered = found.repartition("anchor").sortWithinPartitions(*order)
    return ordered.mapInArrow(judge, "key bigint, at bigint, anchor bigint, whole boolean, sorted boolean")


def _judged(rows: list[np.ndarray], first: int, last: int) -> pa.RecordBatch:
    anchor, context, key, at = rows
    same_anchor = anchor[1:] == anchor[:-1]
    same_context = same_anchor & (context[1:] == context[:-1])
    same_place = same_context & (key[1:] == key[:-1]) & (at[1:] | _MANY == at[:-1] | _MANY)
    edge = np.zeros(1, bool)

    def beside(pairs: np.ndarray) -> np.ndarray:
        return np.concatenate((edge, pairs)) | np.concatenate((pairs, edge)) if len(anchor) else edge[:0]

    whole = beside(same_context) | (at & _MANY > 0)
    other_context = beside(same_anchor & ~same_context)
    new = ~np.concatenate((edge, same_place)) if len(anchor) else edge[:0]
    # Copies of a text found apart repeat its rows; the one beside another context brings the context to the suffix array.
    use = np.flatnonzero(((whole & new) | other_context)[first:last]) + first
    columns = [key[use], at[use] & ~_MANY, anchor[use], whole[use], other_context[use]]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["key", "at", "anchor", "whole", "sorted"])


def _symbols(rows: list[dict]) -> tuple[list[int], list[int]]:
    """All contexts as one sequence of symbols, and where each begins.

    Equal windows have equal anchors at equal distance.  So each byte before
    the anchor is a symbol, the anchor is one, and what follows it is cut
    into slices numbered in their own order, which keeps the suffixes'
    order among windows with the same anchor.
    """
    cut = []
    for row in rows:
        context, anchor = row["context"], row["at"] >> _BYTE & _MASK
        tail = range(anchor + GRAM, len(context), SLICE)
        cut.append((context[:anchor], row["anchor"], [context[at : at + SLICE] for at in tail]))
    slices = {piece: 256 + at for at, piece in enumerate(sorted({piece for *_, tail in cut for piece in tail}))}
    anchors = {anchor: 256 + len(slices) + at for at, anchor in enumerate({anchor for _, anchor, _ in cut})}
    border = 256 + len(slices) + len(anchors)
    symbols: list[int] = []
    starts = []
    for head, anchor, tail in cut:
        starts.append(len(symbols))
        symbols += [*head, anchors[anchor], *map(slices.__getitem__, tail), border]
    return symbols, starts


def repeated_windows(rows: list[dict]) -> list[np.ndarray]:
    """For each context, which of its windows stand in others too, or twice in itself."""
    symbols, starts = _symbols(rows)
    counts = [row["at"] & _MASK for row in rows]
    data = np.frombuffer(b"".join(row["context"] for row in rows), np.uint8)
    offsets = np.cumsum([0, *(len(row["context"]) for row in rows)])
    # The byte position of the window that begins with a symbol, if any.
    window_at = np.full(len(symbols), -1)
    for start, offset, count in zip(starts, offsets, counts, strict=False):
        window_at[start : start + count] = np.arange(offset, offset + count)
    order = window_at[np.array(suffix_array(symbols), np.int64)]
    order = order[order >= 0]
    repeated = np.zeros(len(data), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for at in range(0, len(order) - 1, 1 << 16):
        lower = order[at + 1 : at + 1 + (1 << 16)]
        upper = order[at : at + len(lower)]
        equal = (windows[upper] == windows[lower]).all(axis=1)
        repeated[upper[equal]] = True
        repeated[lower[equal]] = True
    return [repeated[offset : offset + count] for offset, count in zip(offsets, counts, strict=False)]


_SPAN_ROWS = "key bigint, first bigint, last bigint, window bigint"


def _sorted_contexts(contexts: DataFrame, block_bytes: int) -> DataFrame:
    """Repeated spans (bytes ``first`` to before ``last``) of contexts, by suffix-sorting those of equal anchors.

    Rows with a ``window`` hash are distinct windows of an anchor that fills
    more than one block; they repeat if another block has them too.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        size, split = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size > block_bytes:
                    anchor = block[-1]["anchor"]
                    over = row["anchor"] == anchor
                    yield _searched(block, {anchor} if over else set(), split)
                    split = anchor if over else None
                    block, size = [], 0
                block.append(row)
                size += len(row["context"])
        if block:
            yield _searched(block, set(), split)

    ordered = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(search, _SPAN_ROWS)


def _searched(block: list[dict], over: set[int], split: int | None) -> pa.RecordBatch:
    """``over`` and ``split``: anchors that go on in the next block, or began in the one before."""
    found: list[tuple[int, int, int, int | None]] = []
    hashes: set[int] = set()
    for row, repeated in zip(block, repeated_windows(block), strict=True):
        start = row["at"] >> _POSITION
        edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated.view(np.int8), [0]))))
        found += [(row["key"], start + int(a), start + int(b) - 1 + LENGTH, None) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        if row["anchor"] in over or row["anchor"] == split:
            for at in range(len(repeated)):
                window = xxh64_intdigest(row["context"][at : at + LENGTH])
                if window not in hashes:
                    hashes.add(window)
                    signed = window - (1 << 64) if window >> 63 else window
                    found.append((row["key"], start + at, start + at + LENGTH, signed))
    columns = list(zip(*found, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["key", "first", "last", "window"])


_RUN = "struct<at:bigint,anchor:bigint,whole:boolean,sorted:boolean>"


def _contexts(held: DataFrame) -> DataFrame:
    """(anchor, key, at, context) of the runs that take part in a suffix array."""
    run = F.col("run")
    first, count = F.shiftright(run["at"], _POSITION), run["at"].bitwiseAND(F.lit(_MASK))
    rows = held.select("key", "data", F.explode(F.filter("runs", lambda run: run["sorted"])).alias("run"))
    context = F.substr("data", (first + 1).cast("int"), (count + LENGTH - 1).cast("int"))
    return rows.select(run["anchor"].alias("anchor"), "key", run["at"].alias("at"), context.alias("context"))


def _cut(_, rows: list[dict]) -> list[dict]:
    """Remove the union of each row's spans from its data."""
    out = []
    for row in rows:
        data, kept, removed, pieces, at = row["data"], [], 0, 0, 0
        whole = [run["at"] for run in row["runs"] if run["whole"]]
        spans = [(run >> _POSITION, (run >> _POSITION) + (run & _MASK) - 1 + LENGTH) for run in whole]
        spans += [(span["first"], span["last"]) for span in row["spans"] or ()]
        end = -1
        for first, last in sorted(spans):
            if first > end:
                kept.append(data[at:first])
                pieces += 1
                end = first
            removed += max(last - end, 0)
            at = end = max(end, last)
        kept.append(data[at:])
        out.append({"kept": b"".join(kept), "n_removed": removed, "n_spans": pieces})
    return out


_CUT_TYPE = "struct<kept:binary,n_removed:bigint,n_spans:bigint>"
_CUT_RESULT = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def cut_texts(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK) -> DataFrame:
    """(key, kept, n_removed, n_spans) per distinct text that loses bytes; ``key`` is ``text_key`` of the text.

    A byte goes if any ``LENGTH`` bytes around it also start at another
    place, in the same row or another; all places lose them.  ``kept`` is
    binary, since a cut may split a character.  Null and short texts lose
    nothing.  ``block_bytes`` bounds what one suffix array is built of.
    """
    texts = docs.select(text_key(text).alias("key"), F.col(text).cast("binary").alias("data"))
    texts = texts.where(F.octet_length("data") >= LENGTH)
    shared = _shared_runs(_all_runs(texts)).groupBy("key").agg(F.collect_list(F.struct("at", "anchor", "whole", "sorted")).alias("runs"))
    held = checkpointed(texts.groupBy("key").agg(F.first("data").alias("data")).join(shared, "key"))
    found = checkpointed(_sorted_contexts(_contexts(held), block_bytes))
    windows = found.where("window is not null")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    spans = found.where("window is null").unionByName(windows.join(twice, "window").select(*found.columns))
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    rows = held.join(spans, "key", "left").select("key", F.struct("data", "runs", "spans").alias("row"))
    cut = batch_function(docs.sparkSession, None, _cut, _CUT_TYPE, _CUT_RESULT)
    return rows.select("key", cut("row").alias("cut")).select("key", "cut.*").where("n_removed > 0")


def text_key(text: str) -> Column:
    """The number under which equal texts meet."""
    return F.xxhash64(F.col(text))
