"""Group near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint's bits are the majority vote over the hashes of the text's
word shingles.  To find all pairs within ``d`` bits without comparing all,
the 64 bits are cut into a ring of ``d + 1`` segments.  If two fingerprints
differ in at most ``d`` bits, there is a segment from which every chain of
consecutive segments stays within its proportional share of ``d``.  So that
segment is equal, and the next differs by at most one bit, which leaves one
of its halves equal: these bits are the key under which fingerprints meet.
Within a key, a pair must keep every chain's budget before it counts; the
last chain is the whole ring, the full distance.

Only distinct fingerprints are compared, and a key's members are joined by
at most one link each instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlake.llm.columns import batch_function
from eventlake.llm.components import checkpointed, component_roots

BITS = 64
#: Shingles hashed at once; bounds the memory for long texts.
BLOCK_SHINGLES = 1 << 16
#: Keys with more members than this are searched outwards from one member instead of pair by pair.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of ``text``: 0 without words; a text shorter than a shingle is one shingle."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK_SHINGLES):
        block = zip(starts[at : at + BLOCK_SHINGLES], ends[at : at + BLOCK_SHINGLES], strict=True)
        hashes = np.array([xxh64_intdigest(joined[start:end], 42) for start, end in block], "<u8")
        votes += _bit_counts(hashes)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """In how many of ``hashes`` each bit is set."""
    digits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.add.reduce(digits, axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle: int) -> Callable[[Column], Column]:
    """A column function: text to its fingerprint as a signed 64-bit integer."""

    def work(size: int, texts: list[str | None]) -> list[int]:
        return [fingerprint(text, size) for text in texts]

    return batch_function(docs.sparkSession, shingle, work, "bigint", pa.int64())


class Ring:
    """The segments of a ring for distance ``d``: key masks, and masks and budgets of every chain."""

    def __init__(self, distance: int):
        count = distance + 1
        edges = [BITS * at // count for at in range(count + 1)]
        segments = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
        #: Per start: the masks of its chains, shortest first.
        self.chains = [[sum(_ring(segments, start, size)) for size in range(1, count + 1)] for start in range(count)]
        self.budgets = [size * distance // count for size in range(1, count + 1)]
        #: (start, mask): the starting segment with either half of the next one.
        self.keys = []
        for start in range(count):
            after = (start + 1) % count
            middle = (edges[after] + edges[after + 1]) // 2
            lower = (1 << middle) - (1 << edges[after])
            self.keys += [(start, segments[start] | half) for half in (lower, segments[after] & ~lower)]

    def close(self, start: int | np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the pairs keep the budget of every chain that begins at ``start``."""
        differing = left ^ right
        masks = np.array(self.chains, np.uint64)[start]
        kept = np.ones(len(differing), bool)
        for size, budget in enumerate(self.budgets):
            kept &= np.bitwise_count(differing & masks[..., size]) <= budget
        return kept


def _ring(segments: list[int], start: int, size: int) -> list[int]:
    return [segments[(start + step) % len(segments)] for step in range(size)]


def _spanning(ring: Ring, start: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close ``members``, found outwards so that each member is linked once."""
    found: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    rest = members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = ring.close(start, rest, queue[-1])
            at = queue.pop()
            found[0].append(np.full(near.sum(), at))
            found[1].append(rest[near])
            queue.extend(rest[near])
            rest = rest[~near]
    return np.concatenate((members[:0], *found[0])), np.concatenate((members[:0], *found[1]))


def _links_of_keys(ring: Ring, slots: np.ndarray, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by (slot, key)."""
    starts = np.array([start for start, _ in ring.keys])[slots]
    new = np.concatenate(([True], (slots[1:] != slots[:-1]) | (keys[1:] != keys[:-1])))
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(new)))
    left, right = [prints[:0]], [prints[:0]]
    for first, size in zip(firsts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        a, b = _spanning(ring, int(starts[first]), prints[first : first + size])
        left.append(a)
        right.append(b)
    group, group_size = np.cumsum(new) - 1, np.repeat(sizes, sizes)
    small = np.flatnonzero(group_size <= SMALL_GROUP)
    for step in range(1, SMALL_GROUP):
        at = small[: max(len(small) - step, 0)]
        at = at[(at + step < len(group))]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        close = ring.close(starts[at], prints[at], prints[at + step])
        left.append(prints[at][close])
        right.append(prints[at + step][close])
    return np.concatenate(left), np.concatenate(right)


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct values in column ``print``.  Two fingerprints
    within the distance are always connected, directly or through others.
    """
    ring = Ring(distance)
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for _, mask in ring.keys]
    slots = F.array(*[F.struct(F.lit(slot).alias("slot"), F.col("print").bitwiseAND(F.lit(mask)).alias("key")) for slot, mask in enumerate(signed)])
    keyed = prints.select("print", F.explode(slots).alias("at")).select("at.slot", "at.key", "print")
    keyed = keyed.repartition("slot", "key").sortWithinPartitions("slot", "key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in batches:
            rows = [column.to_numpy() for column in batch.columns]
            rows[2] = rows[2].view(np.uint64)
            rows = [np.concatenate(pair) for pair in zip(waiting, rows, strict=True)]
            # The last key may go on in the next batch.
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            waiting = [column[cut:] for column in rows]
            yield _link_batch(ring, [column[:cut] for column in rows])
        yield _link_batch(ring, waiting)

    return keyed.mapInArrow(link, "node bigint, other bigint")


def _link_batch(ring: Ring, rows: list[np.ndarray]) -> pa.RecordBatch:
    pair = _links_of_keys(ring, *rows) if len(rows[0]) else (rows[2], rows[2])
    return pa.RecordBatch.from_pydict({name: pa.array(side.view(np.int64)) for name, side in zip(("node", "other"), pair, strict=True)})


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """(doc_id, print, component, kept): each row's fingerprint and the smallest id it is linked to, directly or not.

    One row of each component has ``kept``, its smallest id; rows that
    repeat its id and fingerprint have it too.  Null and empty texts share
    fingerprint 0.  A null id names a component only if no other id is in it.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(docs, shingle)(F.col(text)).alias("print"))
    prints = checkpointed(prints)
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("lowest"))
    roots = component_roots(close_links(lowest.select("print"), distance))
    rooted = lowest.join(roots.withColumnRenamed("node", "print"), "print", "left")
    rooted = rooted.select("print", "lowest", F.coalesce("root", "print").alias("root"))
    first = F.struct(F.isnull("lowest").alias("unnamed"), "lowest", "print")
    groups = rooted.join(rooted.groupBy("root").agg(F.min(first).alias("first")), "root").select("print", "first")
    # Dealt out anew, so that the join may split a fingerprint that many rows share.
    groups = groups.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    kept = F.col("doc_id").eqNullSafe(F.col("first.lowest")) & (F.col("print") == F.col("first.print"))
    return prints.join(groups, "print").select(
        "doc_id", "print", F.col("first.lowest").alias("component"), kept.alias("kept")
    )
