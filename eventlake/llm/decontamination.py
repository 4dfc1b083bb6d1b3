"""Find passages of benchmark items inside training documents.

Every run of ``window`` consecutive item words is a phrase (a shorter item
is one phrase).  Each batch of documents is a shard with its own FM-index:
the shard's word stream is suffix-sorted, its Burrows-Wheeler transform is
stored in a wavelet matrix, all phrases are searched backwards at once by
rank queries, and their places are found from sampled suffix positions.
Only runs of words that occur in some phrase enter the index: any other
word cannot be part of a match, so it acts as a separator.

The phrases travel to the tasks in blocks of bounded size, one column
expression per block; documents never leave their partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import batch_function
from eventlake.llm.suffixes import suffix_ranks
from eventlake.llm.words import word_list

#: Largest total text of the items that one block of phrases is made from.
BLOCK_BYTES = 8 << 20
#: Every so many positions of a shard, the index stores the suffix position itself.
SAMPLE_EVERY = 8

RESULT_TYPE = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"
_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_RESULT = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))]
)


class WaveletMatrix:
    """Rank queries over an integer sequence: one bit vector with running counts per binary digit."""

    def __init__(self, values: np.ndarray, top: int):
        self.levels = []
        for bit in range(max(top.bit_length(), 1) - 1, -1, -1):
            ones = (values >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones)))))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for bit, ones in self.levels:
            zeros = len(ones) - 1 - ones[-1]
            is_one = (symbol >> bit) & 1 == 1
            start = np.where(is_one, zeros + ones[start], start - ones[start])
            end = np.where(is_one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Backward search over one shard's symbols (all at least 0); symbol ``-1`` may not be searched."""

    def __init__(self, symbols: np.ndarray):
        # A final sentinel makes the transform a permutation that can be walked backwards.
        shifted = np.append(symbols + 1, 0)
        order = np.argsort(suffix_ranks(shifted))
        self.bwt = shifted[order - 1]
        top = int(shifted.max())
        self.before = np.concatenate(([0], np.cumsum(np.bincount(shifted, minlength=top + 1))))
        self.top = top
        self.wavelet = WaveletMatrix(self.bwt, top)
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(self.sampled)))
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of all ``phrases`` (rows padded on the right) at once."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.bwt), np.int64)
        for back in range(1, phrases.shape[1] + 1 if len(phrases) else 1):
            live = np.flatnonzero((lengths >= back) & (high > low))
            symbol = phrases[live, lengths[live] - back] + 1
            known = symbol <= self.top
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.wavelet.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.wavelet.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes by their rank: walk back to the nearest sampled suffix and add the steps."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1, np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            hit = self.sampled[at]
            found[open_[hit]] = self.samples[self.sample_rank[at[hit]]] + steps
            open_, at = open_[~hit], at[~hit]
            symbol = self.bwt[at]
            rows[open_] = self.before[symbol] + self.wavelet.rank(symbol, at)
            steps += 1
        return found


class Phrases:
    """The phrases of one block of items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        places: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [self.words.setdefault(word, len(self.words) + 1) for word in word_list(text)]
            for start in range(max(len(numbers) - window, 0) + 1 if numbers else 0):
                places.setdefault(tuple(numbers[start : start + window]), set()).add(item)
        self.items = [sorted(x for x in found if x is not None) for found in places.values()]
        self.lengths = np.array([len(phrase) for phrase in places], np.int64)
        self.shortest = int(self.lengths.min()) if places else 0
        self.rows = np.zeros((len(places), window), np.int64)
        for row, phrase in zip(self.rows, places, strict=True):
            row[: len(phrase)] = phrase

    def scan(self, texts: list[str | None]) -> list[dict]:
        """Search one shard of texts; one result per text."""
        streams = []
        number = self.words.get
        for text in texts:
            streams.append(np.array([number(word, 0) for word in word_list(text)], np.int32))
        sizes = np.array([len(stream) for stream in streams], np.int64)
        # One separator after each text keeps phrases from running across texts.
        starts = np.concatenate(([0], np.cumsum(sizes + 1)))
        stream = np.zeros(starts[-1], np.int32)
        for start, words in zip(starts, streams, strict=False):
            stream[start : start + len(words)] = words
        begin, length, phrase = self._hits(stream)
        covered = np.zeros(len(stream) + 1, np.int32)
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + length, -1)
        hit = np.cumsum(covered[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
        firsts, ends = edges[::2], edges[1::2]
        spans: list[list[dict]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        for text, first, end in zip(np.searchsorted(starts, firsts, "right") - 1, firsts, ends, strict=True):
            spans[text].append({"first": int(first - starts[text]), "last": int(end - starts[text]) - 1})
        pairs = np.unique(np.stack((np.searchsorted(starts, begin, "right") - 1, phrase)), axis=1)
        for text, which in pairs.T:
            items[text].update(self.items[which])
        return [
            {
                "n_words": int(size),
                "n_hit": sum(span["last"] - span["first"] + 1 for span in found),
                "spans": found,
                "items": sorted(named),
            }
            for size, found, named in zip(sizes, spans, items, strict=True)
        ]

    def _hits(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and phrase number of every occurrence in the shard's word stream."""
        none = np.zeros(0, np.int64)
        known = np.concatenate(([0], (stream > 0).view(np.int8), [0]))
        edges = np.flatnonzero(np.diff(known))
        firsts, ends = edges[::2], edges[1::2]
        long_enough = ends - firsts >= max(self.shortest, 1)
        firsts, ends = firsts[long_enough], ends[long_enough]
        if not len(firsts) or not len(self.rows):
            return none, none, none
        # The runs with one separator each; places maps the joined runs back to the stream.
        widths = ends - firsts + 1
        offsets = np.concatenate(([0], np.cumsum(widths)[:-1]))
        places = np.arange(widths.sum()) + np.repeat(firsts - offsets, widths)
        index = FMIndex(np.where(places == np.repeat(ends, widths), 0, stream[places % len(stream)]).astype(np.int64))
        low, high = index.search(self.rows, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return places[index.locate(low[phrase] + within)], self.lengths[phrase], phrase


def _merged(blocks: list[Column]) -> Column:
    """One result from those of several blocks: overlapping spans join, items are listed once."""
    spans = F.array_sort(F.flatten(F.array(*[block["spans"] for block in blocks])))
    joined = F.aggregate(
        spans,
        F.array().cast("array<struct<first:bigint,last:bigint>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= span["first"] - 1),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["first"].alias("first"),
                        F.greatest(F.element_at(done, -1)["last"], span["last"]).alias("last"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[block["items"] for block in blocks]))))
    n_hit = F.aggregate(joined, F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"] + 1)
    return F.struct(
        blocks[0]["n_words"].alias("n_words"), n_hit.alias("n_hit"), joined.alias("spans"), items.alias("items")
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    name: str = "hits",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``name``: words, hit words, merged removal spans (word numbers), items found.

    Null and empty texts have no words; items without words match nothing,
    and an item without an id marks words but is not listed.  A column
    already called ``name`` is replaced.  An empty benchmark gives no hits.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    items = items.where(F.col("text").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_bytes))
    columns = []
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        phrases = Phrases([tuple(row) for row in part.collect()], window)
        columns.append(batch_function(docs.sparkSession, phrases, Phrases.scan, RESULT_TYPE, _RESULT)(F.col(text)))
    if n_blocks == 1:
        return docs.withColumn(name, columns[0])
    parts = [f"{name}_{block}" for block in range(n_blocks)]
    out = docs.withColumns(dict(zip(parts, columns, strict=True)))
    return out.withColumn(name, _merged([F.col(part) for part in parts])).drop(*parts)
