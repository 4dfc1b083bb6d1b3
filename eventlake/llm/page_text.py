"""Extract the main text of web pages, telling boilerplate by what a host repeats.

Each page becomes a stream of words.  The streams of a host's pages are
joined and suffix-sorted; a run of words that stands on distinct pages is
boilerplate and is cut out, the runs that are unique to a page stay.  Text
inside an article or main element is the page's own even where another
page copies it, so it is never cut; text inside menus, footers, forms,
adverts and the like is left out even on a host's only page.

Only words outside the articles are compared, equal streams once.  They are
dealt out by host and stream together, so a host of any size is spread over
many tasks, each of which sorts bounded blocks of streams.  Where a host may
have more than one block, the distinct runs of its blocks are compared by
64-bit hashes as well, so the result does not depend on the blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlake.llm.columns import batch_function
from eventlake.llm.components import checkpointed
from eventlake.llm.suffixes import suffix_ranks

#: A repeated run has at least this many words.
RUN_WORDS = 8
#: Streams, and bytes of them, that are sorted together at most.
BLOCK_PAGES, BLOCK_BYTES = 2000, 16 << 20
#: A run's hash is the sum of its words' hashes times these.
_FACTORS = [pow(0x9E3779B97F4A7C15, at + 1, 1 << 64) for at in range(RUN_WORDS)]

CONTENT = {"article", "main"}
LEFT_OUT = {
    "head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas",
    "nav", "menu", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog",
}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that do not break the line.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Names that mark an element as no part of the text, and words that may stand beside one in a class, id or role.
_NAME = (
    r"(?:ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|modal|nav[^\W_]*|"
    r"newsletter|notices?|popup|promo[^\W_]*|related|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe)"
)
_BESIDE = (
    r"(?:area|bar|block|bottom|box|buttons?|consent|container|form|global|icons?|inner|items?|links?|lists?|main|outer|page|"
    r"posts?|primary|secondary|section|site|slot|top|unit|users?|widgets?|wrap|wrapper|\d+)"
)
#: A whole class: "user-comments" is left out, "has-sidebar" and "comments-open" tell of a layout or state.
LEFT_OUT_NAMES = re.compile(rf"(?<!\S)(?:{_BESIDE}[_-]+)*{_NAME}(?:[_-]+(?:{_NAME}|{_BESIDE}))*(?!\S)", re.IGNORECASE)

_CELLS = {"td", "th"}
_ROWS = {"tr", "thead", "tbody", "tfoot"}
#: Elements whose end tag may be missing: what the start of one closes, and what it does not look beyond.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(_CELLS, (_CELLS, {"table"})),
    **dict.fromkeys(_ROWS, ({"tr"}, {"table"})),
}
#: Elements that close an open paragraph, and those that hold paragraphs of their own.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
    "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
}
PARAGRAPH_SCOPE = {"button", "caption", "object", "table", "td", "template", "th"}


class _Named:
    """An element that its name leaves out, unless it turns out to hold an article or main element."""

    def __init__(self, around: _Named | None):
        self.around, self.left_out = around, True


class _Open(NamedTuple):
    """An open element: whether it is content, whether its tag leaves it out, and the innermost named one around its text."""

    tag: str
    content: bool
    left_out: bool
    named: _Named | None


_OUTSIDE = _Open("", False, False, None)


class _Reader(HTMLParser):
    """Collects the text of a page in runs that are inside the content, or neither inside it nor left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: (is content, text, innermost named element) in page order; a space stands for every block border.
        self.found: list[tuple[bool, str, _Named | None]] = []
        self.open: list[_Open] = []
        #: Where the open elements of each tag stand in ``open``, so that none has to be searched for.
        self.places: dict[str, list[int]] = {}

    @property
    def runs(self) -> list[tuple[bool, str]]:
        """(is content, text) in page order."""
        return [(content, data) for content, data, named in self.found if not (named and named.left_out)]

    def _innermost(self, tags: set[str]) -> int:
        """Where in ``open`` the innermost element of ``tags`` stands; -1 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def _close(self, tags: set[str], scope: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all inside it, if none of ``scope`` is open inside it."""
        at = self._innermost(tags)
        if at >= 0 and at > self._innermost(scope - tags):
            while len(self.open) > at:
                self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, PARAGRAPH_SCOPE)
        if tag in SIBLINGS:
            self._close(*SIBLINGS[tag])
        if tag not in INLINE:
            self.handle_data(" ")
        if tag in VOID:
            return
        _, content, left_out, named = self.open[-1] if self.open else _OUTSIDE
        if tag in CONTENT:
            around = named
            while around and around.left_out:
                around.left_out, around = False, around.around
        elif tag not in ("html", "body") and any(
            name in ("class", "id", "role") and LEFT_OUT_NAMES.search(value or "") for name, value in attrs
        ):
            named = _Named(named)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(_Open(tag, content or tag in CONTENT, left_out or tag in LEFT_OUT, named))

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self.handle_data(" ")

    def handle_endtag(self, tag):
        # An end tag closes what was left open inside its element; one without a start is ignored.
        self._close({tag})
        if tag not in INLINE:
            self.handle_data(" ")

    def handle_data(self, data):
        _, content, left_out, named = self.open[-1] if self.open else _OUTSIDE
        if not left_out:
            self.found.append((content, data, named))


def page_words(html: str | None) -> list[tuple[bool, list[str]]]:
    """The words of a page in order, as runs that are content or not; words are cut at white space only."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    joined: list[tuple[bool, list[str]]] = []
    for content, data in reader.runs:
        if joined and joined[-1][0] == content:
            joined[-1][1].append(data)
        else:
            joined.append((content, [data]))
    return [(content, words) for content, data in joined if (words := "".join(data).split())]


def repeated_starts(streams: list[list[str]]) -> list[np.ndarray]:
    """For each page's stream, where runs start that another, different stream has too."""
    numbers: dict[str, int] = {}
    distinct: dict[tuple[str, ...], int] = {}
    owners = [distinct.setdefault(tuple(stream), len(distinct)) for stream in streams]
    symbols: list[int] = []
    owner_of: list[int] = []
    for owner, stream in enumerate(distinct):
        # Each stream ends in a symbol of its own, so no run reaches into the next.
        symbols += [numbers.setdefault(word, len(numbers)) for word in stream] + [-1 - owner]
        owner_of += [owner] * (len(stream) + 1)
    ranks, owner_at = suffix_ranks(np.array(symbols, np.int64), RUN_WORDS), np.array(owner_of, np.int64)
    lowest, highest = np.full(len(ranks), len(distinct)), np.full(len(ranks), -1)
    np.minimum.at(lowest, ranks, owner_at)
    np.maximum.at(highest, ranks, owner_at)
    repeated = np.split(lowest[ranks] < highest[ranks], np.cumsum([len(stream) + 1 for stream in distinct])[:-1])
    return [np.flatnonzero(repeated[owner]) for owner in owners]


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """The words (first, and the one after the last) that runs from the ascending ``starts`` cover."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > RUN_WORDS)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, -1)] + RUN_WORDS).tolist(), strict=True))


def _without(page: list[tuple[bool, list[str]]], spans: list[tuple[int, int]]) -> str:
    """The text of a page without the given spans of its stream."""
    covered = np.zeros(sum(len(words) for content, words in page if not content), bool)
    for first, last in spans:
        covered[first:last] = True
    kept, at = [], 0
    for content, words in page:
        if content:
            kept += words
        else:
            kept += [word for word, repeated in zip(words, covered[at : at + len(words)], strict=True) if not repeated]
            at += len(words)
    return " ".join(kept)


def main_texts(pages: list[str | None]) -> list[str]:
    """The main texts of pages of one host."""
    runs = [page_words(html) for html in pages]
    streams = [[word for content, words in page if not content for word in words] for page in runs]
    return [_without(page, _spans(starts)) for page, starts in zip(runs, repeated_starts(streams), strict=True)]


_PARTS = pa.list_(pa.struct([("content", pa.bool_()), ("words", pa.string())]))


def _parts(_, pages: list[str | None]) -> list[list[dict]]:
    return [[{"content": content, "words": " ".join(words)} for content, words in page_words(html)] for html in pages]


def _cut(_, rows: list[dict | None]) -> list[str | None]:
    return [
        row and _without(
            [(part["content"], part["words"].split(" ")) for part in row["parts"]],
            [(span["first"], span["last"]) for span in row["spans"]],
        )
        for row in rows
    ]


def extract_pages(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", block_pages: int = BLOCK_PAGES
) -> DataFrame:
    """(page_id, url, text), one row per row of ``pages``; the text is empty where a page has none.

    Words are joined by single spaces, character references decoded.  Pages
    without a URL or host are compared with each other.  ``block_pages``
    bounds how many streams are sorted together.
    """
    spark = pages.sparkSession
    read = batch_function(spark, None, _parts, "array<struct<content:boolean,words:string>>", _PARTS)
    cut = batch_function(spark, None, _cut, "string", pa.string())
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(host.alias("host"), F.col(page_id).alias("page_id"), F.col(url).alias("url"), read(html).alias("parts"))
    stream = F.array_join(F.filter("parts", lambda part: ~part["content"])["words"], " ")
    streams = rows.select("host", stream.alias("stream")).where("stream <> ''").select("host", F.xxhash64("stream").alias("key"), "stream")
    spans = _repeated_spans(streams.dropDuplicates(["host", "key"]), block_pages)
    # Pages without a stream have no spans; a key of their own spreads them.
    key = F.when(stream != "", F.xxhash64(stream)).otherwise(F.xxhash64("page_id", "url", F.lit("page")))
    found = rows.withColumn("key", key).join(spans, ["host", "key"], "left")
    shorter = cut(F.when(F.col("spans").isNotNull(), F.struct("parts", "spans")))
    return found.select("page_id", "url", F.coalesce(shorter, F.array_join(F.col("parts")["words"], " ")).alias("text"))


def _repeated_spans(streams: DataFrame, block_pages: int) -> DataFrame:
    """(host, key, spans) of the distinct ``streams`` (host, key, stream) that share runs with others of their host."""
    partitions = int(streams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = streams.repartitionByRange(partitions, "host", "key").sortWithinPartitions("host", "key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, complete in _host_blocks(batches, block_pages):
            yield _searched(rows, complete)

    found = checkpointed(ordered.mapInArrow(search, "host string, key bigint, first bigint, last bigint, run bigint"))
    runs = found.where("run is not null")
    # A stream is in one block only, so a run with two keys stands in different streams of different blocks.
    twice = runs.groupBy("host", "run").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    spans = found.where("run is null").unionByName(runs.join(twice.select("host", "run"), ["host", "run"]).select(*found.columns))
    return spans.groupBy("host", "key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def _run_hashes(words: list[str]) -> np.ndarray:
    hashes = np.array([xxh64_intdigest(word) for word in words], np.uint64)
    size = max(len(words) - RUN_WORDS + 1, 0)
    return sum((hashes[at : at + size] * np.uint64(factor) for at, factor in enumerate(_FACTORS)), np.zeros(size, np.uint64)).view(np.int64)


def _searched(rows: pa.RecordBatch, complete: bool) -> pa.RecordBatch:
    """Repeated spans of one block's streams and, unless it is the ``complete`` host, its runs with their hashes.

    A run that several of the streams share is given once, any other
    wherever it stands.
    """
    host = rows.column("host")[0].as_py()
    streams = [stream.split(" ") for stream in rows.column("stream").to_pylist()]
    found: list[tuple[int, int, int, int | None]] = []
    shared: set[int] = set()
    for key, stream, starts in zip(rows.column("key").to_pylist(), streams, repeated_starts(streams), strict=True):
        found += [(key, first, last, None) for first, last in _spans(starts)]
        if not complete:
            repeated = set(starts.tolist())
            for at, run in enumerate(_run_hashes(stream).tolist()):
                if at not in repeated or run not in shared:
                    found.append((key, at, at + RUN_WORDS, run))
                if at in repeated:
                    shared.add(run)
    columns = [pa.array(column, pa.int64()) for column in list(zip(*found, strict=True)) or [()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([host] * len(found), pa.string()), *columns], ["host", "key", "first", "last", "run"])


def _host_blocks(batches: Iterator[pa.RecordBatch], block_pages: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """The rows of batches sorted by host, in blocks that each hold one host's streams and keep the limits.

    With each comes whether it surely has all streams of its host: other
    hosts stand before and after it.
    """
    waiting: list[pa.RecordBatch] = []
    host, pages, size, begun = None, 0, 0, False
    for batch in batches:
        hosts = batch.column("host").to_pylist()
        sizes = pa.compute.binary_length(batch.column("stream")).to_pylist()
        start = 0
        for at, (name, more) in enumerate(zip(hosts, sizes, strict=True)):
            if pages and (name != host or pages >= block_pages or size + more > BLOCK_BYTES):
                yield _joined([*waiting, batch.slice(start, at - start)]), begun and name != host
                waiting, start, pages, size, begun = [], at, 0, 0, name != host
            host, pages, size = name, pages + 1, size + more
        waiting.append(batch.slice(start))
    if pages:
        yield _joined(waiting), False


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
