"""Exact copies, near copies and repeated passages, against plain-Python versions over small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from eventlake.llm.chunk_dedup import exact_duplicates
from eventlake.llm.components import component_roots
from eventlake.llm.repeated_spans import LENGTH, cut_texts, text_key
from eventlake.llm.simhash import SMALL_GROUP, Ring, close_links, near_duplicates
from eventlake.llm.suffix_groups import suffix_array
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, recipe string, key int"


def made_up_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) + draw.choice(["", "", "", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, white-space variants, edits, shared passages, nulls, repeated rows and ids."""
    texts = [made_up_text(seed, 30 + 40 * (seed % 5)) for seed in range(30)]
    shared = made_up_text(99, 60)
    rows = [(at, text) for at, text in enumerate(texts)]
    rows += [(100, texts[4].replace(" ", "\n\t ")), (101, texts[4]), (101, texts[4]), (102, texts[5].replace(".", "", 1))]
    rows += [(103 + at, made_up_text(200 + at, 20) + shared + made_up_text(300 + at, 20)) for at in range(9)]
    rows += [(120, None), (121, ""), (122, " \n"), (None, texts[4]), (None, "x"), (123, "é" * 450), (124, "日本" * 3000)]
    rows += [(125, made_up_text(7, 9000))]
    return spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA)


def test_exact_duplicates(spark, docs):
    groups = {}
    rows = [(row.doc_id, row.text or "") for row in docs.collect()]
    for doc_id, text in rows:
        rank = (-len(text), doc_id is None, doc_id or 0)
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((rank, doc_id))
    expected = Counter(
        (doc_id, min(group)[1], len(group), hashlib.sha256(key.encode()).hexdigest())
        for key, group in groups.items()
        for _, doc_id in group
    )
    found = exact_duplicates(docs).collect()
    assert Counter((row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in found) == expected
    assert Counter(row.text_sha256 for row in found if row.kept) == Counter({row.text_sha256 for row in found})
    assert all(row.doc_id == row.keep_id for row in found if row.kept)


def test_exact_duplicates_take_longer_identifiers_after_a_clash(docs):
    identifiers = [lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(3)), lambda chunk: F.sha2(chunk, 256)]
    assert Counter(exact_duplicates(docs, identifiers=identifiers).collect()) == Counter(exact_duplicates(docs).collect())
    with pytest.raises(ValueError, match="tells all chunks apart"):
        exact_duplicates(docs, identifiers=identifiers[:1])


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [" ".join(words[at : at + 4]) for at in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def roots_of(pairs, nodes):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in pairs:
            low = min(root[left], root[right])
            changed |= root[left] != low or root[right] != low
            root[left] = root[right] = low
    return root


def test_near_duplicates(docs):
    rows = [(row.doc_id, plain_fingerprint(row.text)) for row in docs.collect()]
    prints = sorted({value for _, value in rows})
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    root = roots_of(close, prints)
    names = {}
    for doc_id, value in rows:
        if doc_id is not None:
            names[root[value]] = min(doc_id, names.get(root[value], doc_id))
    found = near_duplicates(docs).collect()
    expected = Counter((doc_id, value, names.get(root[value])) for doc_id, value in rows)
    assert Counter((row.doc_id, row.print % (1 << 64), row.component) for row in found) == expected
    assert {row.component for row in found if row.kept} == {row.component for row in found}


def test_near_duplicates_in_a_dense_group(spark):
    """Fingerprints within few bits of each other, far more than are compared pair by pair."""
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    prints = {centre ^ sum(1 << bit for bit in set(draw.choices(range(64), k=draw.randint(0, 3)))) for _ in range(1500)}
    prints |= {draw.getrandbits(64) for _ in range(500)}
    signed = [(value - (1 << 64) if value >> 63 else value,) for value in prints]
    links = close_links(spark.createDataFrame(signed, "print long"), 4).collect()
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    found = [(row.node % (1 << 64), row.other % (1 << 64)) for row in links]
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    assert roots_of(found, prints) == roots_of(close, prints)
    # Pair by pair, a member has at most SMALL_GROUP - 1 links under each key, shared with the others.
    assert len(found) <= len(Ring(4).keys) * (SMALL_GROUP - 1) / 2 * len(prints) < len(close)


def test_component_roots_of_chains_and_rings(spark):
    pairs = [(at, at + 1) for at in range(40)] + [(100, 105), (105, 103), (103, 100), (7, 7)]
    found = component_roots(spark.createDataFrame(pairs, "node long, other long")).collect()
    assert {(row.node, row.root) for row in found} == {(at, 0) for at in range(1, 41)} | {(103, 100), (105, 100)}


def test_suffix_array():
    draw = random.Random(1)
    for size in [*range(12), 40, 300]:
        for letters in (b"a", b"ab", b"abcd"):
            text = bytes(draw.choices(letters, k=size))
            assert suffix_array(text) == sorted(range(size), key=lambda at, text=text: text[at:])


def plainly_cut(texts: list[bytes]) -> dict[bytes, tuple[bytes, int, int]]:
    seen = Counter(text[at : at + LENGTH] for text in texts for at in range(len(text) - LENGTH + 1))
    out = {}
    for text in texts:
        gone = bytearray(len(text) + 1)
        for at in range(len(text) - LENGTH + 1):
            if seen[text[at : at + LENGTH]] > 1:
                gone[at : at + LENGTH] = b"\1" * LENGTH
        if any(gone):
            out[text] = (bytes(b for b, cut in zip(text, gone, strict=False) if not cut), sum(gone), bytes(gone).count(b"\1\0"))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 18, 700])
def test_cut_texts(docs, block_bytes):
    """Small blocks make the nine edges of the shared passage span several of them."""
    expected = plainly_cut([(row.text or "").encode() for row in docs.collect()])
    cut = cut_texts(docs, block_bytes=block_bytes)
    texts = docs.select(text_key("text").alias("key"), "text").distinct()
    found = texts.join(cut, "key").collect()
    assert {row.text.encode(): (bytes(row.kept), row.n_removed, row.n_spans) for row in found} == expected


def test_cut_texts_with_copies_in_several_partitions(spark):
    """Made-up texts, each in three partitions, and others that share only a part of one; hashes order them either way."""
    copied = [made_up_text(1000 + seed, 120) for seed in range(40)]
    sharers = [f"{made_up_text(2000 + at, 15)}{text[150:450]}{made_up_text(3000 + at, 15)}" for at, text in enumerate(copied)]
    texts = [*copied * 3, *sharers]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(text,) for text in texts], 4), "text string")
    expected = plainly_cut([text.encode() for text in texts])
    found = docs.select(text_key("text").alias("key"), "text").distinct().join(cut_texts(docs), "key").collect()
    assert {row.text.encode(): (bytes(row.kept), row.n_removed, row.n_spans) for row in found} == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == cut_texts(empty).count() == 0
