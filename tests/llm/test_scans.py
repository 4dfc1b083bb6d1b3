"""Benchmark passages, licence names, page texts and token ids, against plain versions or the tokenizer's own library."""

import hashlib
import html
import os
import re
import time

import numpy as np
import pytest
import sentencepiece
from eventlake.llm.decontamination import benchmark_hits
from eventlake.llm.license_scan import BASE_PHRASES, Detection, license_scanner, rules, scan, uncontained
from eventlake.llm.page_text import extract_pages, main_texts
from eventlake.llm.piece_encoding import PieceVocabulary, piece_decoder, piece_encoder
from eventlake.llm.queries import MODEL_FILE, encoded_documents, table
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def plain_words(text):
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def plain_hits(text, items, window):
    words, hit, named = plain_words(text), set(), set()
    for item, content in items:
        of_item = plain_words(content)
        size = min(window, len(of_item))
        phrases = {tuple(of_item[at : at + size]) for at in range(len(of_item) - size + 1)} if of_item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in phrases:
                hit.update(range(at, at + size))
                named.add(str(item))
    return len(words), len(hit), sorted(named)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_hits(spark, block_bytes):
    """Made-up items and documents; small blocks spread the items over several searches."""
    items = [(1, "One two three, four five."), (2, "two THREE four"), (3, "short"), (4, None), (5, " ! "), (3, "a a a a a")]
    docs = [
        (1, "zero one two three four five six short", 1), (2, "One.Two-three four", 2), (3, None, 3), (4, "", 4),
        (5, "a a a a a a a short short", 5), (5, "a a a a a a a short short", 5), (6, "two three fourth", 6), (7, "é five", 7),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_hits(frame, benchmark, window=4, block_bytes=block_bytes)
    assert found.columns == [*frame.columns, "hits"]
    for row in found.collect():
        assert (row.hits.n_words, row.hits.n_hit, row.hits["items"]) == plain_hits(row.text, items, 4)
        assert sum(span.last - span.first + 1 for span in row.hits.spans) == row.hits.n_hit
    assert {row.hits.n_hit for row in benchmark_hits(frame, benchmark.limit(0)).collect()} == {0}
    assert benchmark_hits(frame.limit(0), benchmark).count() == 0


def test_benchmark_hits_of_documents(spark, sf001):
    items = [tuple(row) for row in table(spark, sf001, "benchmark").select("item_id", "text").collect()]
    docs = table(spark, sf001, "documents").where("length(text) < 3000")
    rows = benchmark_hits(docs, table(spark, sf001, "benchmark")).collect()
    assert any(row.hits.n_hit for row in rows)
    for row in rows[:300]:
        assert (row.hits.n_words, row.hits.n_hit, row.hits["items"]) == plain_hits(row.text, items, 10)


def test_license_labels():
    cases = {
        "GNU Lesser General Public License, version 2.1 or later": ["lgpl-2.1"],
        "under the GNU General Public License v3.0.": ["gpl", "gpl-3"],
        "Apache License, Version 2.0; Apache License, Version 1.1": ["apache", "apache-1.1", "apache-2.0"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
        "CC BY-SA 4.0": ["cc-by", "cc-by-sa-4.0"],
        "3-Clause BSD License": ["bsd-3-clause"],
        "mitigate the license": [],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4.0"],
        "CC BY-SA": ["cc-by", "cc-by-sa"],
        "CC BY-NC": ["cc-by", "cc-by-nc"],
        "CC0": ["cc0"],
        "CeCILL licence": ["cecill"],
        "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "FreeBSD license": ["bsd-2-clause"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "BSD 3-Clause License": ["bsd-3-clause"],
        "GPLv3": ["gpl-3"],
        "GNU GPL v2": ["gpl-2"],
        "Apache 2.0": ["apache-2.0"],
        "https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
        "https://opensource.org/licenses/MIT": ["mit"],
    }
    assert {text: scan(text)["labels"] for text in cases} == cases


def test_a_long_list_of_notices_takes_linear_time():
    begin = time.perf_counter()
    found = scan("MIT License foo " * 60_000)
    assert time.perf_counter() - begin < 10
    assert (found["n_base"], len(found["detections"])) == (60_000, 60_000)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.builds(Detection, st.integers(0, 9), st.integers(0, 9), st.sampled_from("ab"), st.integers(1, 3)), max_size=9))
def test_contained_detections_go(found):
    found = [one._replace(last=one.first + one.last) for one in found]
    ranked = sorted(found, key=lambda d: (-d.priority, d.first - d.last))
    expected = [one for at, one in enumerate(ranked) if not any(o.first <= one.first and one.last <= o.last for o in ranked[:at])]
    assert [one[:2] + one[3:] for one in uncontained(found)] == [one[:2] + one[3:] for one in sorted(expected)]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.data())
@pytest.mark.parametrize("rule", rules(), ids=lambda rule: rule.label)
def test_license_keywords_stand_in_every_match(rule, data):
    words = rule.pattern.pattern.decode().removeprefix("(?<= )").removesuffix("(?= )")
    text = data.draw(st.from_regex(words, fullmatch=True, alphabet="abcdefghijklmnopqrstuvwxyz0123456789 "))
    assert rule.pattern.search(f" {text} ".encode())
    assert rule.keywords
    assert rule.keywords <= set(text.encode().split())


def test_license_base_phrases(spark):
    texts = ["The MIT License. MIT-license", "CC BY CC BY", "cc by", "xmit license", None, "", "apache license" * 2, "Apache License " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in docs.select("text", license_scanner(docs)("text").alias("found")).collect():
        words, places = plain_words(row.text), []
        for phrase, label in BASE_PHRASES.items():
            wanted = phrase.split()
            places += [(at, label) for at in range(len(words)) if words[at : at + len(wanted)] == wanted]
        starts = [at for at, _ in places]
        assert (row.found.n_words, row.found.n_base) == (len(words), len(places))
        assert (row.found.first_word, row.found.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.found.base_labels == sorted({label for _, label in places})
        assert set(row.found.base_labels) <= set(row.found.labels)


def test_page_texts_of_a_host():
    """Made-up pages: what the host repeats goes, what a page alone has stays, articles stay even if copied."""
    notice = "Terms of use apply to every page of this site, see the imprint for more."
    page = '<html><body class="page"><nav>Home <a>News</a></nav><div>{}</div><div>{}</div>{}<footer>2024</footer>'
    copied = "<article><h1>A &amp; B</h1><p>first<br>line<p>bo<b>ld</b>&nbsp;text<div class='user-comments'>no</div></article>"
    pages = [page.format(notice, f"{number} own words of this page.", copied) for number in range(3)]
    expected = [f"{number} own words of this page. A & B first line bold text" for number in range(3)]
    assert main_texts([*pages, None, "", "plain text"]) == [*expected, "", "", "plain text"]


def test_names_and_open_elements_of_a_page():
    """Made-up pages: what a class says of the layout, or a missing end tag, does not cost a page its text."""
    cases = {
        "<div class='content has-sidebar'><p>main text</div>": "main text",
        "<div class='no-sidebar'>main text</div>": "main text",
        "<article class='post comments-open'>main text</article>": "main text",
        "<div class='sidebar'><div class='menu'>a <main>main text</main></div><div class='ads'>no</div></div>": "a main text",
        "<article class='related'>main <div class='site-footer'>no</div>text</article>": "main text",
        "<p class='notice'>no<p>main<p>text": "main text",
        "<p class='notice'><b>no<div>main text</div>": "main text",
        "<ul><li class='share'>no<ul><li>no</ul>no<li>main<li>text</ul>": "main text",
        "<table><tr><td class='menu'>no<td>main<tr><td>text</table>": "main text",
        "<div class='user-comments'>no</div><div id='cookie-banner'>no</div><div role='navigation'>no</div>main text": "main text",
    }
    assert {page: main_texts([page])[0] for page in cases} == cases


def test_elements_left_open_take_linear_time():
    """Made-up pages of many open elements, and end tags or siblings that look for others among them."""
    begin = time.perf_counter()
    for page in ("<b>" * 50000 + "x" + "</i>" * 50000, "<ul><li>" + "<b>" * 50000 + "x" + "<dd>" * 50000, "<p><table>" + "<b><div>" * 50000 + "x"):
        assert main_texts([page]) == ["x"]
    assert time.perf_counter() - begin < 20


def test_repeats_of_a_host_are_found_across_blocks(spark):
    """Made-up pages: each notice stands on two or three of a host's pages, wherever these are sorted."""
    pages = []
    for at in range(120):
        host, notice = ("large", at % 50) if at < 110 else (f"small{at // 2}", at // 2)
        shared = " ".join(f"notice{notice}word{word}" for word in range(12))
        pages.append((at, f"http://{host}/{at}", f"<div>own text {at}</div><div>{shared}</div>"))
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for settings in ({}, {"block_pages": 7}):
        found = {row.page_id: row.text for row in extract_pages(frame, **settings).collect()}
        assert found == {at: f"own text {at}" for at in range(120)}


def test_extract_pages(spark, sf001):
    found = extract_pages(table(spark, sf001, "pages")).collect()
    source = {row.page_id: row for row in table(spark, sf001, "pages").collect()}
    assert len(found) == len(source)
    for row in found:
        article = source[row.page_id].html.split("<article>")[1].split("</article>")[0]
        spaced = re.sub(r"<[^>]*>", lambda tag: "" if tag[0] in ("<b>", "</b>") else " ", article)
        assert row.text == " ".join(html.unescape(spaced).split())
    odd = [(1, None, None), (1, None, None), (None, "not a url", "<p>x"), (2, "http://h/", "<article>" + "word " * 50000)]
    rows = extract_pages(spark.createDataFrame(odd, "page_id long, url string, html string")).collect()
    assert sorted(len(row.text) for row in rows) == [0, 0, 1, 249999]
    assert extract_pages(table(spark, sf001, "pages").limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return PieceVocabulary.read(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)


PARTS = ["a", " ", "  ", "▁", "the", "ing", "\n", "日本", "𝛑", "1", "22", "_", "\x00", "aaaa", "...", "<s>", "²", "\xa0", "🙂", "é"]


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(max_size=30), st.lists(st.sampled_from(PARTS), max_size=14).map("".join)))
def test_ids_equal_those_of_the_library(tokenizer, text):
    own, library = tokenizer
    ids = own.encode(text)
    assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert own.decode(ids).decode() == library.decode(ids.tolist())


def test_encoded_documents(spark, sf001, tokenizer):
    docs = table(spark, sf001, "documents").select("text").unionByName(spark.createDataFrame([(None,), ("",)], "text string"))
    encoded = docs.select("text", piece_encoder(spark, MODEL)("text").alias("ids"))
    for row in encoded.select("text", "ids", piece_decoder(spark, MODEL)("ids").alias("decoded")).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == tokenizer[1].encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == tokenizer[1].decode(ids)


def test_encoded_documents_digests(spark, sf001, tokenizer):
    texts = {row.doc_id: row.text or "" for row in table(spark, sf001, "documents").collect()}
    found = encoded_documents(spark, sf001, os.path.dirname(MODEL)).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = tokenizer[1].encode(texts[row.doc_id], add_bos=True, add_eos=True)
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = hashlib.sha256(tokenizer[1].decode(ids).encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest, decoded)


def test_a_long_unbroken_word_takes_linear_time(tokenizer):
    text = "ab" * 200_000
    begin = time.perf_counter()
    ids = tokenizer[0].encode(text)
    assert time.perf_counter() - begin < 8
    assert ids.tolist() == tokenizer[1].encode(text, add_bos=True, add_eos=True)
