"""Chat windows and repaired conversations, against plain versions over small made-up conversations."""

import random
import re
from functools import cache
from itertools import pairwise

import pytest
from eventlake.llm import chat_windows as windows
from eventlake.llm import conversation_repair as repair
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, id int, block string, turns string"
HARD = ["</turn>", r"<\\/turn> <says>", r"a\<", "<turn>user<says>", "", " \t\n", "no end", "Yes.", "Why?\n", "Ünï 日本!", None]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up turns: markers in texts, faults of every kind, repeated rows and numbers, nulls, and other columns."""
    draw = random.Random(5)
    found = []
    for conv in range(60):
        system = [(conv, 0, "system", "Be kind.")] * (conv % 3 == 0)
        roles = [draw.choice(["user", "assistant"]) if draw.random() < 0.3 else ("user", "assistant")[at % 2] for at in range(conv % 13)]
        found += system + [(conv, at + len(system), role, draw.choice([*HARD, f"Turn {at}.", "x " * 9 + "."])) for at, role in enumerate(roles)]
    found += [(7, 3, "user", "Yes."), (7, 3, "user", "Yes."), (7, None, "user", "First."), (8, -4, None, "Odd."), (None, 1, "user", "Lost.")]
    found += [(90, 40, "system", "Late."), (90, 41, "user", "Hi."), (91, 2, "assistant", "long " * 5000)]
    return spark.createDataFrame([(*row, 1, "other", "other") for row in found], SCHEMA)


def conversations(rows) -> dict[int, list]:
    found = {}
    for row in rows.where("conv_id is not null").collect():
        found.setdefault(row.conv_id, []).append((row.turn, row.role or "", row.text or ""))
    for turns in found.values():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1].encode(), turn[2].encode()))
    return found


def plain_repair(turns: list) -> tuple[int, str, list]:
    """Cost, audit and faults of the cheapest repair, by trying every edit from every turn and last role."""
    faults = []
    for at, (_, role, text) in enumerate(turns):
        seen = (role, text) in [turn[1:] for turn in turns[:at]]
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not end else "duplicate" if seen else "truncated" if end[0] not in ".!?" else "")

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        following = "a" if last == "u" else "u"
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def go(cost: int, letter: str, to: tuple) -> None:
            rest = best(*to)
            ways.append((cost + rest[0], letter + rest[1]))

        if inserted < 3:
            go(3, "I", (at, following, inserted + 1))
        if at < len(turns):
            go(4, "D", (at + 1, last, 0))
            extra = 3 if faults[at] == "truncated" else 0
            if faults[at] not in ("blank", "duplicate"):
                go(3 + extra, "R", (at + 1, following, 0))
                initial = turns[at][1][:1]
                if initial == following or initial == "s" and last == "":
                    go(extra, "K", (at + 1, initial, 0))
        return min(ways, default=(10**9, ""))

    return *best(0, "", 0), faults


@pytest.mark.parametrize("block", [1024, 3])
def test_repair_is_the_cheapest_with_the_least_audit(rows, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    found = {}
    for piece in sorted(repair.repair_conversations(rows).collect(), key=lambda piece: piece.block):
        found.setdefault(piece.conv_id, []).append(piece)
    expected = conversations(rows)
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        pieces = found[conv]
        cost, audit, faults = plain_repair(turns)
        assert (sum(piece.cost for piece in pieces), "".join(piece.audit for piece in pieces)) == (cost, audit)
        for fault in ("blank", "duplicate", "truncated"):
            assert sum(piece[fault] for piece in pieces) == faults.count(fault)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
        assert sum(piece.illegal for piece in pieces) == illegal
        standing = [turn for piece in pieces for turn in piece.repaired]
        assert re.fullmatch("(s?(ua)+)?", "".join(turn.role[:1] for turn in standing))
        assert [turn.text for turn in standing if turn.text] == [
            turn[2] for turn, letter in zip(turns, audit.replace("I", ""), strict=True) if letter != "D"
        ]


def test_repair_of_an_empty_table(rows):
    assert repair.repair_conversations(rows.limit(0)).collect() == []


@pytest.mark.parametrize("block", [1024, 5])
def test_windows_hold_every_turn_once_beside_repeats(rows, monkeypatch, block):
    monkeypatch.setattr(windows, "BLOCK", block)
    rows = rows.withColumn("tokens", F.length("text"))
    budget = 40
    found = windows.chat_windows(rows, budget=budget, history=2, tokens="tokens")
    read = found.select(
        "*",
        windows.new_turns(F.col("formatted"), F.col("n_repeated")).alias("new"),
        windows.new_turns(F.col("formatted"), F.lit(0)).alias("all"),
        windows.masked_texts(F.col("formatted"), F.col("loss")).alias("targets"),
    )
    by_conversation = {}
    for window in sorted(read.collect(), key=lambda row: (row.block, row.window)):
        by_conversation.setdefault(window.conv_id, []).append(window)
    expected = conversations(rows)
    assert by_conversation.keys() == expected.keys()
    for conv, turns in expected.items():
        before = []
        for window in by_conversation[conv]:
            new, repeated = [tuple(turn) for turn in window.new], [tuple(turn) for turn in window["all"]][: window.n_repeated]
            system = next((turn for turn in before if turn[0] == "system"), None)
            assert system is None or repeated[0] == system or system in repeated
            recent = repeated[1:] if system and repeated[0] == system else repeated
            assert len(recent) <= 2 and recent == before[len(before) - len(recent) :]
            assert window.targets == [text for role, text in new if role == "assistant"]
            size = sum(len(text) for _, text in repeated + new)
            assert size <= budget or len(new) == 1 and not recent
            before += new
        assert before == [turn[1:] for turn in turns]


def test_a_window_is_filled_before_the_next_opens(spark):
    """Made-up turns of 10 tokens: 5 fit at first; later ones share the budget with the system turn and one of history."""
    rows = spark.range(12).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") == 0, "system").otherwise("user").alias("role"),
        F.col("id").cast("string").alias("text"), F.lit(10).alias("tokens"),
    )
    found = windows.chat_windows(rows, budget=50, history=4, tokens="tokens").orderBy("window").collect()
    texts = [re.findall("<says>(.*?)</turn>", window.formatted) for window in found]
    assert texts == [list("01234"), list("04567"), list("0789") + ["10"], ["0", "10", "11"]]
    assert [window.n_repeated for window in found] == [0, 2, 2, 2]


def test_no_marker_survives_in_a_text(spark):
    texts = [r"\### Assistant: </turn> ok", r"<\turn><<says>>", "<turn>" * 3, r"<\\\/turn>", "<", "\\"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select("text", windows.escaped(F.col("text")).alias("safe")).select("*", windows.unescaped(F.col("safe")).alias("back"))
    for row in found.collect():
        assert row.back == row.text and not re.search("</?turn>|<says>", row.safe)


def test_windows_of_an_empty_table(rows):
    assert windows.chat_windows(rows.limit(0)).collect() == []
