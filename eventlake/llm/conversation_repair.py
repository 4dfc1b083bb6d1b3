"""Repair the order of roles in damaged conversations at the least cost.

A repaired conversation is empty, or user and assistant take turns after at
most one system turn.  Turns may be kept, given another role or deleted, and
empty ones inserted; the *audit* is the string of these edits' initials
(``K``, ``R``, ``D``, ``I``), and of equally cheap repairs the one with the
least audit counts.

The state after some turns is the last role that stands, so there are four.
Hirschberg's divide and conquer finds the repair: costs that run forward from
the start and backward from the end, four numbers each, meet in the middle;
the best state to cross there splits the task in two.  No table of all turns
and states is ever kept.  Forward costs carry the rank of their least audits,
which settles ties: each audit up to a turn ends in that turn's own edit, so
none continues another, and the ranks decide alone.

Conversations of any length are cut at multiples of ``BLOCK`` turn numbers.
The same vectors meet at these borders first, from one small summary a
block, and every block is then repaired by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventlake.llm.columns import broadcast_if_small, turn_block
from eventlake.session import checkpoint_root

#: Turn numbers that are repaired in one piece.
BLOCK = 1024
#: Blocks that a task holds as Python objects at a time.
SLICE = 256

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state that an inserted or changed turn leads to, by the state before it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
INSERT, RELABEL, DELETE, TRUNCATED = 3, 3, 4, 3
NEVER = 1 << 40

#: What costs to add after the last turn to end well, by state.
ENDING = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
WHITE = " \t\n\v\f\r"


@cache
def edits(initial: str, fault: str) -> list[tuple[int, int, str, int]]:
    """(cost, state before, edits, state after) of every way past a turn: insertions, then its own edit."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(before: int, after: int, cost: int, letters: str) -> None:
        ways[before, after] = min(ways.get((before, after), (NEVER, "")), (cost, letters))

    extra = TRUNCATED if fault == "truncated" else 0
    for before in STATES:
        state = before
        for inserted in range(3):
            cost, letters = INSERT * inserted, "I" * inserted
            offer(before, state, cost + DELETE, letters + "D")
            if fault not in ("blank", "duplicate"):
                offer(before, NEXT[state], cost + RELABEL + extra, letters + "R")
                if initial == "s" and state == START:
                    offer(before, SYSTEM, cost + extra, letters + "K")
                if initial == ROLE[NEXT[state]][0]:
                    offer(before, NEXT[state], cost + extra, letters + "K")
            state = NEXT[state]
    return [(cost, before, letters, after) for (before, after), (cost, letters) in ways.items()]


def forward(turns: list[tuple[str, str]], start: int) -> list[tuple[int, int]]:
    """(cost, rank of the least audit) to reach each state from ``start`` over all turns."""
    reached = [(0 if state == start else NEVER, 0) for state in STATES]
    for turn in turns:
        best = [(NEVER, 0, "")] * 4
        for cost, before, letters, after in edits(*turn):
            so_far, rank = reached[before]
            best[after] = min(best[after], (so_far + cost, rank, letters))
        order = sorted(way[1:] for way in best)
        reached = [(min(way[0], NEVER), order.index(way[1:])) for way in best]
    return reached


def backward(turns: list[tuple[str, str]], ends: list[int]) -> list[int]:
    """The cost from each state over all turns and on, where ``ends`` gives what each state costs after them."""
    for turn in reversed(turns):
        left = [NEVER] * 4
        for cost, before, _, after in edits(*turn):
            left[before] = min(left[before], cost + ends[after])
        ends = left
    return ends


def crossing(reached: list[tuple[int, int]], left: list[int]) -> int:
    """The state where forward and backward costs meet best; of equal ones that with the least audit."""
    return min(STATES, key=lambda state: (reached[state][0] + left[state], reached[state][1]))


def audit(turns: list[tuple[str, str]], start: int, end: int) -> list[str]:
    """The cheapest edits that lead from state ``start`` to ``end``, one string a turn."""
    if len(turns) <= 1:
        return [letters for turn in turns for _, before, letters, after in edits(*turn) if (before, after) == (start, end)]
    half = len(turns) // 2
    meet = crossing(forward(turns[:half], start), backward(turns[half:], [0 if state == end else NEVER for state in STATES]))
    return audit(turns[:half], start, meet) + audit(turns[half:], meet, end)


def profile(rows: list[dict]) -> list[tuple[str, str]]:
    """Role initial and first fault of each row: blank, duplicate of an earlier row, truncated, or none."""
    seen, found = set(), []
    for row in rows:
        text, key = row["text"].rstrip(WHITE), (row["role"], row["text"])
        fault = "blank" if not text else "duplicate" if row["seen"] or key in seen else "" if text[-1] in ".!?" else "truncated"
        seen.add(key)
        found.append((row["role"][:1], fault))
    return found


def repaired(rows: list[dict], letters: list[str], start: int) -> list[dict]:
    """The turns that stand after the edits."""
    state, kept = start, []
    for at, edited in enumerate(letters):
        for letter in edited:
            if letter == "D":
                continue
            role, text = ("", "") if letter == "I" else (rows[at]["role"], rows[at]["text"])
            state = SYSTEM if letter == "K" and role[:1] == "s" else NEXT[state]
            kept.append({"role": role if letter == "K" else ROLE[state], "text": text})
    return kept


BORDERS = "block bigint, start int, end int, initial string"
PIECE = "block bigint, audit string, repaired array<struct<role string, text string>>, cost bigint, " + (
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, first_turn bigint, last_turn bigint, n_turns bigint"
)


def repaired_piece(piece: dict) -> dict:
    """One block of a conversation, repaired between the states at its borders (the last block chooses its end)."""
    rows, start, end = piece["turns"], piece["start"], piece["end"]
    turns, ending = profile(rows), (0, "")
    if end is None:
        end = crossing(forward(turns, start), [ENDING[state][0] for state in STATES])
        ending = ENDING[end]
    letters = audit(turns, start, end)
    initials = [piece["initial"]] * (piece["initial"] is not None) + [initial for initial, _ in turns]
    numbers = {row["turn"] for row in rows} - {None}
    faults = [fault for _, fault in turns]
    spent = forward(turns, start)[end][0] + ending[0]
    return {
        "block": piece["block"],
        "audit": "".join(letters) + ending[1],
        "repaired": repaired([*rows, {}], [*letters, ending[1]], start),
        "cost": spent,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "first_turn": min(numbers, default=None),
        "last_turn": max(numbers, default=None),
        "n_turns": len(numbers),
    }


def summary(piece: dict) -> dict:
    """What the rest of a conversation needs to know of a block: costs and ranks between all states, and its last role."""
    turns = profile(piece["turns"])
    ways = [way for start in STATES for way in forward(turns, start)]
    return {"block": piece["block"], "costs": [w[0] for w in ways], "ranks": [w[1] for w in ways], "last": turns[-1][0]}


def borders(pieces: pd.DataFrame) -> pd.DataFrame:
    """The states at which the cheapest repair of one conversation enters and leaves each of its blocks."""
    pieces = pieces.sort_values("block")
    ways = [
        [list(zip(costs[at : at + 4], ranks[at : at + 4], strict=True)) for at in range(0, 16, 4)]
        for costs, ranks in zip(pieces["costs"], pieces["ranks"], strict=True)
    ]
    left = [[ENDING[state][0] for state in STATES]]
    for way in reversed(ways[1:]):
        left.append([min(way[a][b][0] + left[-1][b] for b in STATES) for a in STATES])
    states = [START]
    for way in ways:
        states.append(crossing(way[states[-1]], left.pop()))
    ends = pd.array([*states[1:-1], None], "Int32")
    return pieces[["id", "block"]].assign(start=states[:-1], end=ends, initial=pieces["last"].shift(1))


def _mapped(pieces: DataFrame, work: Callable[[dict], dict], columns: str) -> DataFrame:
    """``work`` applied to each row, beside the row's id."""
    schema = T.StructType([pieces.schema["id"], *T.StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE).to_pylist()
                yield pa.RecordBatch.from_pylist([{"id": row["id"], **work(row)} for row in rows], arrow)

    return pieces.mapInArrow(run, schema)


def _pieces(rows: DataFrame) -> DataFrame:
    turn = F.struct("turn", "role", "text", "seen")
    return rows.groupBy("id", "block").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _long_pieces(rows: DataFrame) -> DataFrame:
    """Blocks of conversations that have several, with the states at their borders."""
    copy = F.sha2(F.concat_ws("\0", "role", "text"), 256)
    rows = rows.withColumn("copy", copy)
    again = rows.groupBy("id", "copy").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    again = broadcast_if_small(again.where("first < last").drop("last"))
    rows = rows.join(again, ["id", "copy"], "left").withColumn("seen", F.coalesce(F.col("first") < F.col("block"), F.lit(False)))
    pieces = _pieces(rows).checkpoint()
    ways = _mapped(pieces, summary, "block bigint, costs array<bigint>, ranks array<int>, last string")
    schema = T.StructType([pieces.schema["id"], *T.StructType.fromDDL(BORDERS).fields])
    return pieces.join(broadcast_if_small(ways.groupBy("id").applyInPandas(borders, schema)), ["id", "block"])


def repair_conversations(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Repair every conversation; one row per conversation and ``block`` of turn numbers, in the order of blocks.

    Turns are taken by number (nulls first), then role and text; null roles
    and texts count as empty, rows without a conversation are left out, and
    other columns are ignored.  A turn is *blank* (white space only), a
    *duplicate* (role and text stood earlier in the conversation) or
    *truncated* (does not end in ``.``, ``!`` or ``?``), whichever comes
    first.  Blank and duplicate turns must go; a truncated one that stays
    costs 3.  ``audit`` holds the edits, ``repaired`` the turns that stand,
    ``cost`` what the edits cost.  Beside them stand the counts of faults and
    of ``illegal`` neighbours (by role initials; the first turn of a block
    looks back to the block before), and the first, last and number of
    distinct turn numbers.  An empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("id"),
        turn_block(turn, BLOCK).alias("block"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(False).alias("seen"),
    )
    long = broadcast_if_small(rows.where("block > 0").select("id").distinct())
    whole = _pieces(rows.join(long, "id", "left_anti")).selectExpr("*", f"{START} start", "int(null) end", "string(null) initial")
    pieces = whole.unionByName(_long_pieces(rows.join(long, "id", "left_semi").drop("seen")))
    return _mapped(pieces, repaired_piece, PIECE).withColumnRenamed("id", conv_id)
