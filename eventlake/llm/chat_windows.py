"""Format conversations as training windows of a bounded number of tokens, with built-in functions only.

A window holds whole turns.  Prefix sums of the turns' tokens tell how far a
span of new turns may reach; before it the window repeats the system turn and
a few turns of history, which are there to be read, not learned again.  The
loss mask covers the texts of new assistant turns, so each is a target once.

A turn is written ``<turn>role<says>text</turn>``.  Where a role or text
contains such a marker, a backslash goes in after its ``<``; markers with
backslashes get one more, so taking one away restores every text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import turn_block

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
#: Turn numbers whose windows are worked out together; no span of new turns reaches from one block into the next.
BLOCK = 1024


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*(?:/?turn|says)>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*(?:/?turn|says)>)", "<$1")


def estimated_tokens(text: Column) -> Column:
    """A rough token count: one for every four characters of a word, one for every other mark."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once; named inside a lambda, it would be worked out for each element."""
    return F.transform(F.array(value), lambda known: use(known))[0]


def _with_repeats(turns: DataFrame, history: int) -> DataFrame:
    """Turns by block, with copies (``own`` is false) of earlier turns that windows of later blocks may repeat."""
    own = turns.withColumn("own", F.lit(True))
    later = turns.where("block > 0").select("id", "block").distinct()
    near_end = F.pmod("turn", F.lit(BLOCK)) >= BLOCK - history
    tail = turns.where(near_end & (F.col("turn") >= 0)).withColumn("block", F.col("block") + 1)
    tail = tail.join(later, ["id", "block"], "left_semi")
    system = turns.where("role = 'system'").groupBy("id").agg(F.min(F.struct("turn", "role", "text", "tokens", "block")).alias("first"))
    system = later.join(system.select("id", "first.turn", "first.role", "first.text", "first.tokens", F.col("first.block").alias("home")), "id")
    # Next to its own block it may be in the tail already.
    system = system.where((F.col("block") > F.col("home") + 1) | (F.col("block") > F.col("home")) & ~F.coalesce(near_end, F.lit(False)))
    return own.unionByName(tail.unionByName(system.drop("home")).withColumn("own", F.lit(False)))


def _windows(turns: Column, budget: int, history: int) -> Column:
    """The windows over one block of turns in order: the turns of each, and how many of them are repeated."""
    ends = F.aggregate(
        turns,
        F.array(F.lit(0).cast("bigint")),
        lambda sums, turn: F.array_append(sums, F.element_at(sums, -1) + turn["tokens"]),
    )
    system = F.array_position(F.transform(turns, lambda turn: turn["role"]), "system").cast("int") - 1

    def tokens(known: Column, head: Column, stop: Column) -> Column:
        """What turns ``head`` to ``stop`` take, with the system turn where it stands before them."""
        before = (known["system"] >= 0) & (known["system"] < head)
        retained = known["ends"][known["system"] + 1] - known["ends"][known["system"]]
        return known["ends"][stop] - known["ends"][head] + F.when(before, retained).otherwise(0)

    def first_repeated(known: Column, at: Column) -> Column:
        def usable(head: Column) -> Column:
            close = known["turns"][head]["turn"] >= known["turns"][at]["turn"] - history
            short = known["ends"][at] - known["ends"][head] <= budget // 4
            return (head == at) | close & short & (tokens(known, head, at + 1) <= budget)

        return F.filter(F.sequence(F.greatest(at - history, F.lit(0)), at), usable)[0]

    def span(head: Column, start: Column, stop: Column) -> Column:
        return F.struct(head.alias("head"), start.alias("start"), stop.alias("stop"))

    def add(known: Column, spans: Column, at: Column) -> Column:
        last = F.element_at(spans, -1)
        fits = F.when(F.size(spans) > 0, tokens(known, last["head"], at + 1) <= budget).otherwise(False)
        longer = F.array_append(F.slice(spans, 1, F.size(spans) - 1), span(last["head"], last["start"], at + 1))
        another = F.array_append(spans, span(first_repeated(known, at), at, at + 1))
        return F.when(~known["turns"][at]["own"], spans).when(fits, longer).otherwise(another)

    def window(known: Column, span: Column) -> Column:
        shown = F.slice(known["turns"], span["head"] + 1, span["stop"] - span["head"])
        before = (known["system"] >= 0) & (known["system"] < span["head"])
        retained = F.when(before, F.slice(known["turns"], known["system"] + 1, 1)).otherwise(F.slice(known["turns"], 1, 0))
        return F.struct(
            F.concat(retained, shown).alias("turns"),
            (span["start"] - span["head"] + before.cast("int")).alias("n_repeated"),
        )

    def cut(known: Column) -> Column:
        none = F.array().cast("array<struct<head:int,start:int,stop:int>>")
        spans = F.aggregate(F.sequence(F.lit(0), F.size(known["turns"]) - 1), none, lambda spans, at: add(known, spans, at))
        return F.transform(spans, lambda span: window(known, span))

    return _let(F.struct(turns.alias("turns"), ends.alias("ends"), system.alias("system")), cut)


def chat_windows(
    rows: DataFrame,
    budget: int = 2048,
    history: int = 4,
    tokens: str | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Windows of at most ``budget`` tokens over every conversation, in the order of ``block`` and ``window``.

    ``formatted`` is the text of a window.  Its first ``n_repeated`` turns
    are repeats: the first system turn, then up to ``history`` turns that take
    no more than a quarter of the budget.  ``loss`` lists where the texts of
    new assistant turns stand in ``formatted`` (``start`` from 0 and
    ``length``, in characters).  A turn that exceeds the budget by itself is
    never cut but gets a window of its own.  ``tokens`` names a column of
    token counts; without it they are estimated.

    Turns are taken by number (nulls first), then role and text; repeated rows
    are turns of their own, null roles and texts count as empty, and rows
    without a conversation are left out.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    content = F.coalesce(text, F.lit(""))
    count = F.coalesce(tokens, F.lit(0)) if tokens else estimated_tokens(content)
    turns = rows.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("id"),
        turn_block(turn, BLOCK).alias("block"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        content.alias("text"),
        count.cast("bigint").alias("tokens"),
    )
    row = F.struct("turn", "role", "text", "tokens", "own")
    blocks = _with_repeats(turns, history).groupBy("id", "block").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    windows = blocks.select("id", "block", F.posexplode(_windows(F.col("turns"), budget, history)).alias("window", "found"))

    def shown(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), escaped(turn["role"]), F.lit(SAYS))
        target = turn["own"] & (turn["role"] == "assistant")
        return F.struct(head.alias("head"), escaped(turn["text"]).alias("text"), target.alias("target"))

    parts = windows.select("id", "block", "window", "found.n_repeated", F.transform("found.turns", shown).alias("parts"))
    return parts.select(
        F.col("id").alias(conv_id),
        "block",
        "window",
        F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["text"], F.lit(CLOSE))), "").alias("formatted"),
        "n_repeated",
        _targets(F.col("parts"), F.col("n_repeated")).alias("loss"),
    )


def _targets(parts: Column, n_repeated: Column) -> Column:
    """Where the targets among the turns after the first ``n_repeated`` stand in their window."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("turn"), F.array().cast("array<struct<start:int,length:int>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin, length = state["at"] + F.length(part["head"]), F.length(part["text"])
        place = F.struct(begin.alias("start"), length.alias("length"))
        target = part["target"] & (state["turn"] >= n_repeated)
        return F.struct(
            (begin + length + len(CLOSE)).alias("at"),
            (state["turn"] + 1).alias("turn"),
            F.when(target, F.array_append(state["found"], place)).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(parts, start, step, lambda state: state["found"])


def new_turns(formatted: Column, n_repeated: Column) -> Column:
    """Read a window back: role and text of its turns that are not repeats."""
    turns = F.split(formatted, CLOSE)
    turns = F.slice(turns, n_repeated + 1, F.size(turns) - 1 - n_repeated)

    def read(turn: Column) -> Column:
        halves = F.split(turn, SAYS)
        role = F.substring(halves[0], len(OPEN) + 1, 2**31 - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(turns, read)


def masked_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask of a window."""
    return F.transform(loss, lambda place: unescaped(F.substring(formatted, place["start"] + 1, place["length"])))
