"""Exact deduplication of texts that are equal but for white space, by recipes of content-defined chunks.

Each text, without its white space, is cut after sentence ends, so that
equal passages give equal chunks wherever they stand.  Chunks get short
identifiers, and one pass over the distinct chunks proves that no
identifier stands for two different ones.  A text's recipe is the ordered
list of its identifiers: equal recipes mean equal texts, so from there on
only recipes are moved and compared.  All work is done by built-in
functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import checkpointed

WHITE_SPACE = " \t\n\v\f\r"
#: A chunk ends at the first sentence end after its least length, or at its greatest length.
CHUNK = r"(?s).{1000,4000}?(?<=[.!?;。])|.{1,4000}"
#: Identifiers of a chunk, shortest first; a longer one is used only if a shorter one stands for two chunks.
IDENTIFIERS: tuple[Callable[[Column], Column], ...] = (
    lambda chunk: F.xxhash64(chunk),
    lambda chunk: F.sha2(chunk, 256),
)


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return text


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(without_white_space(text), F.lit(CHUNK), F.lit(0))


def verified_identifier(
    docs: DataFrame, text: str, identifiers: Sequence[Callable[[Column], Column]]
) -> Callable[[Column], Column]:
    """The first of ``identifiers`` that tells all distinct chunks of ``docs`` apart."""
    chunks = docs.select(F.explode(_chunks(F.col(text))).alias("chunk"))
    for identifier in identifiers:
        named = chunks.select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return identifier
    raise ValueError("no identifier tells all chunks apart")


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    identifiers: Sequence[Callable[[Column], Column]] = IDENTIFIERS,
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Of equal texts, the one with the most characters stays, then the
    smallest id; null ids come last.  Of rows that repeat an id and a text,
    one is kept.  Null and empty texts are equal to each other.
    """
    identifier = verified_identifier(docs, text, identifiers)
    recipes = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.length(text), F.lit(0)).alias("length"),
        F.sha2(without_white_space(F.col(text)), 256).alias("text_sha256"),
        F.transform(_chunks(F.col(text)), identifier).alias("recipe"),
    )
    recipes = checkpointed(recipes.groupBy(*recipes.columns).agg(F.count("*").alias("copies")))
    rank = F.struct((-F.col("length")).alias("shorter"), F.isnull("doc_id").alias("unnamed"), "doc_id")
    groups = recipes.groupBy("recipe").agg(F.sum("copies").alias("group_size"), F.min(rank).alias("first"))
    # Dealt out anew, so that the join may split a group that holds a large share of all rows.
    groups = groups.repartition(groups.sparkSession.sparkContext.defaultParallelism)
    rows = recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (rank == F.col("first")).alias("is_first"),
        "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    )
    first = F.coalesce("is_first", F.lit(False)) & (F.col("copy") == 1)
    return rows.select("doc_id", "keep_id", "group_size", first.alias("kept"), "text_sha256")
