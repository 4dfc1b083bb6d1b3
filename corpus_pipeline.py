"""Turn raw documents into encoded training text, in stages that each work on what the one before kept.

Run all stages with ``run(spark, tables_dir)``, or take them one by one from
``STAGES``.  Every stage but the last returns the columns of ``documents``.
Rows that repeat in all columns count as copies of one document.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.chunk_dedup import exact_duplicates
from eventlake.llm.decontamination import benchmark_hits
from eventlake.llm.language_id import fit_language_model, language_predictor
from eventlake.llm.piece_encoding import piece_codec
from eventlake.llm.queries import MODEL_FILE, table
from eventlake.llm.simhash import near_duplicates
from eventlake.session import checkpoint_root

#: Working columns of the stages; documents hold none of this name.
ROW, FOUND = "_pipeline_row", "_pipeline_found"


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are in some language, known or not: those without any letter go."""
    found = language_predictor(docs, fit_language_model(docs))("text")
    return docs.withColumn(FOUND, found).where(F.col(FOUND)["letters"]).drop(FOUND)


def _kept_rows(docs: DataFrame, groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``groups`` keeps, told apart by id and a hash of all columns; each moves once."""
    rows = docs.withColumn(ROW, F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")))
    kept = groups(rows).where("kept").select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(kept, ROW).dropDuplicates([ROW]).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return _kept_rows(docs, lambda rows: exact_duplicates(rows, doc_id=ROW))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _kept_rows(docs, lambda rows: near_duplicates(rows, doc_id=ROW, shingle=4, distance=4))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = benchmark_hits(docs, table(spark, tables_dir, "benchmark"), name=FOUND)
    return found.where(F.col(FOUND)["n_hit"] == 0).drop(FOUND)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens, decoded_equal): token ids, and whether they decode to the text they came from."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    rows = docs.select("doc_id", "text", piece_codec(spark, path)("text").alias(FOUND))
    # The vocabulary writes spaces as U+2581, so that character itself comes back as a space.
    same = F.col(f"{FOUND}.decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    ids = F.col(f"{FOUND}.ids")
    return rows.select("doc_id", ids, (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"), same.alias("decoded_equal"))


STAGES = [
    ("language", with_known_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("benchmark_passages", without_benchmark_passages),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
