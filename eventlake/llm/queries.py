"""Reports that apply the text operators to whole tables; each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.centroids import clustered
from eventlake.llm.chunk_dedup import exact_duplicates
from eventlake.llm.decontamination import benchmark_hits
from eventlake.llm.language_id import fit_language_model, language_predictor
from eventlake.llm.license_scan import license_scanner
from eventlake.llm.page_text import extract_pages
from eventlake.llm.piece_encoding import piece_codec
from eventlake.llm.quality import fit_quality_model, quality_scorer
from eventlake.llm.repeated_spans import cut_texts, text_key
from eventlake.llm.simhash import near_duplicates
from eventlake.llm.toxicity import fit_toxicity_model, toxicity_scorer

MODEL_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_fold(doc_id: str, folds: int) -> Column:
    """The fold of a row, from 0, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which row of each group stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", id_fold("doc_id", 3) == 1)
    model = fit_language_model(docs.where(~F.col("held_out")))
    predicted = docs.select("doc_id", "held_out", language_predictor(docs, model)("text").alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates(table(spark, tables_dir, "documents"), shingle=4, distance=4)
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's encoding and of the text decoded from it."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = table(spark, tables_dir, "documents").select("doc_id", piece_codec(spark, path)("text").alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_scanner(docs)("text").alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_base",
        "found.first_word",
        "found.last_word",
        F.array_join("found.base_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the documents is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_toxicity_model(docs, labels.where(id_fold("doc_id", 5) != 0))
    return _scored(docs, toxicity_scorer(docs, model)("text"), least=0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the documents is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_quality_model(docs, labels.where(id_fold("doc_id", 5) != 0))
    return _scored(docs, quality_scorer(docs, model)("text"), least=0.3)


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    rows = docs.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= least).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document loses when passages of 200 bytes that stand anywhere else are cut out."""
    docs = table(spark, tables_dir, "documents")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", text_key("text").alias("key"), F.octet_length(data).alias("n_bytes"), F.sha2(data, 256).alias("whole")
    )
    cut = cut_texts(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept"))
    # Dealt out anew, so that the join may split a text that many rows share.
    cut = cut.repartition(spark.sparkContext.defaultParallelism)
    none = F.lit(0).cast("bigint")
    return rows.join(cut, "key", "left").select(
        "doc_id",
        F.col("n_bytes").cast("bigint").alias("n_bytes"),
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept", "whole").alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items too, and in how many of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole embedding after three rounds, with distances in exact integers."""
    return clustered(table(spark, tables_dir, "embeddings"), size=64, scale=64, count=16, rounds=3, seed=1)
