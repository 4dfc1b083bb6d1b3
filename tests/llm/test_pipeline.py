"""The corpus pipeline: each stage takes effect, and clean documents come through."""

import corpus_pipeline
from eventlake.llm.queries import table
from pyspark.sql import functions as F


def test_stages_on_made_up_rows(spark, sf001):
    item = table(spark, sf001, "benchmark").first().text
    base = table(spark, sf001, "documents").where("length(text) > 400")
    clean = base.orderBy("doc_id").limit(12).withColumn("text", F.concat("text", F.lit(" own words "), "doc_id"))
    columns = clean.columns
    copies = clean.limit(3).withColumn("doc_id", F.col("doc_id") + 10_000_000).withColumn("text", F.concat("text", F.lit("\n")))
    leaked = clean.limit(2).withColumn("doc_id", -F.col("doc_id") - 5).withColumn("text", F.lit(f"See {item} here"))
    empty = spark.createDataFrame([(None, None, None, None, None), (77, "12 !!", None, "x", 5)], clean.schema)
    docs = clean.unionByName(copies).unionByName(leaked).unionByName(empty).unionByName(clean.limit(2))
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).persist()
        seen.append(docs.count())
        if name != "encoding":
            assert docs.columns == columns
    # 21 rows: 2 without letters go, then 3 copies, 2 repeated rows and one of the two equal leaks, then the other leak.
    assert seen[0] == 19
    assert seen[1] == 13
    assert seen[3] == seen[4] <= 12
    assert docs.where("not decoded_equal").count() == 0


def test_documents_without_a_labelled_language_stay(spark, sf001):
    """Made-up rows, none of them labelled."""
    docs = table(spark, sf001, "documents").where("length(text) > 400").limit(5).withColumn("lang", F.lit(None).cast("string"))
    docs = docs.unionByName(docs.limit(1).withColumn("text", F.lit("12 !!")))
    kept = corpus_pipeline.with_known_language(spark, docs, sf001)
    assert kept.count() == 5
    assert kept.where("text = '12 !!'").count() == 0


def test_no_documents(spark, sf001):
    docs = table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
