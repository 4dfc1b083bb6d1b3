"""Text classifiers: accuracy on rows they did not learn from, and defined results for odd rows."""

import pytest
from eventlake.llm import queries
from eventlake.llm.language_id import fit_language_model, language_predictor
from eventlake.llm.quality import fit_quality_model, quality_scorer
from eventlake.llm.toxicity import fit_toxicity_model, toxicity_scorer

ODD_TEXTS = [(1, None), (2, ""), (3, " 12 !"), (4, "a"), (5, "word " * 60000)]


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_languages_of_held_out_documents(spark, sf01):
    truth = queries.table(spark, sf01, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf01).where("held_out").join(truth, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    ("query", "label", "least"), [(queries.document_toxicity, "toxic", 0.97), (queries.document_quality, "quality", 0.95)]
)
def test_scores_of_held_out_documents(spark, sf01, query, label, least):
    truth = queries.table(spark, sf01, "labels").select("doc_id", label)
    rows = query(spark, sf01).where("held_out").join(truth, "doc_id").collect()
    good = [row.score for row in rows if row[label] == 1]
    other = [row.score for row in rows if row[label] == 0]
    ordered = sum((a > b) + (a == b) / 2 for a in good for b in other) / (len(good) * len(other))
    assert ordered > least
    assert sum(row.predicted == row[label] for row in rows) / len(rows) > least


def test_odd_texts(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    known = spark.createDataFrame(
        [("the cat sat on the mat", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("el gato", None)] * 3,
        "text string, lang string",
    )
    predict = language_predictor(docs, fit_language_model(known))
    found = [row[0] for row in docs.orderBy("doc_id").select(predict("text")).collect()]
    assert [row.language for row in found[:3]] == ["und"] * 3
    assert all(row.language in ("en", "de") and 0 < row.score <= 1 for row in found[3:])
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (5, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    for fit, scorer in ((fit_toxicity_model, toxicity_scorer), (fit_quality_model, quality_scorer)):
        for some in (labels, labels.limit(0)):
            score = scorer(docs, fit(docs, some, label="toxic"))
            assert all(0 <= row[0] <= 1 for row in docs.select(score("text")).collect())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    none = spark.createDataFrame([], "text string, lang string")
    predict = language_predictor(docs, fit_language_model(none))
    assert {row[0].language for row in docs.select(predict("text")).collect()} == {"und"}
