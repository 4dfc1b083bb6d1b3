"""Identify the language of texts with a sparse linear model over character n-grams.

Features are TF-IDF weights of hashed letter n-grams.  A multinomial
logistic regression learns from a bounded sample, one example at a time,
by follow-the-regularised-leader steps with elastic-net penalties; a
temperature fitted on examples kept aside then turns its scores into
probabilities that match how often it is right.  Document frequencies
cover all training texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import batch_function
from eventlake.llm.hashed_ngrams import FollowTheRegularisedLeader, letter_stream, ngram_slots, softmax
from eventlake.llm.training import drawn_rows, fitted

SIZES, SLOTS = (1, 2, 3), 1 << 14
#: Answer for texts without a letter, and for all texts where no language is known.
UNDETERMINED = "und"
#: Of the sample, one example in so many is kept for the temperature.
KEPT_ASIDE = 5


def _counts(text: str | None) -> np.ndarray | None:
    letters = letter_stream(text)
    return np.bincount(ngram_slots(letters, SIZES, SLOTS), minlength=SLOTS) if len(letters) > 1 else None


def document_frequencies(texts: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """How many texts have letters, and in how many of them each feature slot occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if (counts := _counts(value)) is not None:
                    found[:SLOTS] += counts > 0
                    found[SLOTS] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(at, pa.int64()), "texts": pa.array(found[at], pa.int64())})

    rows = texts.select(text).mapInArrow(count, "slot bigint, texts bigint").groupBy("slot").agg(F.sum("texts"))
    found = np.zeros(SLOTS + 1, np.int64)
    for slot, number in rows.collect():
        found[slot] = number
    return int(found[SLOTS]), found[:SLOTS]


class LanguageModel:
    """Classes, inverse document frequencies and temperature-scaled weights."""

    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray):
        self.languages, self.idf, self.weights = languages, idf, weights

    def predict(self, texts: list[str | None]) -> list[dict]:
        """Language and probability of each text, and whether it has letters.

        Texts without a letter are undetermined with probability 0, and so
        is every text if the model knows no language.
        """
        out = []
        for text in texts:
            counts = _counts(text)
            if counts is None or not self.languages:
                out.append({"language": UNDETERMINED, "score": 0.0, "letters": counts is not None})
                continue
            at, values = _weighted(counts, self.idf)
            chances = softmax(values @ self.weights[at])
            out.append({"language": self.languages[int(chances.argmax())], "score": float(chances.max()), "letters": True})
        return out


def _weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    values = counts[at] * idf[at]
    return at, values / np.linalg.norm(values)


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores, over a grid, under which the labels kept aside are likeliest."""
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(
    texts: DataFrame, text: str = "text", language: str = "lang", max_examples: int = 6000,
    alpha: float = 1.0, l1: float = 0.01, l2: float = 0.1,
) -> LanguageModel:
    """Learn from rows with a language; at most ``max_examples`` of them teach the weights.

    Without any such row, the model leaves every text undetermined.
    """
    known = texts.select(F.col(text).alias("text"), F.col(language).alias("language")).where("language is not null")
    languages = sorted(row[0] for row in known.select("language").distinct().collect())
    number, frequency = document_frequencies(known)
    idf = np.log((1 + number) / (1 + frequency)) + 1
    if not number:
        return LanguageModel([], idf, np.zeros((SLOTS, 0)))

    def fit(rows: Iterator[dict]) -> bytes:
        model, aside = FollowTheRegularisedLeader(SLOTS, len(languages), alpha, l1, l2), []
        for at, row in enumerate(rows):
            counts = _counts(row["text"])
            if counts is None:
                continue
            example = (*_weighted(counts, idf), languages.index(row["language"]))
            if at % KEPT_ASIDE == KEPT_ASIDE - 1:
                aside.append(example)
            else:
                model.learn(*example)
        weights = model.weights()
        if aside:
            scores = np.array([values @ weights[slots] for slots, values, _ in aside])
            weights /= _temperature(scores, np.array([label for *_, label in aside]))
        return pickle.dumps(weights.astype(np.float32))

    weights = pickle.loads(fitted(drawn_rows(known, ["text", "language"], max_examples), fit))
    return LanguageModel(languages, idf, weights)


def language_predictor(docs: DataFrame, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text to a struct of its likeliest language, the probability of that, and whether it has letters."""
    out = pa.struct([("language", pa.string()), ("score", pa.float64()), ("letters", pa.bool_())])
    kind = "struct<language:string,score:double,letters:boolean>"
    return batch_function(docs.sparkSession, model, LanguageModel.predict, kind, out)
