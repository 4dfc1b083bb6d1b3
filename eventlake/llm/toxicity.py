"""Score the toxicity of texts with a linear model over character n-grams.

Each n-gram counts by its presence, scaled by the naive Bayes log ratio of
how often toxic and other training texts hold it.  The weights on top are
learned one example at a time and stay zero for n-grams without use.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import batch_function
from eventlake.llm.hashed_ngrams import FollowTheRegularisedLeader, letter_stream, ngram_slots
from eventlake.llm.training import fitted, labelled_texts

SIZES, SLOTS = (4, 5), 1 << 18


class _Presence:
    """Distinct feature slots of a text; slot 0 is always there and carries the base rate."""

    def __init__(self):
        self.seen = np.zeros(SLOTS, bool)

    def __call__(self, text: str | None) -> np.ndarray:
        self.seen[0] = True
        letters = letter_stream(text)
        if len(letters) >= min(SIZES):
            self.seen[ngram_slots(letters, tuple(size for size in SIZES if size <= len(letters)), SLOTS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


def log_ratios(sample: DataFrame) -> np.ndarray:
    """Per slot, the log of its share among label-1 texts over its share among label-0 texts, both smoothed by one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence, found = _Presence(), np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found[int(row["label"] == 1), presence(row["text"])] += 1
        label, slot = np.nonzero(found)
        columns = {"label": label, "slot": slot, "texts": found[label, slot]}
        yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    rows = sample.select("text", "label").mapInArrow(count, "label bigint, slot bigint, texts bigint")
    counts = np.ones((2, SLOTS))
    for label, slot, number in rows.groupBy("label", "slot").agg(F.sum("texts")).toPandas().itertuples(index=False):
        counts[label, slot] += number
    other, toxic = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(toxic / other)
    ratios[0] = 1.0
    return ratios


class ToxicityModel:
    """One weight per slot, already multiplied by its log ratio."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, texts: list[str | None]) -> list[float]:
        """The probability that each text is toxic; an empty text gets the base rate."""
        out = []
        for text in texts:
            letters, total = letter_stream(text), float(self.weights[0])
            if len(letters) >= min(SIZES):
                slots = ngram_slots(letters, tuple(size for size in SIZES if size <= len(letters)), SLOTS)
                used = np.unique(slots[self.weights[slots] != 0])
                total += float(self.weights[used[used > 0]].sum())
            out.append(float(1 / (1 + np.exp(-np.clip(total, -50, 50)))))
        return out


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    max_examples: int = 12000, alpha: float = 0.3, l1: float = 2.0, l2: float = 1.0,
) -> ToxicityModel:
    """Learn from at most ``max_examples`` labelled documents (label 1: toxic); without any, every score is a half."""
    sample = labelled_texts(docs, labels, doc_id, text, label, max_examples).persist()
    try:
        ratios = log_ratios(sample)

        def fit(rows: Iterator[dict]) -> bytes:
            presence, model = _Presence(), FollowTheRegularisedLeader(SLOTS, 2, alpha, l1, l2)
            for row in rows:
                slots = presence(row["text"])
                model.learn(slots, ratios[slots], int(row["label"] == 1))
            weights = model.weights()
            return pickle.dumps(((weights[:, 1] - weights[:, 0]) * ratios).astype(np.float32))

        return ToxicityModel(pickle.loads(fitted(sample, fit)))
    finally:
        sample.unpersist()


def toxicity_scorer(docs: DataFrame, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: text to the probability that it is toxic."""
    return batch_function(docs.sparkSession, model, ToxicityModel.score, "double", pa.float64())
