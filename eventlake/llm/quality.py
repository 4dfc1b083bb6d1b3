"""Score the quality of texts by how well they compress.

Two zstandard dictionaries are built, one from good and one from bad
training texts.  A text is cut into blocks, each compressed with either
dictionary; text like the good examples comes out smaller under theirs.
The difference of the two total sizes, divided by the larger, is mapped to
a probability by a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import batch_function
from eventlake.llm.training import fitted, labelled_texts

#: A dictionary helps most at the start of what is compressed, so whole texts are compressed in blocks.
BLOCK_BYTES = 1024
DICTIONARY_BYTES, LEVEL = 65536, 3


def blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]


class QualityModel:
    """The dictionaries (bad, good) and the slope and offset of the logistic curve."""

    def __init__(self, dictionaries: tuple[bytes, bytes], slope: float = 1.0, offset: float = 0.0):
        self.dictionaries, self.slope, self.offset = dictionaries, slope, offset

    def differences(self, texts: list[str | None]) -> list[float]:
        """(size under bad - size under good) / larger size, per text; 0 for an empty text."""
        settings = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        bad, good = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(data), **settings).compress
            for data in self.dictionaries
        )
        out = []
        for text in texts:
            cut = blocks(text)
            under_bad, under_good = sum(len(bad(block)) for block in cut), sum(len(good(block)) for block in cut)
            out.append((under_bad - under_good) / max(under_bad, under_good, 1))
        return out

    def score(self, texts: list[str | None]) -> list[float]:
        """The probability that each text is good."""
        height = self.slope * np.array(self.differences(texts), float) + self.offset
        return (1 / (1 + np.exp(-np.clip(height, -50, 50)))).tolist()


def _dictionaries(rows: Iterator[dict], class_bytes: int) -> bytes:
    samples: tuple[list[bytes], list[bytes]] = ([], [])
    sizes = [0, 0]
    for row in rows:
        label = int(row["label"] == 1)
        for block in blocks(row["text"]):
            if sizes[label] < class_bytes:
                samples[label].append(block)
                sizes[label] += len(block)
    return pickle.dumps(tuple(_dictionary(blocks) for blocks in samples))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the raw end of the samples where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def logistic_curve(values: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, by Newton steps; ``ridge`` keeps separable data finite."""
    inputs, weights = np.stack((values, np.ones(len(values))), axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        slope = inputs.T @ (chance - labels) + ridge * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    max_examples: int = 16000, class_bytes: int = 16 << 20,
) -> QualityModel:
    """Learn from at most ``max_examples`` labelled documents (label 1: good).

    Half of them make the dictionaries, the other half the curve; without
    any, every score is a half.  A dictionary is built from ``class_bytes`` of
    its class's texts at most, which bounds the memory of the task that does it.
    """
    sample = labelled_texts(docs, labels, doc_id, text, label, max_examples).persist()
    try:
        for_curve = F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2)) == 0
        model = QualityModel(pickle.loads(fitted(sample.where(~for_curve), partial(_dictionaries, class_bytes=class_bytes))))
        difference = batch_function(docs.sparkSession, model, QualityModel.differences, "double", pa.float64())
        pairs = sample.where(for_curve).select(difference("text"), "label").toPandas().to_numpy(float)
        return QualityModel(model.dictionaries, *logistic_curve(pairs[:, 0], (pairs[:, 1] == 1).astype(float)))
    finally:
        sample.unpersist()


def quality_scorer(docs: DataFrame, model: QualityModel) -> Callable[[Column], Column]:
    """A column function: text to the probability that it is good."""
    return batch_function(docs.sparkSession, model, QualityModel.score, "double", pa.float64())
