"""Character n-grams of whole texts as hashed features, and a linear learner over them."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Multiplier of the rolling combination and of the final spread of bits.
_STEP, _SPREAD = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


@cache
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letter_stream(text: str | None) -> np.ndarray:
    """Lower-case letters of the whole text; any run of other characters, and both ends, become one 0."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = np.concatenate(([0], _letters()[codes], [0])).astype(np.uint32)
    keep = letters != 0
    keep[1:] |= keep[:-1]
    keep[0] = True
    return letters[keep]


def ngram_slots(stream: np.ndarray, sizes: tuple[int, ...], slots: int) -> np.ndarray:
    """The feature slot (below ``slots``, a power of two) of every n-gram of each size in ``stream``."""
    shift = np.uint32(33 - slots.bit_length())
    out, rolled = [], stream
    for size in range(1, max(sizes) + 1):
        if size > 1:
            rolled = rolled[:-1] * _STEP + stream[size - 1 :]
        if size in sizes:
            mixed = (rolled + np.uint32(size)) * _SPREAD
            out.append(((mixed ^ (mixed >> np.uint32(15))) * _STEP) >> shift)
    return np.concatenate(out).astype(np.int64)


class FollowTheRegularisedLeader:
    """Multinomial logistic regression with per-coordinate steps and elastic-net penalties.

    Weights stay exactly zero until their accumulated gradient exceeds the
    absolute penalty ``l1``; ``l2`` shrinks the others.
    """

    def __init__(self, slots: int, classes: int, alpha: float, l1: float, l2: float):
        self.z, self.n = np.zeros((slots, classes)), np.zeros((slots, classes))
        self.alpha, self.l1, self.l2 = alpha, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        excess = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -excess / ((1 + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, weight: float = 1.0) -> None:
        """One example: its slots (each once), their values and its class."""
        weights = self.weights(at)
        scores = values @ weights
        chances = np.exp(scores - scores.max())
        chances /= chances.sum()
        chances[label] -= 1
        gradient = weight * values[:, None] * chances
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - step * weights
        self.n[at] += gradient**2


def softmax(scores: np.ndarray) -> np.ndarray:
    chances = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return chances / chances.sum(axis=-1, keepdims=True)
