"""Suffix order of integer sequences."""

from __future__ import annotations

import numpy as np


def suffix_ranks(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The rank of every suffix, by prefix doubling; the end counts as smaller than any symbol.

    With ``depth``, sorting stops once that many symbols (or up to twice as
    many) are compared, and suffixes equal so far share a rank.
    """
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size, step = len(ranks), 1
    while size and ranks.max() < size - 1 and (depth is None or step < depth):
        after = np.zeros(size, np.int64)
        after[: max(size - step, 0)] = ranks[step:] + 1
        ranks = np.unique(ranks * (size + 1) + after, return_inverse=True)[1]
        step *= 2
    return ranks
