"""Hashed n-gram counts of a batch of texts, as a sparse matrix."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class CsrMatrix(NamedTuple):
    """A compressed sparse row (CSR) matrix.

    Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``buckets`` and ``values``.
    """

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one per stored entry) by row. Empty rows sum to zero."""
        sums = np.zeros(len(self.offsets) - 1)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(
            terms, self.offsets[nonempty_rows], dtype=np.float64
        )
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.buckets] * self.values)


def count_buckets(
    ngrams: Iterable[tuple[np.ndarray, np.ndarray]], n_texts: int, bits: int
) -> CsrMatrix:
    """Count ``(buckets, text_indices)`` pairs into one row of ``2 ** bits`` buckets per text."""
    dtype = np.uint32 if n_texts << bits < 1 << 32 else np.uint64
    flat_indices = [
        text_indices.astype(dtype) << bits | buckets.astype(dtype)
        for buckets, text_indices in ngrams
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(flat_indices, np.arange(n_texts + 1, dtype=dtype) << bits)
    return CsrMatrix(
        offsets, (flat_indices & ((1 << bits) - 1)).astype(np.intp), counts
    )
