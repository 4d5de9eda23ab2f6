"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000).

All methods are vectorized, so one call searches all phrases or locates all occurrences.
"""

from __future__ import annotations

import numpy as np


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition of zeros before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """A pointerless wavelet tree: one bit vector per level, left children first.

    Levels run from the least to the most significant bit, so the leaves are in symbol order. A
    traversal therefore ends at the number of smaller symbols plus the rank of the symbol itself.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(positions) if symbols is None else symbols >> level & 1
            positions = bit_vector.descend(positions, bits)
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be the unique minimum."""
    last_index = len(symbols) - 1
    suffix_array = np.arange(len(symbols))
    tied_rows = np.arange(len(symbols))
    ranks, prefix_length = symbols.astype(np.int64), 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = (
            ranks[suffixes] << 32
            | ranks[np.minimum(suffixes + prefix_length, last_index)]
        )
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_group_start[:-1])
        tied_rows = tied_rows[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 * prefix_length
    return suffix_array


class FMIndex:
    """The Burrows-Wheeler transform of non-negative symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8) -> None:
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(text)
        self._largest = int(text.max())
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start:start + size]``.

        Returns the first matching suffix array row and the match count for each phrase.
        Negative values represent symbols that do not occur in the text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, n_matched = np.arange(len(starts)), 0
        while len(active := active[sizes[active] > n_matched]):
            n_matched += 1
            query_symbols = symbols[starts[active] + sizes[active] - n_matched] + 1
            in_range = (query_symbols > 0) & (query_symbols <= self._largest)
            high[active[~in_range]] = low[active[~in_range]]
            active = active[in_range]
            query_symbols = query_symbols[in_range]
            low[active] = self._preceding.leaf_rank(low[active], query_symbols)
            high[active] = self._preceding.leaf_rank(high[active], query_symbols)
            active = active[low[active] < high[active]]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            done = self._is_sampled.at(rows)
            positions[pending[done]] = (
                self._samples[self._is_sampled.rank(rows[done])] + steps
            )
            rows = self._preceding.leaf_rank(rows[~done])
            pending = pending[~done]
            steps = steps + 1
        return positions
