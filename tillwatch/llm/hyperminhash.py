"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

Each hash maps to one of ``NUM_BUCKETS`` buckets. A bucket's register stores its minimum hash as a
compact float: the leading-zero count and the ten bits after the leading one. The sketch is a
quarter the size of a MinHash signature, at the cost of a few random collisions that the estimator
corrects for.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.words import mix64

NUM_BUCKETS = 256
MANTISSA_BITS = 10
# Five bits store the leading-zero count plus one, reserving 0 for an empty bucket.
MAX_ZEROS = 30
# The sixteenth bit flags a register copied from another bucket during densification.
DENSIFIED_FLAG = 1 << 15

# Column ``b`` is the fixed probe sequence used to fill bucket ``b`` when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(NUM_BUCKETS, NUM_BUCKETS),
    axis=0,
).astype(np.uint8)


def sketch(hashes: np.ndarray, set_indices: np.ndarray, n_sets: int) -> np.ndarray:
    """Return one row of 16-bit registers per set. Empty sets produce all zeros.

    Small sets leave buckets empty, and empty LSH bands would make all small sets look similar.
    Densification fills each empty bucket from the first non-empty one in its probe sequence
    (Shrivastava, 2017), so any register matches between two sets with probability close to their
    Jaccard similarity.
    """
    min_hashes = np.ones(n_sets * NUM_BUCKETS)
    flat_indices = set_indices * NUM_BUCKETS + (hashes & (NUM_BUCKETS - 1)).astype(
        np.int64
    )
    np.minimum.at(min_hashes, flat_indices, (hashes >> 11).astype(np.int64) / 2**53)
    fraction, exponent = np.frexp(np.maximum(min_hashes, 2.0 ** -(MAX_ZEROS + 1)))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    raw_registers = np.where(
        min_hashes < 1, (1 - exponent) << MANTISSA_BITS | mantissa, 0
    )
    raw_registers = raw_registers.astype(np.uint16).reshape(n_sets, NUM_BUCKETS)

    registers = raw_registers.copy()
    rows, empty_buckets = np.nonzero(
        (raw_registers == 0) & raw_registers.any(axis=1, keepdims=True)
    )
    for probe_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        fill_values = raw_registers[rows, probe_buckets[empty_buckets]]
        registers[rows, empty_buckets] = fill_values | DENSIFIED_FLAG
        rows = rows[fill_values == 0]
        empty_buckets = empty_buckets[fill_values == 0]
    return registers


def estimate_jaccard(
    query: np.ndarray, candidates: np.ndarray, candidate_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from sketches of a non-empty set and candidates of known size."""
    is_filled = query < DENSIFIED_FLAG
    matches = np.count_nonzero((candidates == query) & is_filled, axis=1)
    union_counts = np.count_nonzero((candidates < DENSIFIED_FLAG) | is_filled, axis=1)
    collisions = expected_collisions(query[is_filled], candidate_sizes)
    return (matches - collisions) / (union_counts - collisions)


def expected_collisions(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions with an unrelated set of each size.

    Each register represents a narrow interval, and the minimum of ``size / NUM_BUCKETS`` hashes is
    approximately exponentially distributed.
    """
    scale = np.exp2(-(registers >> MANTISSA_BITS).astype(np.float32))
    width = scale / 2**MANTISSA_BITS
    start = scale + (registers % 2**MANTISSA_BITS) * width
    load_factor = (sizes[:, None] / NUM_BUCKETS).astype(np.float32)
    return (load_factor * width * np.exp(-load_factor * start)).sum(axis=1)
