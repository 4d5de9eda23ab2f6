"""Word shingling and task-local Jaccard comparison for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm import hyperminhash
from tillwatch.llm.ragged import sizes_to_offsets, to_list_array
from tillwatch.llm.words import hash_ngrams, split_words, hash_words


class SimilarityConfig(NamedTuple):
    """The similarity threshold and LSH settings for near-duplicate detection.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lower-cased; a
    shorter text forms a single shingle. Two texts are near-duplicates if the Jaccard similarity of
    their shingle sets is at least ``min_percent`` percent.

    LSH bands use as many rows as possible while keeping the false negative rate at the threshold
    at most ``miss_rate``. Tasks compare blocks of about ``block_size`` documents.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6
    block_size: int = 256

    @property
    def band_rows(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - (self.min_percent / 100) ** rows) ** (
                hyperminhash.NUM_BUCKETS // rows
            )

        return max(
            (
                rows
                for rows in range(1, 33)
                if false_negative_rate(rows) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def min_estimate(self) -> float:
        """The Jaccard estimate cutoff: six standard errors below the threshold, to avoid misses."""
        threshold = self.min_percent / 100
        return threshold - 6 * math.sqrt(
            threshold * (1 - threshold) / hyperminhash.NUM_BUCKETS
        )


def compute_shingle_sketches(texts: pa.Array, shingle_words: int) -> pa.RecordBatch:
    """Compute sorted ``shingles``, their count, a 128-bit ``fingerprint`` and ``registers`` per text."""
    words = split_words(texts)
    # Pad short texts to the length of one shingle with a sentinel hash that represents no word.
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded_hashes = np.insert(
        hash_words(words), np.repeat(np.cumsum(words.counts), padding), 0
    )
    hashes, doc_indices = hash_ngrams(
        padded_hashes, words.counts + padding, shingle_words
    )

    for start, stop in pairwise(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    ):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    hashes, doc_indices = hashes[is_first], doc_indices[is_first]

    sizes = np.bincount(doc_indices, minlength=len(texts))
    shingle_sets = (
        hashes[start:stop] for start, stop in pairwise(sizes_to_offsets(sizes))
    )
    return pa.record_batch(
        {
            "shingles": to_list_array(hashes.view(np.int64), doc_indices, len(texts)),
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "registers": [
                row.tobytes()
                for row in hyperminhash.sketch(hashes, doc_indices, len(texts))
            ],
        }
    )


def find_candidate_docs(tile: pa.RecordBatch, config: SimilarityConfig) -> np.ndarray:
    """Return a mask of the tile's documents that are in a candidate pair, based on their sketches."""
    is_candidate = np.zeros(len(tile), bool)
    for left, candidates in _iter_candidates(
        tile, tile["component"].to_numpy(), config
    ):
        is_candidate[left] = is_candidate[candidates] = True
    return is_candidate


def verify_candidate_pairs(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the ``doc_id`` pairs whose exact Jaccard similarity meets the threshold.

    Only pairs that merge two connected components are emitted, which keeps the output small.
    """
    doc_ids = tile["doc_id"].to_pylist()
    components = tile["component"].to_numpy().copy()
    shingle_sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    for left, candidates in _iter_candidates(tile, components, config):
        for right in candidates:
            if components[left] != components[right] and _meets_jaccard_threshold(
                shingle_sets[left], shingle_sets[right], config
            ):
                components[components == components[right]] = components[left]
                yield doc_ids[left], doc_ids[right]


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, config: SimilarityConfig
) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= config.min_percent * (
        len(merged) - intersection_size
    )


def _iter_candidates(
    tile: pa.RecordBatch, components: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left-side row index in the tile with the indices of its right-side candidates.

    Pairs that also match in an earlier LSH band are skipped, as that band's tile handles them.
    """
    register_bytes = b"".join(tile["registers"].to_pylist())
    registers = np.frombuffer(register_bytes, np.uint16).reshape(len(tile), -1)
    sizes = tile["n_shingles"].to_numpy()
    sides = tile["side"].to_numpy()
    band = tile["band"][0].as_py()
    band_rows = config.band_rows
    is_pending = sides >= 0
    for left in np.flatnonzero(sides <= 0):
        is_pending[left] = False
        min_sizes = np.minimum(sizes, sizes[left])
        max_sizes = np.maximum(sizes, sizes[left])
        passes_size_filter = 100 * min_sizes >= config.min_percent * max_sizes
        candidates = np.flatnonzero(
            is_pending & passes_size_filter & (components != components[left])
        )
        earlier_matches = (
            registers[candidates, : band * band_rows]
            == registers[left, : band * band_rows]
        )
        candidates = candidates[
            ~earlier_matches.reshape(len(candidates), band, band_rows)
            .all(axis=2)
            .any(axis=1)
        ]
        if len(candidates):
            estimates = hyperminhash.estimate_jaccard(
                registers[left], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= config.min_estimate]
        if len(candidates):
            yield left, candidates
