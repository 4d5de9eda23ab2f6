"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm.ragged import sizes_to_offsets, sizes_to_parent_indices

_WHITESPACE_BYTES = string.whitespace.encode()
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Lookup tables from UTF-8 byte to byte class. A word is a run of one class; class 0 is dropped.
NON_WHITESPACE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC = bytes(byte in _WORD_BYTES for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    0 if byte in _WHITESPACE_BYTES else 1 + (byte in _WORD_BYTES) for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of a batch of texts, flattened in input order."""

    values: pa.StringArray
    counts: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def concat_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE, lower: bool = True
) -> Words:
    """Tokenize the texts into words, lowercasing ASCII letters if ``lower`` is true."""
    data, text_offsets = concat_utf8_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]

    word_bytes = data.translate(
        None, bytes(byte for byte in range(256) if not class_table[byte])
    )
    values = pa.StringArray.from_buffers(
        len(word_runs),
        pa.py_buffer(sizes_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(word_bytes.lower() if lower else word_bytes),
    )
    return Words(values, np.diff(np.searchsorted(starts, text_offsets)), starts, ends)


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning the distinct ``bytes`` values and each word's index."""
    encoded = words.values.view(pa.binary()).dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def hash_words(words: Words) -> np.ndarray:
    vocabulary, indices = distinct_words(words)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that lies within a single text."""
    text_indices = sizes_to_parent_indices(counts)
    n_windows = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:n_windows]
    for shift in range(1, n):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + hashes[shift : shift + n_windows]
    is_same_text = text_indices[:n_windows] == text_indices[n - 1 :]
    return mix64(ngram_hashes[is_same_text]), text_indices[:n_windows][is_same_text]
