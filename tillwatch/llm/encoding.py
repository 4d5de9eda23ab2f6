"""Batch tokenization of texts using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tillwatch.llm.ragged import sizes_to_offsets
from tillwatch.llm.words import split_words, concat_utf8_bytes

# Approximate memory limit for each worker's cache of token ids by word.
_MEMORY_BYTES = 128 << 20
_ENTRY_BYTES = 128
_WORDS_PER_CALL = 256
# Latin and Cyrillic letters that do not combine with adjacent characters during normalization.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]"
_SIMPLE_WORD_PATTERN = f"^(?P<letters>{_LETTER_PATTERN}+)(?P<marks>[[:punct:]]*)$"
_PROBE_TEXT = (
    " It's  one\tText,\n\nof 12 WORDS -- or\r\nso. Übermäßig?! Слово ".encode()
)


class Vocabulary(NamedTuple):
    """A serialized tokenizer, its end-of-document token id, and the dtype for its token ids."""

    definition: str
    end_id: int
    dtype: str
    by_word: bool


def load_vocabulary(path: str, end_id: int, by_word: bool = False) -> Vocabulary:
    """Load a tokenizer JSON file. Executors receive its contents and do not need the file.

    Set ``by_word`` for an uncased tokenizer that discards whitespace, never merges across it, and
    splits letters from trailing punctuation. Each worker then encodes each distinct word once,
    producing the same ids several times faster. Raises ``ValueError`` if word-level encoding does
    not match the tokenizer's output on a sample text.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = _tokenizer(definition)
    max_token_id = max(end_id, *tokenizer.get_vocab().values())
    vocabulary = Vocabulary(
        definition, end_id, "<u2" if max_token_id < 1 << 16 else "<u4", by_word
    )
    if by_word:
        ids, _ = CachingEncoder(vocabulary).encode(pa.array([_PROBE_TEXT]))
        if ids.tolist() != [*_encode(tokenizer, _PROBE_TEXT), end_id]:
            raise ValueError(
                f"{path} does not encode words independently of white space and case"
            )
    return vocabulary


class CachingEncoder:
    """A per-worker tokenizer that caches token ids by word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = _tokenizer(vocabulary.definition)
        self._known: dict[bytes, bytes] = {}
        self._memory = 0
        if vocabulary.by_word:
            # Words never contain a newline, so it is a safe delimiter when encoding a batch.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._spellings = _spellings(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text counts."""
        _, end_id, dtype, by_word = self._vocabulary
        data, offsets = self._by_word(texts) if by_word else self._by_text(texts)
        offsets = offsets // np.dtype(dtype).itemsize
        return (
            np.insert(np.frombuffer(data, dtype), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def _by_text(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        data, offsets = concat_utf8_bytes(texts)
        ids = (
            _encode(self._tokenizer, data[start:stop])
            for start, stop in pairwise(offsets)
        )
        packed = [
            np.array(text_ids, self._vocabulary.dtype).tobytes() for text_ids in ids
        ]
        return concat_utf8_bytes(pa.array(packed))

    def _by_word(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Encode via the cache, looking up simple words like ``Word,`` as ``word`` and ``,``."""
        words = split_words(texts, lower=False)
        encoded = words.values.dictionary_encode()
        letters, punctuation = pc.extract_regex(
            encoded.dictionary, _SIMPLE_WORD_PATTERN
        ).flatten()
        self._make_room()
        ids = pc.binary_join_element_wise(
            self._look_up(pc.ascii_lower(letters), self._learn_letters).fill_null(b""),
            self._look_up(
                pc.coalesce(punctuation, encoded.dictionary), self._learn_others
            ),
            b"",
        )
        data, offsets = concat_utf8_bytes(
            ids.cast(pa.large_binary()).take(encoded.indices)
        )
        return data, offsets[sizes_to_offsets(words.counts)]

    def _look_up(
        self, words: pa.StringArray, populate_cache: Callable[[list[bytes]], None]
    ) -> pa.Array:
        encoded = words.view(pa.binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, unique_words)), pa.binary())
        is_miss = cached_ids.is_null()
        uncached_words = unique_words[is_miss.to_numpy(zero_copy_only=False)].tolist()
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            populate_cache(uncached_words[start : start + _WORDS_PER_CALL])
        new_ids = pa.array(list(map(self._known.get, uncached_words)), pa.binary())
        return pc.replace_with_mask(cached_ids, is_miss, new_ids).take(encoded.indices)

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode and cache letter-only words. They need no splitting, so call the model directly."""
        normalized = b" ".join(words).decode().translate(self._spellings).split(" ")
        tokens = list(map(self._tokenizer.model.tokenize, normalized))
        ids = [token.id for word_tokens in tokens for token in word_tokens]
        self._remember(words, np.array(ids), np.cumsum(list(map(len, tokens))))

    def _learn_others(self, words: list[bytes]) -> None:
        ids = np.array(_encode(self._tokenizer, b"\n".join([*words, b""])))
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        self._remember(
            words,
            ids[~is_delimiter],
            np.flatnonzero(is_delimiter) - np.arange(len(words)),
        )

    def _remember(
        self, words: list[bytes], ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        ids = ids.astype(self._vocabulary.dtype)
        data = ids.tobytes()
        offsets = [0, *(end_offsets * ids.itemsize).tolist()]
        self._known.update(
            zip(words, [data[start:stop] for start, stop in pairwise(offsets)])
        )
        self._memory += _ENTRY_BYTES * len(words) + sum(map(len, words)) + len(data)

    def _make_room(self) -> None:
        """Evict the newest entries when the cache is full, as frequent words are cached early."""
        if self._memory > _MEMORY_BYTES:
            while self._memory > 0.75 * _MEMORY_BYTES:
                self._memory -= _ENTRY_BYTES + sum(map(len, self._known.popitem()))


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from each letter to its normalized, pre-tokenized form."""

    def normalize_letter(letter: str) -> str:
        if tokenizer.normalizer is not None:
            letter = tokenizer.normalizer.normalize_str(letter)
        if tokenizer.pre_tokenizer is None:
            return letter
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )

    letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x500))))
    return str.maketrans(
        {" ": " ", **{letter: normalize_letter(letter) for letter in letters}}
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> list[int]:
    texts = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
