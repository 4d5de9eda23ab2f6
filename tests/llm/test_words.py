from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tillwatch.llm.batches import chunks, group_batches_by_key
from tillwatch.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    WORDS_AND_PUNCTUATION,
    hash_ngrams,
    split_words,
    hash_words,
)

TEXTS = st.lists(
    st.none() | st.text("aB1 \t\n\x0b\x1f.-_éİ😀 ", max_size=20), max_size=6
)
PATTERNS = {
    NON_WHITESPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_split_words_matches_regex_on_sliced_array(texts, char_classes):
    words = split_words(pa.array(["before", *texts, "after"])[1:-1], char_classes)
    expected = [words_of(text, PATTERNS[char_classes]) for text in texts]
    assert words.values.to_pylist() == sum(expected, [])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]


def test_punctuation_can_be_split_into_separate_tokens():
    words = split_words(pa.array(["Buy!!! now, it's"]), WORDS_AND_PUNCTUATION)
    assert words.values.to_pylist() == ["buy", "!!!", "now", ",", "it", "'", "s"]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngrams_respect_document_boundaries_and_hash_without_collisions(texts, n):
    words = split_words(pa.array(texts, pa.string()))
    hashes, doc_indices = hash_ngrams(hash_words(words), words.counts, n)
    expected = [
        (doc_index, tuple(doc_words[i : i + n]))
        for doc_index, doc_words in enumerate(map(words_of, texts))
        for i in range(len(doc_words) - n + 1)
    ]
    ngrams = [ngram for _, ngram in expected]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_chunks_respect_size_limit_without_splitting_documents():
    batch = pa.record_batch({"text": ["aa", None, "bb", "long text", "c", "d"]})
    actual = [chunk["text"].to_pylist() for chunk in chunks([batch], limit=4)]
    assert actual == [["aa", None, "bb"], ["long text"], ["c", "d"]]


def test_groups_can_span_batches():
    batches = (pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [], [2], [2, 3]))
    assert [
        group["key"].to_pylist() for group in group_batches_by_key(batches, "key")
    ] == [[1, 1], [2] * 3, [3]]
