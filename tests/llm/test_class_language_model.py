from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from tillwatch.llm import word_classes
from tillwatch.llm.class_language_model import (
    ClassModel,
    ClassModelConfig,
    score_texts,
    compute_transition_scores,
    train_class_model,
)

PARTS_OF_SPEECH = [
    "the a this every".split(),
    "cat dog bird fish horse".split(),
    "sees likes follows finds".split(),
    "here there today".split(),
]
SMALL_SETTINGS = ClassModelConfig(
    classes=6, rounds=2, min_count=3, pools=16, broadcast_words=30
)


def sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 10)


@cache
def stored_classes(table: DataFrame) -> dict[str, int]:
    return dict(collect_tuples(table, "word", "word_class"))


def get_word_classes(model: ClassModel, words: list[str]) -> list[int]:
    word_array = pa.array(words, pa.string())
    fallback_classes = model.classes[
        model.lexicon.units(word_array, model.lexicon.ranks(word_array))
    ].tolist()
    return list(map(stored_classes(model.word_classes).get, words, fallback_classes))


ROWS = [
    {"doc_id": seed, "text": sentences(seed)} for seed in range(40)
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(documents(spark, ROWS), SMALL_SETTINGS)


def test_exchange_clustering_learns_parts_of_speech_and_prefers_grammatical_text(spark):
    config = SMALL_SETTINGS._replace(classes=4, rounds=6)
    grammar_model = train_class_model(
        documents(spark, map(sentences, range(40))), config
    )
    classes_by_pos = [
        set(get_word_classes(grammar_model, words)) for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(tuple, classes_by_pos)) == [(1,), (2,), (3,), (4,)]

    unseen_text = sentences(99)
    scores_df = score_texts(
        documents(spark, [unseen_text, " ".join(sorted(unseen_text.split()))]),
        grammar_model,
    )
    (_, baseline, fluent_score), (_, sorted_baseline, sorted_score) = collect_tuples(
        scores_df, "doc_id", "base_score", "score"
    )
    assert sorted_score < baseline < fluent_score and baseline == pytest.approx(
        sorted_baseline
    )


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    nouns, verbs = ([f"{prefix}{i}ling" for i in range(2500)] for prefix in "nv")
    texts = [
        " ".join(f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs))
    ] * 10
    config = ClassModelConfig(classes=8, rounds=4, broadcast_words=2)
    model = train_class_model(documents(spark, texts), config)
    eval_texts = [
        f"the {nouns[-1]} will {verbs[-1]}",
        f"the {verbs[-1]} will {nouns[-1]}",
    ]
    scores_df = score_texts(documents(spark, eval_texts), model)
    (_, fluent_score), (_, swapped_score) = collect_tuples(scores_df, "doc_id", "score")
    assert fluent_score > swapped_score + 3
    assert set(get_word_classes(model, nouns)).isdisjoint(
        get_word_classes(model, verbs)
    )


@pytest.mark.parametrize("size", [0, 100_000])
def test_classes_and_scores_are_independent_of_broadcast_size(spark, model, size):
    docs = documents(spark, ROWS)
    retrained_model = train_class_model(
        docs.repartition(3), SMALL_SETTINGS._replace(broadcast_words=size)
    )
    assert collect_tuples(retrained_model.word_classes) == collect_tuples(
        model.word_classes
    )
    assert_same_rows(
        collect_dicts(score_texts(docs, retrained_model)),
        collect_dicts(score_texts(docs, model)),
    )


def test_exchange_step_picks_most_likely_classes_and_keeps_transition_counts_exact():
    rng, n_units = np.random.default_rng(0), 2000
    n_blocks = word_classes._n_blocks(n_units)
    bigrams = rng.poisson(0.01, (n_units, n_units)) + np.diag(rng.poisson(1, n_units))
    bigrams += 3 * np.roll(np.eye(n_units, dtype=int), n_blocks, axis=1)
    initial_classes = np.append(0, rng.integers(1, 5, n_units - 1))
    left_units, right_units = np.nonzero(bigrams)

    def count_transitions(classes: np.ndarray) -> np.ndarray:
        flat_indices = classes[left_units] * 5 + classes[right_units]
        return np.bincount(flat_indices, bigrams[left_units, right_units], 25).reshape(
            5, 5
        )

    def find_best_class(unit: int) -> int:
        candidates = (
            np.where(np.arange(n_units) == unit, class_id, initial_classes)
            for class_id in range(1, 5)
        )
        return 1 + np.argmax(
            [
                word_classes.log_likelihood(count_transitions(candidate))
                for candidate in candidates
            ]
        )

    for block in range(1, n_blocks):
        block_counts = bigrams[block::n_blocks], bigrams.T[block::n_blocks]
        sparse_counts = [
            (np.flatnonzero(counts), counts[counts > 0]) for counts in block_counts
        ]
        classes, transitions = initial_classes.copy(), count_transitions(
            initial_classes
        )
        new_classes = word_classes._run_exchange_step(
            classes, transitions, block, *sparse_counts
        )
        assert new_classes[:2].tolist() == [
            find_best_class(block),
            find_best_class(block + n_blocks),
        ]
        assert (transitions == count_transitions(classes)).all()


def test_counts_cover_every_word_and_bigram(model):
    tokenized_docs = [words_of(row["text"]) for row in ROWS]
    assert dict(collect_tuples(model.word_counts)) == Counter(
        word for words in tokenized_docs for word in words
    )
    expected = Counter(
        pair
        for words in tokenized_docs
        for pair in pairwise([0, *get_word_classes(model, words), 0])
    )
    assert {pair: n for pair, n in np.ndenumerate(model.transitions) if n} == expected


def test_next_token_probabilities_sum_to_one(model):
    words, counts = zip(*collect_tuples(model.word_counts))
    class_totals = np.bincount(
        get_word_classes(model, list(words)),
        np.add(counts, 1),
        SMALL_SETTINGS.classes + 1,
    )
    assert 10 ** compute_transition_scores(model) @ (class_totals + 1) == pytest.approx(
        np.ones(SMALL_SETTINGS.classes + 1)
    )


def test_scores_match_reference_implementation(spark, model):
    counts = Counter(token for row in ROWS for token in [*words_of(row["text"]), None])
    transition_scores = compute_transition_scores(model)

    def compute_expected_scores(row: dict) -> dict:
        words = words_of(row["text"])
        token_counts = [counts[token] for token in [*words, None]]
        score = sum(
            transition_scores[pair]
            for pair in pairwise([0, *get_word_classes(model, words), 0])
        )
        score += sum(math.log10(n + 1) for n in token_counts[:-1])
        return {
            "doc_id": row.get("doc_id"),
            "n_tokens": len(token_counts),
            "n_known": sum(n > 0 for n in token_counts),
            "train_tokens": counts.total(),
            "base_score": np.log10(
                np.add(token_counts, 1) / (counts.total() + len(counts) + 1)
            ).sum(),
            "score": score,
            "perplexity": 10 ** (-score / len(token_counts)),
        }

    rows = [
        *ROWS,
        {"doc_id": 3, "text": "Another text under a known id, with one Unknown"},
    ]
    docs = with_extra_columns(
        documents(spark, rows), "score", "version", "scan", "word"
    )
    assert_same_rows(
        collect_dicts(score_texts(docs, model)), map(compute_expected_scores, rows)
    )


@pytest.mark.parametrize(
    ("size", "listed"), [(2, "d"), (3, "dbc"), (5, "dbc"), (6, "dbcaef")]
)
def test_lexicon_cutoff_does_not_split_frequency_ties(spark, size, listed):
    config = SMALL_SETTINGS._replace(rounds=1, min_count=1, broadcast_words=size)
    lexicon = train_class_model(
        documents(spark, ["d c b f", "d c b e", "d a"]), config
    ).lexicon
    assert lexicon.words.to_pylist() == list(listed)
    assert lexicon.n_solo == 6


def test_handles_empty_input(spark, model):
    untrained_model = train_class_model(documents(spark, []), SMALL_SETTINGS)
    (row,) = collect_dicts(
        score_texts(documents(spark, ["two words"]), untrained_model)
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert -math.inf < row["score"] < 0
    assert collect_dicts(score_texts(documents(spark, []), model)) == []
