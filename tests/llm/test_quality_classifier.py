from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import frame, collect_dicts, collect_tuples
from tillwatch.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
SHARDED_TRAINING = TrainingConfig(lane_bytes=80_000)


def example(number: int) -> str:
    """Return prose for even numbers and one of two kinds of synthetic spam for odd numbers."""
    text = generate_text(number, 80)
    spam_variants = (
        text.replace(" ", "!!! "),
        f"{generate_text(number, 10)} {f'keyword{number} ' * 70}",
    )
    return spam_variants[number // 2 % 2] if number % 2 else text


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [*map(example, range(500)), *make_edge_case_rows()])


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [
        (999, 1),
        (999, 1),
        (1000, 0),
        (1000, 1),
        (1003, None),
        (None, 0),
        (5000, 0),
    ]
    pairs = [(doc_id, 1 - doc_id % 2) for doc_id in range(400)] + edge_cases
    return frame(
        spark, LABELS_SCHEMA, [dict(zip(LABELS_SCHEMA, pair)) for pair in pairs]
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels, training=SHARDED_TRAINING)


def test_classifies_held_out_texts_with_unseen_keywords(docs, model):
    held_out_df = docs.filter("doc_id BETWEEN 400 AND 499")
    scores = collect_tuples(score_quality(held_out_df, model), "doc_id", "score")
    assert len(scores) == 100
    assert all(score < 0.3 if doc_id % 2 else score > 0.6 for doc_id, score in scores)


def test_model_is_sparse_and_independent_of_partitioning(docs, labels, model):
    retrained_model = train_quality_model(
        docs.repartition(7), labels.repartition(2), training=SHARDED_TRAINING
    )
    assert np.array_equal(retrained_model.weights, model.weights)
    assert 0 < np.count_nonzero(model.weights) < 1000


def test_weight_updates_match_ftrl_reference(spark):
    config = TrainingConfig(max_examples=1, epochs=3)
    z = n = weight = 0.0
    for _ in range(config.epochs):
        # A single-word text has two features with value 1: the word and the intercept.
        gradient = 1 / (1 + np.exp(-2 * weight)) - 1
        z += gradient - ((n + gradient**2) ** 0.5 - n**0.5) / config.alpha * weight
        n += gradient**2
        weight = -(z + config.l1) / ((config.beta + n**0.5) / config.alpha + config.l2)
    positive_labels_df = frame(
        spark, LABELS_SCHEMA, [{"doc_id": doc_id, "quality": 1} for doc_id in range(5)]
    )
    weights = train_quality_model(
        documents(spark, "abcde"), positive_labels_df, training=config
    ).weights
    assert weights[weights != 0] == pytest.approx([weight, weight])


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_quality(
        with_extra_columns(documents(spark, make_edge_case_rows()), "score", "target"),
        model,
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    (score,) = set(
        collect_tuples(scored_df.filter("doc_id BETWEEN 1000 AND 1002"), "score")
    )
    assert score == pytest.approx([1 / (1 + np.exp(-model.weights[-1]))])
    assert_extra_columns_preserved(scored_df, "target")


def test_handles_empty_input(spark, docs, model):
    untrained_model = train_quality_model(docs, frame(spark, LABELS_SCHEMA, []))
    assert set(collect_tuples(score_quality(docs, untrained_model), "score")) == {
        (0.5,)
    }
    assert collect_dicts(score_quality(documents(spark, []), model)) == []
