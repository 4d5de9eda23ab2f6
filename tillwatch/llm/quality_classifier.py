"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Examples are split into shards of bounded size (the ``lane`` column), one task trains on each shard,
and the resulting weights are averaged. Scoring is a sparse dot product with the broadcast weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tillwatch.functions.keys import first_per_key
from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.llm.batches import chunks, apply_text_udf
from tillwatch.llm.features import CsrMatrix, count_buckets
from tillwatch.llm.ragged import sizes_to_parent_indices
from tillwatch.llm.words import (
    WORDS_AND_PUNCTUATION,
    hash_ngrams,
    mix64,
    split_words,
    hash_words,
)
from tillwatch.sources.scratch import materialize

_MAX_REPEAT_NGRAM_WORDS = 5


class TrainingConfig(NamedTuple):
    """Training hyperparameters for the classifier.

    At most ``max_examples`` labelled documents are sampled by id hash, and their labels are
    broadcast. Each shard holds about ``lane_bytes`` of text and is trained for ``epochs`` passes.
    N-grams of up to ``max_order`` words are hashed into ``2 ** bits`` buckets. ``alpha`` and
    ``beta`` set the per-coordinate learning rate; ``l1`` and ``l2`` are regularisation strengths.
    """

    max_examples: int = 50_000
    lane_bytes: int = 8 << 20
    epochs: int = 4
    max_order: int = 2
    bits: int = 20
    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.2
    l2: float = 0.05


class QualityModel(NamedTuple):
    """A trained classifier. ``weights`` holds one weight per bucket, followed by the intercept."""

    weights: np.ndarray
    max_order: int
    bits: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on the binary ``label_col`` of ``labels``, joined to docs on ``doc_id``.

    Null labels, null ids and labels without a document are ignored. Multiple labels for a document
    are averaged, and documents are deduplicated. With no examples, all weights are zero and every
    score is 0.5. The model does not depend on the input partitioning.
    """
    sampled_labels = (
        labels.filter(f"doc_id IS NOT NULL AND `{label_col}` IS NOT NULL")
        .groupBy("doc_id")
        .agg(*alias_columns(target=f"avg(CAST(`{label_col}` AS double))"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(first_per_key(labelled_docs, ["doc_id"], "text"))
    total_bytes = examples.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_shards = max(math.ceil(total_bytes / training.lane_bytes), 1)
    examples = with_columns(
        examples, lane=f"pmod(hash(doc_id), {n_shards})", turn="xxhash64(doc_id)"
    )

    def fit(shard: pa.Table) -> pa.Table:
        weights = _fit_shard(shard.sort_by("turn"), training) * len(shard)
        return pa.table(
            {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    shard_weights = examples.groupBy("lane").applyInArrow(
        fit, "bucket long, weight double"
    )
    # Sum as decimals so that the result does not depend on the order of addition.
    sum_expr = "CAST(sum(CAST(weight AS decimal(28, 12))) AS double)"
    weight_sums = (
        shard_weights.groupBy("bucket").agg(*alias_columns(weight=sum_expr)).toArrow()
    )
    weights = np.zeros((1 << training.bits) + 1, np.float32)
    weights[weight_sums["bucket"].to_numpy()] = weight_sums["weight"].to_numpy() / max(
        examples.count(), 1
    )
    return QualityModel(weights, training.max_order, training.bits)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, based only on the full ``text``.

    Null and empty texts are scored from the intercept alone. Duplicate rows get the same score, and
    empty input gives empty output. An existing ``score`` column is replaced; all others are kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        weights, max_order, bits = broadcast_model.value
        return pa.array(
            _sigmoid(
                _extract_features(texts, max_order, bits).dot(weights) + weights[-1]
            )
        )

    return docs.withColumn("score", apply_text_udf(score_batch, "double"))


class _FtrlOptimizer:
    """FTRL-Proximal optimizer, tracking per-weight sums of adjusted and squared gradients."""

    def __init__(self, size: int, training: TrainingConfig) -> None:
        self._z = np.zeros(size)
        self._n = np.zeros(size)
        self._training = training

    def weights(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self._z[buckets]
        n = self._n[buckets]
        training = self._training
        denominator = (training.beta + np.sqrt(n)) / training.alpha + training.l2
        return (np.clip(z, -training.l1, training.l1) - z) / denominator

    def learn(self, buckets: np.ndarray, values: np.ndarray, target: float) -> None:
        weights = self.weights(buckets)
        n = self._n[buckets]
        gradient = (_sigmoid((weights * values).sum()) - target) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self._training.alpha
        self._z[buckets] += gradient - sigma * weights
        self._n[buckets] = n + gradient**2


def _fit_shard(shard: pa.Table, training: TrainingConfig) -> np.ndarray:
    intercept_idx, examples = 1 << training.bits, []
    for chunk in chunks(shard.to_batches()):
        offsets, buckets, values = _extract_features(
            chunk["text"], training.max_order, training.bits
        )
        for start, stop, target in zip(
            offsets, offsets[1:], chunk["target"].to_pylist()
        ):
            features = np.append(buckets[start:stop], intercept_idx), np.append(
                values[start:stop], 1
            )
            examples.append((*features, target))
    optimizer = _FtrlOptimizer(intercept_idx + 1, training)
    for example in examples * training.epochs:
        optimizer.learn(*example)
    return optimizer.weights()


def _extract_features(texts: pa.Array, max_order: int, bits: int) -> CsrMatrix:
    """Return L2-normalised hashed n-gram counts. A run of punctuation counts as one word."""
    words = split_words(texts, WORDS_AND_PUNCTUATION)
    hashes = hash_words(words)
    ngrams = [
        hash_ngrams(hashes, words.counts, order) for order in range(1, max_order + 1)
    ]
    ngrams += _hash_repeat_ngrams(hashes, sizes_to_parent_indices(words.counts))
    counts = count_buckets(
        ((h >> (64 - bits), doc_indices) for h, doc_indices in ngrams), len(texts), bits
    )
    norms = np.sqrt(counts.row_sums(counts.values**2))
    return counts._replace(
        values=counts.values / np.repeat(norms, np.diff(counts.offsets))
    )


def _hash_repeat_ngrams(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Map n-grams that start and end with the same word to one wildcard hash per length.

    This lets the model detect keyword stuffing regardless of which keyword is repeated.
    """
    for distance, wildcard in enumerate(
        mix64(np.arange(1, _MAX_REPEAT_NGRAM_WORDS, dtype=np.uint64)), 1
    ):
        is_repeat = (hashes[distance:] == hashes[:-distance]) & (
            doc_indices[distance:] == doc_indices[:-distance]
        )
        yield np.full(is_repeat.sum(), wildcard), doc_indices[distance:][is_repeat]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
