"""Test model quality on held-out sample data and robustness to edge-case rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import read_table, collect_dicts, sample_dir, collect_tuples
from tillwatch.functions.time import timestamp_literal
from tillwatch.models import classifier, retraining, segments
from tillwatch.operators.marts import user_summary
from tillwatch.queries import models
from tillwatch.queries.models import SAMPLE_CUTOFF
from tillwatch.sources.datasets import load, load_silver


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def verdicts(data_dir):
    labels = read_table(data_dir, "fraud_labels")
    labels.sort(key=lambda label: (label["labeled_at"], label["is_fraud"]))
    return {label["transaction_id"]: label["is_fraud"] for label in labels}


@pytest.fixture(scope="module")
def identified(data_dir):
    required_columns = ("transaction_id", "user_id", "transaction_timestamp")
    rows = read_table(data_dir, "silver_transactions")
    return [
        row for row in rows if all(row[name] is not None for name in required_columns)
    ]


def auc(rows, labels_by_id):
    fraud_scores, non_fraud_scores = (
        np.array(
            [
                row["score"]
                for row in rows
                if labels_by_id.get(row["transaction_id"]) is label
            ]
        )
        for label in (True, False)
    )
    return (np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1) / 2


def test_classifier_meets_auc_threshold_on_holdout(
    spark, data_dir, verdicts, identified
):
    rows = collect_dicts(models.fraud_classifier(spark, data_dir))
    train_ids = {
        r["transaction_id"]
        for r in identified
        if r["transaction_timestamp"] < SAMPLE_CUTOFF
    }
    holdout_ids = {row["transaction_id"] for row in identified} - train_ids
    assert sorted(row["transaction_id"] for row in rows) == sorted(holdout_ids)
    assert all(row["is_fraud"] is verdicts.get(row["transaction_id"]) for row in rows)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert auc(rows, verdicts) >= 0.8


def test_stream_scores_every_incoming_row(spark, data_dir, verdicts, identified):
    rows = collect_dicts(models.fraud_scoring_stream(spark, data_dir))
    incoming_rows = (row for row in identified if row["ingested_at"] >= SAMPLE_CUTOFF)
    id_counts = Counter(row["transaction_id"] for row in rows)
    assert id_counts == Counter(row["transaction_id"] for row in incoming_rows)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert auc(rows, verdicts) >= 0.75


def test_anomaly_scores_detect_fraud_without_labels(
    spark, data_dir, verdicts, identified
):
    rows = collect_dicts(models.anomaly_scores(spark, data_dir))
    rows.sort(key=lambda row: (-row["score"], row["transaction_id"]))
    assert len(rows) == len({row["transaction_id"] for row in identified})
    num_outliers = math.ceil(len(rows) / 100)
    assert [row["is_outlier"] for row in rows] == [
        rank < num_outliers for rank in range(len(rows))
    ]
    assert all(math.isfinite(row["score"]) for row in rows)
    assert auc(rows, verdicts) >= 0.7


def test_segments_are_compact_and_non_empty(spark, data_dir):
    users = models.user_segments(spark, data_dir).toPandas()
    log_features = np.log1p(
        users[["total_transactions", "avg_amount", "unique_cities"]]
    )
    points = np.column_stack([users.source_count, log_features])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= (points**2).sum() / 2
    )


@pytest.fixture(scope="module")
def odd_examples(spark, odd_dir):
    return classifier.build_examples(
        load_silver(spark, odd_dir), load(spark, odd_dir, "city_locations")
    )


def test_future_events_and_labels_do_not_leak_into_training(
    spark, odd_dir, odd_examples
):
    labels_df = load(spark, odd_dir, "fraud_labels")
    cutoff = timestamp_literal(SAMPLE_CUTOFF)
    before_cutoff = f"transaction_timestamp < {cutoff}"
    cities_df = load(spark, odd_dir, "city_locations")
    point_in_time_df = classifier.join_known_labels(
        classifier.build_examples(
            load_silver(spark, odd_dir).where(before_cutoff), cities_df
        ),
        labels_df.where(f"labeled_at < {cutoff}"),
        SAMPLE_CUTOFF,
    )
    backfilled_df = classifier.join_known_labels(
        odd_examples.where(before_cutoff), labels_df, SAMPLE_CUTOFF
    )
    feature_exprs = [
        f"round({sql}, 9) AS {name}" for name, sql in classifier.MODEL_FEATURES.items()
    ]
    assert collect_tuples(backfilled_df, "is_fraud", *feature_exprs) == collect_tuples(
        point_in_time_df, "is_fraud", *feature_exprs
    )


def test_challenger_is_promoted_only_if_it_outperforms_serving_model(
    spark, odd_examples, tmp_path
):
    registry = retraining.ModelRegistry(str(tmp_path))
    labels_df = odd_examples.selectExpr(
        "transaction_id",
        "amount > 1000 IS TRUE AS is_fraud",
        "transaction_timestamp AS labeled_at",
    )

    def retrain(known_labels_df):
        decision_df = retraining.retrain(
            odd_examples, known_labels_df, registry, SAMPLE_CUTOFF, 0.2, [0.1]
        )
        return collect_dicts(decision_df)[0]

    unlabeled_run = retrain(labels_df.where("false"))
    assert unlabeled_run["promoted"] and unlabeled_run["challenger_auc"] is None
    labeled_run = retrain(labels_df)
    assert (
        labeled_run["promoted"]
        and labeled_run["challenger_auc"] > 0.9 > labeled_run["serving_auc"]
    )
    assert not retrain(labels_df.where("NOT is_fraud"))["promoted"]
    labeled_df = odd_examples.join(labels_df, "transaction_id")
    scored_df = classifier.with_score(labeled_df, registry.serving(spark))
    assert classifier.area_under_roc(scored_df) > 0.9


def test_fit_segments_raises_on_low_explained_variance(spark, data_dir):
    features_df = segments.build_user_features(
        user_summary(load_silver(spark, data_dir))
    )
    with pytest.raises(ValueError, match="99% of the variance"):
        segments.fit_segments(features_df, min_explained=0.99, attempts=1)


def test_training_computes_examples_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = spark.range(100, numPartitions=2).selectExpr("id", "id % 3 = 0 AS is_fraud")
    classifier.train_classifier(df.mapInArrow(count_rows, df.schema), {"level": "id"})
    assert row_counter.value == 100
