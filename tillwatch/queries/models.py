"""Queries that train, save and apply the ML models."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import with_columns
from tillwatch.functions.time import EPOCH, MICROSECOND, timestamp_literal
from tillwatch.models import anomaly, classifier, retraining, segments
from tillwatch.models.profiles import train_scorer
from tillwatch.operators.casework import get_latest_labels
from tillwatch.operators.marts import user_summary
from tillwatch.operators.velocity import ALERT_INPUT_COLUMNS
from tillwatch.schemas import create_literal_df
from tillwatch.session import sized_shuffles
from tillwatch.sources.datasets import load, load_silver
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.scratch import materialize, create_scratch_folder
from tillwatch.sources.versions import VersionedTable
from tillwatch.streaming.replay import build_time_bucket_expr, replay
from tillwatch.streaming.runner import Schedule
from tillwatch.streaming.scoring import FRAUD_SCORES_SCHEMA, start_fraud_scorer

logger = logging.getLogger(__name__)

# Timestamp that splits the sample data into earlier training data and later scoring data.
SAMPLE_CUTOFF = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    cities_df = load(spark, data_dir, "city_locations")
    return classifier.build_examples(load_silver(spark, data_dir), cities_df)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = SAMPLE_CUTOFF
) -> DataFrame:
    """Train on data known before the cutoff and score later transactions with the saved model."""
    root = create_scratch_folder(spark, "classifier")
    examples_df = _load_examples(spark, data_dir)
    labels_df = load(spark, data_dir, "fraud_labels")
    before_cutoff = f"transaction_timestamp < {timestamp_literal(cutoff)}"
    with sized_shuffles(spark, max(examples_df.count(), labels_df.count())):
        train_df = classifier.join_known_labels(
            examples_df.filter(before_cutoff), labels_df, cutoff
        )
        classifier.train_classifier(train_df).save(f"{root}/model")

        model = PipelineModel.load(f"{root}/model")
        predictions_df = (
            classifier.with_score(examples_df.filter(f"NOT {before_cutoff}"), model)
            .select("transaction_id", "score")
            .join(get_latest_labels(labels_df), "transaction_id", "left")
        )
        scores_df = VersionedTable(f"{root}/scores").replace(predictions_df)
    auc = classifier.area_under_roc(scores_df)
    logger.info("Area under the ROC curve from %s on: %s", cutoff, auc)
    VersionedTable(f"{root}/quality").replace(
        create_literal_df(spark, {"auc": "double"}, [(auc,)])
    )
    return scores_df


def fraud_scoring_stream(
    spark: SparkSession, data_dir: str, cutoff: datetime = SAMPLE_CUTOFF
) -> DataFrame:
    """Fit profiles and a model on pre-cutoff data, then score the rest in two micro-batches."""
    root = create_scratch_folder(spark, "scoring")
    silver_df = load_silver(spark, data_dir).selectExpr(
        *ALERT_INPUT_COLUMNS, "ingested_at"
    )
    train_scorer(
        silver_df, load(spark, data_dir, "fraud_labels"), cutoff, f"{root}/scorer"
    )

    sink = ParquetFolder(f"{root}/scores")
    stream_config = Schedule(f"{root}/stream", drain=True)
    incoming_df = silver_df.filter(f"ingested_at >= {timestamp_literal(cutoff)}")
    replay(
        incoming_df,
        build_time_bucket_expr(incoming_df, "ingested_at", parts=2),
        lambda stream_df: start_fraud_scorer(
            stream_df, f"{root}/scorer", sink, stream_config
        ),
    )
    return sink.read(spark, FRAUD_SCORES_SCHEMA)


def fraud_model_retraining(
    spark: SparkSession, data_dir: str, cutoff: datetime = SAMPLE_CUTOFF
) -> DataFrame:
    """Train at the cutoff, retrain after the last label and return both promotion decisions."""
    registry = retraining.ModelRegistry(create_scratch_folder(spark, "registry"))
    examples_df = _load_examples(spark, data_dir)
    labels_df = load(spark, data_dir, "fraud_labels")
    latest_micros_expr = (
        f"unix_micros(greatest(max(labeled_at), {timestamp_literal(cutoff)}))"
    )
    retrain_cutoff = (
        EPOCH + (labels_df.selectExpr(latest_micros_expr).first()[0] + 1) * MICROSECOND
    )
    first_run_df = retraining.retrain(examples_df, labels_df, registry, cutoff)
    return first_run_df.union(
        retraining.retrain(examples_df, labels_df, registry, retrain_cutoff)
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each transaction ID by its unsupervised anomaly score."""
    cities_df = load(spark, data_dir, "city_locations")
    return anomaly.compute_anomaly_scores(load_silver(spark, data_dir), cities_df)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments and save the scaler and centroids."""
    features_df = materialize(
        segments.build_user_features(user_summary(load_silver(spark, data_dir)))
    )
    if features_df.isEmpty():
        return with_columns(features_df, segment="0")
    model = segments.fit_segments(features_df)
    model.save(f"{create_scratch_folder(spark, 'segments')}/model")
    return segments.with_segment(features_df, model)
