"""Supervised fraud classifier trained on analyst labels."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillwatch.functions.keys import first_per_key
from tillwatch.functions.sql import alias_columns
from tillwatch.functions.time import timestamp_literal
from tillwatch.models.behaviour import (
    CONTEXT_FEATURES,
    PROFILE_FEATURES,
    RECENT_ACTIVITY_FEATURES,
    build_behaviour_features,
)
from tillwatch.operators.casework import get_latest_labels
from tillwatch.schemas import create_literal_df
from tillwatch.session import sized_shuffles
from tillwatch.sources.scratch import materialize, stored

MODEL_FEATURES = {**PROFILE_FEATURES, **RECENT_ACTIVITY_FEATURES, **CONTEXT_FEATURES}
DEFAULT_REG_PARAM = 0.01


def build_examples(silver_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return behaviour features for the earliest row per transaction ID, materialized for reuse."""
    with sized_shuffles(silver_df.sparkSession, silver_df.count()):
        features_df = build_behaviour_features(silver_df, cities_df)
        order_cols = [
            "transaction_timestamp",
            *features_df.drop("transaction_timestamp").columns,
        ]
        return materialize(
            first_per_key(features_df, ["transaction_id"], ", ".join(order_cols))
        )


def join_known_labels(
    df: DataFrame, labels_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Inner join each row to its latest ``is_fraud`` label recorded before ``cutoff``."""
    known_labels_df = labels_df.filter(f"labeled_at < {timestamp_literal(cutoff)}")
    return df.join(get_latest_labels(known_labels_df), "transaction_id")


def build_feature_stages(
    feature_exprs: Mapping[str, str], output_col: str = "features"
) -> list:
    """Build pipeline stages that compute the features and assemble them into a vector."""
    select_list = ", ".join(
        f"double({expr}) AS {name}" for name, expr in feature_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol=output_col),
    ]


def train_classifier(
    labelled_df: DataFrame,
    feature_exprs: Mapping[str, str] = MODEL_FEATURES,
    penalty: float = DEFAULT_REG_PARAM,
) -> PipelineModel:
    """Fit an L2-regularized logistic regression and return it with its feature stages."""
    sql_transformer, assembler = build_feature_stages(feature_exprs)
    train_df = sql_transformer.transform(labelled_df).selectExpr(
        *feature_exprs, "double(is_fraud) AS label"
    )
    # Add one all-zero example per class so the fit is defined even if a class has no real examples.
    placeholder_rows = [[0] * len(feature_exprs) + [label] for label in (0, 1)]
    train_df = train_df.union(
        create_literal_df(
            train_df.sparkSession, dict(train_df.dtypes), placeholder_rows
        )
    )
    estimator = LogisticRegression(regParam=penalty, maxIter=40, tol=1e-4)
    # Materialize the input: fit() plans it three times and would rerun every shuffle each time.
    with stored(train_df.hint("rebalance")) as materialized_df:
        model = Pipeline(stages=[assembler, estimator]).fit(materialized_df)
    return PipelineModel([sql_transformer, *model.stages])


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``score`` column with the predicted fraud probability."""
    score_col = vector_to_array("probability")[1].alias("score")
    return model.transform(df).select(*df.columns, score_col)


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` against ``is_fraud``, or None if either class is missing.

    To avoid a global sort, rows are counted in log-odds bins of width 0.01, a few thousand at most.
    """
    histogram = (
        scored_df.groupBy(
            *alias_columns(step="floor(100 * ln((score + 1e-9) / (1 - score + 1e-9)))")
        )
        .agg(
            *alias_columns(fraud="count_if(is_fraud)", honest="count_if(NOT is_fraud)")
        )
        .collect()
    )
    concordant_pairs = total_positives = cumulative_negatives = 0
    for _, positives, negatives in sorted(histogram):
        concordant_pairs += positives * (cumulative_negatives + negatives / 2)
        total_positives += positives
        cumulative_negatives += negatives
    return (
        concordant_pairs / (total_positives * cumulative_negatives)
        if total_positives and cumulative_negatives
        else None
    )
