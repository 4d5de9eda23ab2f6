"""Retrain the fraud model on new labels and promote it only if it outperforms the serving model."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import with_columns
from tillwatch.functions.time import timestamp_literal
from tillwatch.models.classifier import (
    area_under_roc,
    train_classifier,
    with_score,
    join_known_labels,
)
from tillwatch.schemas import create_literal_df
from tillwatch.session import run_concurrently, sized_shuffles
from tillwatch.sources.scratch import materialize
from tillwatch.sources.versions import VersionedTable

REG_PARAM_GRID = (0.01, 0.001, 0.1)
DECISION_SCHEMA = {
    "training_rows": "bigint",
    "holdout_rows": "bigint",
    "penalty": "double",
    "challenger_auc": "double",
    "serving_auc": "double",
    "promoted": "boolean",
}
_EVENT_TIME_MICROS = "unix_micros(transaction_timestamp)"


@dataclass(frozen=True)
class ModelRegistry:
    """Stores models and records the promotion decision and serving model of each retraining run."""

    path: str

    @property
    def decisions(self) -> VersionedTable:
        return VersionedTable(f"{self.path}/decisions")

    def serving(self, spark: SparkSession) -> PipelineModel | None:
        model_id = self._entry(spark).get("serving")
        return (
            PipelineModel.load(f"{self.path}/models/{model_id}") if model_id else None
        )

    def trained_through(self, spark: SparkSession) -> int:
        """Return the serving model's training cutoff as an event time in epoch microseconds."""
        return self._entry(spark).get("trained_through", 0)

    def record(
        self,
        decision_df: DataFrame,
        promoted_model: PipelineModel | None,
        trained_through: int,
    ) -> DataFrame:
        """Commit a promotion decision. A promoted model starts serving only after the commit."""
        metadata = self._entry(decision_df.sparkSession)
        if promoted_model is not None:
            metadata = {"serving": uuid.uuid4().hex, "trained_through": trained_through}
            promoted_model.save(f"{self.path}/models/{metadata['serving']}")
        return self.decisions.replace(decision_df, notes=metadata)

    def _entry(self, spark: SparkSession) -> dict:
        return self.decisions.notes(spark) if self.decisions.exists(spark) else {}


def retrain(
    examples_df: DataFrame,
    labels_df: DataFrame,
    registry: ModelRegistry,
    as_of: datetime,
    holdout_fraction: float = 0.2,
    reg_params: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Tune a challenger on labels known before ``as_of`` and return the stored promotion decision.

    The most recent ``holdout_fraction`` of labelled transactions is held out from training. The
    challenger and serving model are compared on this holdout set, excluding any rows the serving
    model may have been trained on. The first challenger is always promoted.
    """
    spark = examples_df.sparkSession
    history_df = examples_df.filter(
        f"transaction_timestamp < {timestamp_literal(as_of)}"
    )
    with sized_shuffles(spark, max(history_df.count(), labels_df.count())):
        labelled_df = materialize(join_known_labels(history_df, labels_df, as_of))
    cutoff_micros = max(
        _find_holdout_cutoff(labelled_df, holdout_fraction),
        registry.trained_through(spark),
    )
    is_holdout = f"{_EVENT_TIME_MICROS} > {cutoff_micros}"
    train_df = labelled_df.filter(f"NOT {is_holdout}")
    holdout_df = labelled_df.filter(is_holdout)

    reg_param = _tune_reg_param(train_df, reg_params)
    challenger_model = train_classifier(train_df, penalty=reg_param)
    serving_model = registry.serving(spark)
    challenger_auc = area_under_roc(with_score(holdout_df, challenger_model))
    serving_auc = (
        None
        if serving_model is None
        else area_under_roc(with_score(holdout_df, serving_model))
    )
    should_promote = serving_model is None or (challenger_auc or 0) > (serving_auc or 0)

    row_counts = labelled_df.selectExpr(
        f"count_if(NOT {is_holdout})", f"count_if({is_holdout})"
    ).first()
    metrics = (*row_counts, reg_param, challenger_auc, serving_auc, should_promote)
    metrics_df = create_literal_df(spark, DECISION_SCHEMA, [metrics])
    decision_df = with_columns(
        metrics_df, trained_at=timestamp_literal(as_of)
    ).selectExpr("trained_at", *DECISION_SCHEMA)
    return registry.record(
        decision_df, challenger_model if should_promote else None, cutoff_micros
    )


def _find_holdout_cutoff(df: DataFrame, fraction: float) -> int:
    """Return the event time, in epoch microseconds, with about ``fraction`` of the rows after it."""
    return (
        df.selectExpr(
            f"percentile_approx({_EVENT_TIME_MICROS}, {1 - fraction})"
        ).first()[0]
        or 0
    )


def _tune_reg_param(train_df: DataFrame, reg_params: Sequence[float]) -> float:
    """Select the regularization parameter by AUC, holding out the latest 25% for validation."""
    if len(reg_params) == 1:
        return reg_params[0]
    is_validation = f"{_EVENT_TIME_MICROS} > {_find_holdout_cutoff(train_df, 0.25)}"

    def compute_validation_auc(reg_param: float) -> float:
        model = train_classifier(
            train_df.filter(f"NOT {is_validation}"), penalty=reg_param
        )
        return area_under_roc(with_score(train_df.filter(is_validation), model)) or 0

    trials = [partial(compute_validation_auc, reg_param) for reg_param in reg_params]
    auc_scores = run_concurrently(train_df.sparkSession, trials)
    return reg_params[auc_scores.index(max(auc_scores))]
