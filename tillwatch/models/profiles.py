"""Bounded-size user profiles for scoring individual transactions as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.functions.time import timestamp_literal, local_hour
from tillwatch.models.behaviour import CONTEXT_FEATURES, PROFILE_FEATURES, LOG_AMOUNT
from tillwatch.models.classifier import train_classifier, join_known_labels
from tillwatch.operators.features import FeatureSettings
from tillwatch.operators.velocity import HAS_USER_AND_TIMESTAMP
from tillwatch.session import sized_shuffles
from tillwatch.sources.versions import VersionedTable

HAS_REQUIRED_KEYS = f"transaction_id IS NOT NULL AND {HAS_USER_AND_TIMESTAMP}"

# Attribute values are counted in numbered slots: 24 hours, then city and source hash buckets.
_LOCAL_HOUR = local_hour("transaction_timestamp", FeatureSettings.zone)
_SLOT_EXPRS = {
    "same_hour_count": _LOCAL_HOUR,
    "same_city_count": "24 + pmod(hash(location_city), 512)",
    "same_source_count": "536 + pmod(hash(source), 512)",
}


def build_user_profiles(history_df: DataFrame) -> DataFrame:
    """Aggregate transaction history into one row per user with slot counts and log-amount totals."""
    slots_df = history_df.selectExpr(
        "user_id",
        f"{LOG_AMOUNT} AS level",
        f"explode(array({', '.join(_SLOT_EXPRS.values())})) AS slot",
    )
    slot_stats_df = slots_df.groupBy("user_id", "slot").agg(
        *alias_columns(n="count(*)", amounts="count(level)", levels="sum(level)")
    )
    hour_slot_filter = "FILTER (WHERE slot < 24)"
    return slot_stats_df.groupBy("user_id").agg(
        *alias_columns(
            seen=f"sum(n) {hour_slot_filter}",
            amounts=f"sum(amounts) {hour_slot_filter}",
            levels=f"sum(levels) {hour_slot_filter}",
            slots="map_from_entries(collect_list(struct(slot, n)))",
        )
    )


def with_profile_columns(
    df: DataFrame, profiles_df: DataFrame, in_profile: bool = False
) -> DataFrame:
    """Add ``behaviour.PROFILE_COLUMNS`` from the profiles, defaulting to 0 for unknown users.

    Set ``in_profile`` if the rows are already counted in the profiles. Each row's own contribution
    is then subtracted (leave-one-out), so its features are consistent with those of unseen rows.
    """
    self_count = int(in_profile)
    return with_columns(
        df.join(profiles_df, "user_id", "left"),
        local_hour=_LOCAL_HOUR,
        prior_count=f"coalesce(seen, 0) - {self_count}",
        amount_count=f"coalesce(amounts, 0) - {self_count} * int(amount IS NOT NULL)",
        log_amount_sum=f"coalesce(levels, 0) - {self_count} * coalesce({LOG_AMOUNT}, 0)",
        **{
            name: f"coalesce(slots[{slot_expr}], 0) - {self_count}"
            for name, slot_expr in _SLOT_EXPRS.items()
        },
    ).drop("seen", "amounts", "levels", "slots")


def train_scorer(
    silver_df: DataFrame, labels_df: DataFrame, cutoff: datetime, path: str
) -> None:
    """Build profiles and train a model on data known before ``cutoff``; save both to a new path."""
    history_df = silver_df.filter(
        f"{HAS_REQUIRED_KEYS} AND ingested_at < {timestamp_literal(cutoff)}"
    )
    profiles_df = VersionedTable(f"{path}/profiles").replace(
        build_user_profiles(history_df)
    )
    with sized_shuffles(
        silver_df.sparkSession, max(history_df.count(), labels_df.count())
    ):
        labelled_df = with_profile_columns(
            join_known_labels(history_df, labels_df, cutoff),
            profiles_df,
            in_profile=True,
        )
        train_classifier(labelled_df, {**PROFILE_FEATURES, **CONTEXT_FEATURES}).save(
            f"{path}/model"
        )


def load_scorer(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame]:
    """Load the model and profiles saved by :func:`train_scorer`."""
    return PipelineModel.load(f"{path}/model"), VersionedTable(f"{path}/profiles").read(
        spark
    )
