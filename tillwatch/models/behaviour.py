"""Behavioural features shared by the fraud models, comparing transactions with user history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns
from tillwatch.functions.time import elapsed_time
from tillwatch.operators.features import (
    IDENTITY_COLUMNS,
    FeatureSettings,
    with_features,
)

LOG_AMOUNT = "log1p(IF(amount < 0, 0, double(amount)))"
# Aggregates over a user's other transactions, taken from their history or a stored profile.
PROFILE_COLUMNS = (
    "prior_count",
    "same_hour_count",
    "same_city_count",
    "same_source_count",
    "amount_count",
    "log_amount_sum",
)


def _surprisal_expr(count_col: str) -> str:
    """Return SQL for the per-user surprisal of an attribute value; 0 for a user with no history."""
    return f"ln((prior_count + 1) / ({count_col} + 1))"


# Each feature is finite and non-null; higher values indicate a more anomalous transaction.
PROFILE_FEATURES = {
    "hour_surprise": _surprisal_expr("same_hour_count"),
    "city_surprise": _surprisal_expr("same_city_count"),
    "source_surprise": _surprisal_expr("same_source_count"),
    "amount_jump": f"greatest(0, {LOG_AMOUNT} - try_divide(log_amount_sum, amount_count))",
}
RECENT_ACTIVITY_FEATURES = {
    "velocity": "ln(count_10m)",
    "velocity_for_user": "ln(count_10m) * 4 / ln(prior_count + 8)",
    "source_hopping": "ln(greatest(1, sources_1h)) * 4 / ln(prior_count + 8)",
    "amount_deviation": "log1p(least(greatest(0, zscore), 100))",
    "distance": "log1p(coalesce(distance_km, 0))",
    "speed": "log1p(coalesce(distance_km * 3600 / (gap_seconds + 60), 0) / 100)",
}
# Descriptive transaction features for supervised models, which learn their effect from labels.
CONTEXT_FEATURES = {
    "history": "log1p(prior_count)",
    "amount_level": f"coalesce({LOG_AMOUNT}, 0)",
    **{
        f"hour_{trig_fn}_{harmonic}": f"{trig_fn}(radians(local_hour * {15 * harmonic}))"
        for harmonic in (1, 2, 3)
        for trig_fn in ("sin", "cos")
    },
}


def build_behaviour_features(
    silver_df: DataFrame,
    cities_df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute point-in-time feature inputs for each transaction with a non-null ID."""
    features_df = with_features(
        silver_df.filter("transaction_id IS NOT NULL"),
        cities_df,
        settings,
        totals={"log_amount_sum": LOG_AMOUNT},
        matches={"same_city_count": "location_city", "same_source_count": "source"},
    )
    gap_expr = elapsed_time("previous.transaction_timestamp", "transaction_timestamp")
    inputs_df = with_columns(
        features_df,
        gap_seconds=gap_expr,
        **{name: f"coalesce({name}, 0)" for name in PROFILE_COLUMNS},
    )
    recent_activity_cols = (
        "count_10m",
        "sources_1h",
        "zscore",
        "distance_km",
        "gap_seconds",
    )
    return inputs_df.selectExpr(
        *IDENTITY_COLUMNS,
        "amount",
        "local_hour",
        *PROFILE_COLUMNS,
        *recent_activity_cols,
    )
