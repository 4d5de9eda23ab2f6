"""Unsupervised anomaly scoring for transactions.

Each feature is scored by its empirical tail probability over the whole table, and the scores are
summed (as in Li et al., "ECOD", 2022). The hour of day is scored by its frequency instead.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillwatch.functions.sql import literal, alias_columns
from tillwatch.models.behaviour import (
    PROFILE_FEATURES,
    RECENT_ACTIVITY_FEATURES,
    build_behaviour_features,
)
from tillwatch.operators.ranking import with_rank
from tillwatch.session import sized_shuffles
from tillwatch.sources.scratch import materialize

_NUM_BINS = 64
_TAIL_FEATURES = {
    **{
        name: PROFILE_FEATURES[name]
        for name in ("city_surprise", "source_surprise", "amount_jump")
    },
    **{
        name: RECENT_ACTIVITY_FEATURES[name]
        for name in ("velocity_for_user", "source_hopping", "speed")
    },
}


def compute_anomaly_scores(
    silver_df: DataFrame, cities_df: DataFrame, one_in_n: int = 100
) -> DataFrame:
    """Return the maximum anomaly score for each transaction ID.

    ``is_outlier`` flags the top ``1 / one_in_n`` of IDs, with the count rounded up.
    """
    bin_exprs = {
        name: f"least(int(4 * ({expr})), {_NUM_BINS - 1})"
        for name, expr in _TAIL_FEATURES.items()
    }
    with sized_shuffles(silver_df.sparkSession, silver_df.count()):
        binned_df = materialize(
            build_behaviour_features(silver_df, cities_df).select(
                "transaction_id", "local_hour", *alias_columns(**bin_exprs)
            )
        )
        score_expr = " + ".join(
            f"array({', '.join(map(literal, surprisals))})[{name}]"
            for name, surprisals in _fit_bin_surprisals(
                binned_df.drop("transaction_id")
            ).items()
        )
        scores_df = binned_df.groupBy("transaction_id").agg(
            *alias_columns(score=f"max({score_expr})")
        )
        ranked_df = with_rank(scores_df, [desc("score"), "transaction_id"])
    return ranked_df.selectExpr(
        "transaction_id", "score", f"(rank - 1) * {one_in_n} < ranked AS is_outlier"
    )


def _fit_bin_surprisals(binned_df: DataFrame) -> dict[str, list[float]]:
    """Compute the surprisal of each bin, returning ``_NUM_BINS`` values per column."""
    exploded_df = binned_df.selectExpr(
        f"posexplode(array({', '.join(binned_df.columns)})) AS (signal, level)"
    )
    histogram = exploded_df.groupBy("signal", "level").count().collect()
    counts = Counter(
        {(feature_idx, bin_idx): count for feature_idx, bin_idx, count in histogram}
    )
    surprisals = {}
    for feature_idx, name in enumerate(binned_df.columns):
        bin_counts = [counts[feature_idx, bin_idx] for bin_idx in range(_NUM_BINS)]
        tail_counts = [sum(bin_counts[bin_idx:]) for bin_idx in range(_NUM_BINS)]
        frequencies = tail_counts if name in _TAIL_FEATURES else bin_counts
        surprisals[name] = [
            math.log((sum(bin_counts) + 1) / (count + 1)) for count in frequencies
        ]
    return surprisals
