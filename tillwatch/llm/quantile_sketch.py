"""Mergeable quantile sketches as plain DataFrames (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically. Merging sums the
counts, so sketches can be combined across tasks, groups and days in any order with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, literal, alias_columns

# Maximum relative error of an estimated quantile.
RELATIVE_ERROR = 0.005
GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` per ``keys`` and ``bucket``, ignoring nulls. Zero's bucket is null."""
    bucket_expr = f"IF({value_col} > 0, ceil(ln({value_col}) / {literal(math.log(GROWTH_FACTOR))}), NULL)"
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    return non_null_df.groupBy(*keys, *alias_columns(bucket=bucket_expr)).agg(
        *alias_columns(n="count(*)")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(*alias_columns(n="sum(n)"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the count ``n`` and one quantile column per named probability, grouped by ``keys``.

    Each estimate is the smallest bucket value whose cumulative fraction reaches the probability.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    growth = literal(GROWTH_FACTOR)
    cumulative_df = with_columns(
        merge(sketches, keys),
        middle=f"coalesce(2 * pow({growth}, bucket) / ({growth} + 1), 0)",
        reached=f"sum(n) OVER ({partition_clause} ORDER BY bucket NULLS FIRST) / sum(n) OVER ({partition_clause})",
    )
    quantile_exprs = {
        name: f"min(middle) FILTER (WHERE reached >= {q})"
        for name, q in probabilities.items()
    }
    return cumulative_df.groupBy(*keys).agg(
        *alias_columns(n="sum(n)", **quantile_exprs)
    )
