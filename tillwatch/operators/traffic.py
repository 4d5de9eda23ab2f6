"""Traffic summaries for capacity planning and for evaluating fraud rule thresholds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tillwatch.functions.money import to_cents, from_cents
from tillwatch.functions.sql import with_columns, literal, alias_columns
from tillwatch.operators.fraud_rules import HIGH_AMOUNT
from tillwatch.operators.marts import EVENT_DAY, EVENT_MONTH
from tillwatch.operators.velocity import HAS_USER_AND_TIMESTAMP

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KiB per day.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.02% and uses roughly 400 KiB.
KLL_SIZE = 16384
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Return the exact row count and a mergeable HLL sketch of users for each event day."""
    # Hash the user IDs because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(user_id), {HLL_PRECISION})"
    by_day = silver.filter(HAS_USER_AND_TIMESTAMP).groupBy(
        *alias_columns(date_day=EVENT_DAY)
    )
    return by_day.agg(*alias_columns(transaction_count="count(*)", users=sketch_expr))


def active_users(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate active users per day and over the trailing ``days`` days, using only the sketches."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(*alias_columns(date_day="date_day + age"))
        .agg(
            *alias_columns(
                transaction_count="max(transaction_count) FILTER (WHERE age = 0)",
                daily_users="max(hll_sketch_estimate(users)) FILTER (WHERE age = 0)",
                **{f"users_{days}d": "hll_sketch_estimate(hll_union_agg(users))"},
            )
        )
        .filter("transaction_count IS NOT NULL")
    )


def estimate_distinct_users(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct ``users`` in an inclusive date range."""
    in_range_df = sketches.filter(
        f"date_day BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    return in_range_df.agg(
        *alias_columns(users="hll_sketch_estimate(hll_union_agg(users))")
    )


def estimate_amount_quantiles(
    silver: DataFrame, threshold: Decimal = HIGH_AMOUNT
) -> DataFrame:
    """Return estimated ``QUANTILES`` and the exact count above ``threshold`` per month and source.

    Amounts are sketched as integer cents, so each estimate is an amount present in the data.
    """
    sketches_df = (
        silver.filter("amount IS NOT NULL AND transaction_timestamp IS NOT NULL")
        .groupBy(*alias_columns(month=EVENT_MONTH), "source")
        .agg(
            *alias_columns(
                amount_count="count(*)",
                above_limit=f"count_if(amount > {literal(threshold)})",
                sketch=f"kll_sketch_agg_bigint({to_cents('amount')}, {KLL_SIZE})",
            )
        )
    )
    quantile_exprs = {
        name: from_cents(f"kll_sketch_get_quantile_bigint(sketch, {literal(rank)})")
        for name, rank in QUANTILES.items()
    }
    return with_columns(sketches_df, **quantile_exprs).drop("sketch")


def find_heavy_hitters(silver: DataFrame, k: int = 500) -> DataFrame:
    """Return the users that account for more than ``1/k`` of a source's rows, with exact counts.

    A source has at most ``k`` such users, so each task only emits its top ``k``.
    """
    user_counts_df = (
        silver.filter("user_id IS NOT NULL AND source IS NOT NULL")
        .groupBy("source", "user_id")
        .agg(*alias_columns(estimated_rows="count(*)"))
    )
    totals_df = user_counts_df.groupBy("source").agg(
        *alias_columns(source_rows="sum(estimated_rows)")
    )
    rank_expr = "row_number() OVER (PARTITION BY source ORDER BY estimated_rows DESC)"
    top_users_df = (
        with_columns(user_counts_df, place=rank_expr)
        .filter(f"place <= {k}")
        .drop("place")
    )
    return top_users_df.join(totals_df, "source").filter(
        f"estimated_rows * {k} > source_rows"
    )
