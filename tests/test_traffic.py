from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import read_table, collect_dicts, sample_dir
from tillwatch.operators import traffic
from tillwatch.queries.traffic import approx_active_users, approx_amount_quantiles


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    users_by_day = {}
    for row in read_table(data_dir, "silver_transactions"):
        if row["user_id"] is not None and row["transaction_timestamp"]:
            users_by_day.setdefault(row["transaction_timestamp"].date(), []).append(
                row["user_id"]
            )
    estimates = collect_dicts(approx_active_users(spark, data_dir))
    assert sorted(row["date_day"] for row in estimates) == sorted(users_by_day)
    for row in estimates:
        day = row["date_day"]
        users_30d = {
            user
            for days_ago in range(30)
            for user in users_by_day.get(day - timedelta(days_ago), ())
        }
        assert row["transaction_count"] == len(users_by_day[day])
        assert row["daily_users"] == pytest.approx(
            len(set(users_by_day[day])), rel=0.05
        )
        assert row["users_30d"] == pytest.approx(len(users_30d), rel=0.05)


def test_daily_sketches_estimate_distinct_users_over_date_range(spark):
    df = spark.range(200_000).selectExpr(
        "string(id div 2) AS user_id", "timestamp_seconds(id) AS transaction_timestamp"
    )
    sketches_df = traffic.daily_user_sketches(df)
    (user_count,) = traffic.estimate_distinct_users(
        sketches_df, date(1970, 1, 1), date(1970, 1, 2)
    ).first()
    assert user_count == pytest.approx(86_400, rel=0.05)


def assert_rank_error_is_small(estimate, amounts):
    for name, quantile in traffic.QUANTILES.items():
        lower_rank = bisect_left(amounts, estimate[name])
        upper_rank = bisect_right(amounts, estimate[name])
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.001) * len(amounts) + 1
        assert upper_rank >= (quantile - 0.001) * len(amounts) - 1


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_group = {}
    for row in read_table(data_dir, "silver_transactions"):
        if row["amount"] is not None and row["transaction_timestamp"]:
            month = row["transaction_timestamp"].date().replace(day=1)
            amounts_by_group.setdefault((month, row["source"]), []).append(
                row["amount"]
            )
    for row in collect_dicts(approx_amount_quantiles(spark, data_dir)):
        amounts = sorted(amounts_by_group.pop((row["month"], row["source"])))
        assert row["amount_count"] == len(amounts)
        assert row["above_limit"] == sum(amount > 10**7 for amount in amounts)
        assert_rank_error_is_small(row, amounts)
    assert not amounts_by_group


def test_quantiles_handle_many_amounts_exceeding_double_precision(spark):
    df = spark.range(300_000).selectExpr(
        "'bca' AS source",
        "timestamp_seconds(0) AS transaction_timestamp",
        "CAST(9000000000000000 + id * 0.03 AS decimal(18,2)) AS amount",
    )
    amounts = [9 * 10**15 + step * Decimal("0.03") for step in range(300_000)]
    assert_rank_error_is_small(
        collect_dicts(traffic.estimate_amount_quantiles(df))[0], amounts
    )
