from __future__ import annotations

import math
import statistics
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.odd_tables import CITIES, make_transaction
from tests.support import frame, collect_dicts, collect_tuples
from tillwatch import schemas
from tillwatch.operators import features, timelines
from tillwatch.operators.ranking import with_rank
from tillwatch.sources.datasets import load_silver

MAX_AMOUNT = Decimal("9999999999999999.99")
CENT = Decimal("0.01")


def test_zscores_are_exact_for_edge_case_amounts(spark):
    amounts_by_user = {
        "equal": [Decimal("0.10")] * 5 + [Decimal("0.20")],
        "on the mean": [Decimal("0.10"), Decimal("0.30"), Decimal("0.20")],
        "huge and close": [MAX_AMOUNT] * 120 + [MAX_AMOUNT - CENT] * 3 + [MAX_AMOUNT],
        "huge and apart": [MAX_AMOUNT, -MAX_AMOUNT] * 70 + [CENT],
        "across a carry": [Decimal("9999999.99"), Decimal("10000000.00")] * 3,
        "negative": [-MAX_AMOUNT, -MAX_AMOUNT + CENT, -MAX_AMOUNT + 5 * CENT, -CENT],
    }
    rows = [
        make_transaction(user, minute, amount=amount)
        for user, amounts in amounts_by_user.items()
        for minute, amount in enumerate(amounts)
    ]
    for row in collect_dicts(
        features.amount_zscore(frame(spark, schemas.SILVER, rows))
    ):
        prior_amounts = [
            Fraction(amount)
            for amount in amounts_by_user[row["user_id"]][: row["prior_count"]]
        ]
        if len(set(prior_amounts)) < 2:
            assert row["zscore"] is None
        else:
            deviation = Fraction(row["amount"]) - statistics.mean(prior_amounts)
            assert math.isclose(
                row["zscore"],
                deviation / statistics.stdev(prior_amounts),
                rel_tol=1e-12,
            )


def test_features_handle_custom_windows_time_zone_and_antimeridian(spark):
    rows = [
        make_transaction("u", 20, location_city="Eastedge"),
        make_transaction("u", 40, location_city="Westedge", source="ovo"),
    ]
    window_durations = (timedelta(minutes=20), timedelta(minutes=19))
    settings = features.FeatureSettings(*window_durations, zone="Asia/Kolkata")
    features_df = features.fraud_features(
        frame(spark, schemas.SILVER, rows),
        frame(spark, schemas.CITIES, CITIES),
        settings,
    )
    first, second = collect_tuples(
        features_df, "count_10m", "sources_1h", "hour_share", "distance_km"
    )
    assert first == (1, 1, None, None)
    assert second == (2, 1, 0.0, pytest.approx(21.27, abs=0.01))


def test_slicing_all_keys_and_duplicate_runs_matches_unsliced_result(
    spark, slicing_spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(timelines, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(timelines, "MAX_COPIES", 4)

    def compute_features(timeline):
        return features.with_previous_row(
            timeline.trailing_distinct(10**9, "source", "sources")
        )

    unsliced_df, sliced_df = (
        features.apply_per_user(
            load_silver(session, odd_dir), compute_features
        ).selectExpr("* EXCEPT (previous)", "to_json(previous)")
        for session in (spark, slicing_spark)
    )
    assert collect_tuples(sliced_df) == collect_tuples(unsliced_df)


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(timelines.HOT_KEY_ROWS_CONF, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(6000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS user", "id * 1000000 AS time"
    )
    counts_df = timelines.apply_over_timelines(
        df, ["user"], "time", lambda t: t.earlier_totals(n="1")
    )
    assert "hashpartitioning(user#" in (
        plan := counts_df._jdf.queryExecution().toString()
    )
    assert ", _slice#" in plan
    hot_key_df = counts_df.selectExpr("*", "spark_partition_id() AS task").filter(
        "user = -1"
    )
    assert collect_tuples(
        hot_key_df, "count(DISTINCT task)", "count(DISTINCT n)", "max(n)"
    ) == [(8, 1999, 1999)]


def test_ranks_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_rank(
        session.range(500).selectExpr("id * 7 % 500 AS value"), ["value"]
    )
    assert collect_tuples(ranked_df, "value", "rank", "ranked") == [
        (n, n + 1, 500) for n in range(500)
    ]
