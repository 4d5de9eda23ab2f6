"""Tests for state management and hot key handling in the per-user streams."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import CITIES, make_transaction
from tests.support import CrashOnceSink, frame, collect_tuples
from tillwatch import schemas
from tillwatch.functions.moments import MOMENT_COLUMNS, build_moment_terms
from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.operators.timelines import HOT_KEY_ROWS_CONF
from tillwatch.sources.folders import ParquetFolder
from tillwatch.streaming import fraud
from tillwatch.streaming.runner import Schedule


def run_with_crash_recovery(spark, tmp_path, start_query, rows):
    """Run the query to completion once per row; the last run crashes after writing and is retried."""
    silver = ParquetFolder(f"{tmp_path}/silver")
    sink = CrashOnceSink(ParquetFolder(f"{tmp_path}/output"))
    config = Schedule(f"{tmp_path}/stream", drain=True)

    def run_query(output):
        start_query(
            silver.read_stream(spark, schemas.SILVER), output, config
        ).awaitTermination()

    for row in rows:
        silver.append(frame(spark, schemas.SILVER, [row]))
        if row is rows[-1]:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run_query(sink)
        run_query(sink.table)
    # All state is in Spark's state store, which cleans up old versions across runs.
    assert (tmp_path / "stream" / "state").is_dir()
    assert not list((tmp_path / "stream").rglob("*.parquet"))
    return sink.table


def test_retried_batch_is_scored_against_same_history(spark, tmp_path):
    rows = [
        make_transaction("a", minute, amount=Decimal(10 * minute))
        for minute in (1, 3, 2)
    ]
    scores = run_with_crash_recovery(spark, tmp_path, fraud.start_amount_scorer, rows)
    actual = collect_tuples(
        scores.read(spark, fraud.AMOUNT_SCORES_SCHEMA), "prior_count", "zscore"
    )
    assert actual == [(0, None), (1, None), (2, 0.0)]


def test_location_state_survives_restarts_and_late_rows(spark, tmp_path):
    def start_query(silver_df, *args):
        return fraud.start_travel_detector(
            silver_df, frame(spark, schemas.CITIES, CITIES), *args
        )

    late_row = make_transaction("a", 1) | {
        "ingested_at": make_transaction("a", 11)["ingested_at"]
    }
    rows = [
        make_transaction("a", 10, amount=Decimal("9999999999999.99"), source=None),
        late_row | {"location_city": "Westedge"},
        make_transaction("a", 12, location_city="Eastedge"),
    ]
    alerts_df = run_with_crash_recovery(spark, tmp_path, start_query, rows).read(
        spark, schemas.GOLD
    )
    assert collect_tuples(alerts_df, "total_amount", "sources", "cities") == [
        (Decimal("10000000000099.99"), ["bca"], ["Jakarta", "Eastedge"])
    ]


def test_hot_key_in_single_batch_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'pool', string(id)) AS user_id",
        "timestamp_seconds(id) AS transaction_timestamp",
        "timestamp_seconds(9000) AS ingested_at",
        "CAST(id AS decimal(18, 2)) AS amount",
        *(
            f"string(id) AS {name}"
            for name in ("transaction_id", "location_city", "source")
        ),
    )
    moments_df = with_columns(df, **build_moment_terms())
    profiles_df = moments_df.groupBy("user_id").agg(
        *alias_columns(**{name: f"sum({name})" for name in MOMENT_COLUMNS})
    )
    batch_df = moments_df.unionByName(profiles_df, allowMissingColumns=True)
    for result_df in (fraud.get_in_order_steps(df), fraud.score_arrivals(batch_df)):
        rows_per_task = dict(
            collect_tuples(
                result_df.groupBy(*alias_columns(task="spark_partition_id()")).count()
            )
        )
        assert (
            sum(rows_per_task.values()) == 9000
            and max(rows_per_task.values()) <= 2 * 9000 / 8
        )


def test_shared_state_entries_track_location_per_user(spark, tmp_path):
    silver = ParquetFolder(f"{tmp_path}/silver")
    alerts = ParquetFolder(f"{tmp_path}/alerts")
    cities_df = frame(spark, schemas.CITIES, CITIES)
    config = Schedule(f"{tmp_path}/s", drain=True)
    # These amounts exceed double precision when expressed in cents, and are interleaved with nulls.
    amounts = {
        str(n): Decimal("9000000000000000.01") + n if n % 2 else None
        for n in range(3000)
    }
    batches = [
        [make_transaction(user, 0, amount=amount) for user, amount in amounts.items()]
    ]
    travel_overrides = {"location_city": "Eastedge", "amount": Decimal(1)}
    for minute in (1, 2):
        batches.append(
            [
                make_transaction(user, minute, **travel_overrides)
                for user in list(amounts)[minute::3]
            ]
        )
    for batch in batches:
        silver.append(frame(spark, schemas.SILVER, batch))
        stream_df = silver.read_stream(spark, schemas.SILVER)
        query = fraud.start_travel_detector(stream_df, cities_df, alerts, config)
        query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numRowsTotal <= 1024
    expected = [
        (user, (amount or 0) + 1) for user, amount in amounts.items() if int(user) % 3
    ]
    assert collect_tuples(
        alerts.read(spark, schemas.GOLD), "user_id", "total_amount"
    ) == sorted(expected)


def make_stream_input(spark):
    """Build transactions for five users, including late rows, ties, nulls and duplicates."""
    df = spark.range(300).selectExpr(
        "string(id % 5) AS user_id",
        "timestamp_seconds(id div 10 - id % 7) AS transaction_timestamp",
        "timestamp_seconds(id div 30) AS ingested_at",
        "CAST(nullif(id % 11, 0) AS decimal(18, 2)) AS amount",
        "string(nullif(id % 4, 0)) AS transaction_id",
        *(f"string(id % 3) AS {name}" for name in ("location_city", "source")),
    )
    return df.union(df.filter("amount = 1"))


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_steps_without_hot_keys_use_one_shuffle_and_match_sliced_result(
    spark, slicing_spark
):
    unsliced_df, sliced_df = (
        fraud.get_in_order_steps(make_stream_input(session))
        for session in (spark, slicing_spark)
    )
    assert count_shuffles(unsliced_df) == 1 < count_shuffles(sliced_df)
    assert collect_tuples(unsliced_df, "to_json(struct(*))") == collect_tuples(
        sliced_df, "to_json(struct(*))"
    )


def test_scores_without_hot_keys_use_one_shuffle_and_match_sliced_result(
    spark, slicing_spark
):
    def compute_scores(session):
        moments_df = with_columns(
            make_stream_input(session).filter("amount IS NOT NULL"),
            **build_moment_terms(),
        )
        sums_df = moments_df.groupBy("user_id").agg(
            *alias_columns(**{name: f"sum({name})" for name in MOMENT_COLUMNS})
        )
        batch_df = moments_df.unionByName(sums_df, allowMissingColumns=True)
        return fraud.score_arrivals(batch_df.localCheckpoint())

    unsliced_df = compute_scores(spark)
    sliced_df = compute_scores(slicing_spark)
    assert count_shuffles(unsliced_df) == 1 < count_shuffles(sliced_df)
    assert collect_tuples(unsliced_df) == collect_tuples(sliced_df)
