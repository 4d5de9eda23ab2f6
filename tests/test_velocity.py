from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import window

from tests.odd_tables import make_message, payload, make_transaction
from tests.support import CrashOnceSink, at, frame, collect_tuples
from tillwatch.functions.time import timestamp_literal
from tillwatch.operators.velocity import (
    HAS_USER_AND_TIMESTAMP,
    VelocityRule,
    velocity_alerts,
)
from tillwatch.schemas import GOLD, MESSAGES, SILVER
from tillwatch.sources.datasets import load_silver
from tillwatch.sources.folders import ParquetFolder
from tillwatch.streaming.replay import replay
from tillwatch.streaming.runner import Schedule, start_appending
from tillwatch.streaming.velocity import (
    LATE_REPORT_SCHEMA,
    start_velocity_detector,
    decode_valid_transactions,
)


def test_alert_threshold_and_window_boundaries(spark):
    bursts = {
        "five": [0] * 5,
        "six": [0] * 6,
        "just inside": [0] * 5 + [9 + 59 / 60],
        "just outside": [0] * 5 + [10],
    }
    rows = (
        make_transaction(user, minute)
        for user, minutes in bursts.items()
        for minute in minutes
    )
    alert_counts_df = (
        velocity_alerts(frame(spark, SILVER, rows)).groupBy("user_id").count()
    )
    assert dict(collect_tuples(alert_counts_df)) == {"six": 10, "just inside": 1}


def test_custom_windows_match_spark_sliding_windows(spark, odd_dir):
    silver_df = load_silver(spark, odd_dir).filter(HAS_USER_AND_TIMESTAMP)
    rule = VelocityRule(timedelta(minutes=21), timedelta(minutes=7), max_transactions=2)
    sliding_window = window("transaction_timestamp", "21 minutes", "7 minutes")
    grouped = silver_df.groupBy("user_id", sliding_window)
    expected = collect_tuples(
        grouped.count().filter("count > 2"), "user_id", "window.*", "count"
    )
    actual_df = velocity_alerts(silver_df, rule)
    assert (
        collect_tuples(actual_df, "user_id", "window_start", "window_end", "txn_count")
        == expected
    )


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="slides"):
        VelocityRule(timedelta(minutes=10), timedelta(minutes=3))


def test_total_overflow_raises_even_without_ansi_mode(spark):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    rows = [make_transaction("rich", 0, amount=Decimal("9000000000000000"))] * 6
    with pytest.raises(PySparkException, match="does not fit"):
        velocity_alerts(frame(non_ansi_spark, SILVER, rows)).collect()


def test_late_rows_count_only_in_open_windows_across_restarts(spark, tmp_path):
    silver, alerts, late_report = (
        ParquetFolder(f"{tmp_path}/{name}") for name in ("silver", "alerts", "late")
    )

    def process_batch(*rows):
        silver.append(frame(spark, SILVER, rows).coalesce(1))
        start_velocity_detector(
            silver.read_stream(spark, SILVER),
            alerts,
            Schedule(f"{tmp_path}/stream", drain=True),
            late_report=late_report,
            max_clock_skew=timedelta(minutes=5),
        ).awaitTermination()
        return collect_tuples(alerts.read(spark, GOLD), "window_end", "txn_count")

    clock_skew_row = make_transaction("c", 600, ingested_at=at())
    first_batch_alerts = [(at(minute), 6) for minute in range(1, 6)]
    assert (
        process_batch(
            *[make_transaction("a", 0)] * 6, clock_skew_row, make_transaction("b", 20)
        )
        == first_batch_alerts
    )
    second_batch_alerts = [(at(minute), 7) for minute in range(6, 11)]
    expired_rows = [make_transaction("d", -6)] * 6
    assert (
        process_batch(
            make_transaction("a", 0), *expired_rows, make_transaction("b", 25)
        )
        == first_batch_alerts + second_batch_alerts
    )
    assert collect_tuples(late_report.read(spark, LATE_REPORT_SCHEMA)) == [
        (0, 8, 0, 0),
        (1, 8, 7, 6),
    ]


def test_late_row_handling_matches_spark_watermark(spark, odd_dir, tmp_path):
    detector_sink = ParquetFolder(f"{tmp_path}/ours")
    reference_sink = ParquetFolder(f"{tmp_path}/sparks")

    def start_queries(stream_df):
        counts_df = (
            stream_df.withWatermark("transaction_timestamp", "15 minutes")
            .groupBy(
                "user_id", window("transaction_timestamp", "10 minutes", "1 minute")
            )
            .count()
            .filter("count > 5")
            .selectExpr(
                "user_id", "window.end AS window_end", "int(count) AS txn_count"
            )
        )
        start_appending(
            counts_df, reference_sink, Schedule(f"{tmp_path}/a", drain=True)
        ).awaitTermination()
        return start_velocity_detector(
            stream_df, detector_sink, Schedule(f"{tmp_path}/b", drain=True)
        )

    time_filter = f"transaction_timestamp BETWEEN {timestamp_literal(at(-20))} AND {timestamp_literal(at(61))}"
    silver_df = load_silver(spark, odd_dir).filter(
        f"{HAS_USER_AND_TIMESTAMP} AND {time_filter}"
    )
    in_second_batch = (
        f"transaction_timestamp > {timestamp_literal(at(21))} OR source <=> 'visa'"
    )
    replay(silver_df, f"int({in_second_batch})", start_queries)
    columns = ("user_id", "window_end", "txn_count")
    emitted = collect_tuples(detector_sink.read(spark, GOLD), *columns)
    assert emitted == collect_tuples(reference_sink.read(spark, GOLD), *columns)
    assert set(emitted) - set(collect_tuples(velocity_alerts(silver_df), *columns))


def test_running_detector_evicts_closed_window_state(spark, tmp_path):
    silver = ParquetFolder(f"{tmp_path}/silver")
    alerts = ParquetFolder(f"{tmp_path}/alerts")
    config = Schedule(f"{tmp_path}/stream", interval="100 milliseconds")
    query = start_velocity_detector(silver.read_stream(spark, SILVER), alerts, config)
    try:
        for hour in range(5):
            silver.append(
                frame(spark, SILVER, [make_transaction("a", 60 * hour)] * 6).coalesce(1)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    retained_versions = sorted((tmp_path / "stream" / "open_windows").glob("version=*"))
    assert [int(folder.name[-1]) for folder in retained_versions] == [3, 4]
    assert spark.read.parquet(str(retained_versions[-1])).count() == 6
    assert alerts.read(spark, GOLD).count() == 40


@pytest.mark.parametrize("day", ["2026-01-15", "1969-06-15"])
def test_deduplicates_transactions_after_crash(spark, tmp_path, day):
    topic = ParquetFolder(f"{tmp_path}/topic")
    alerts = ParquetFolder(f"{tmp_path}/alerts")
    sink = CrashOnceSink(alerts)

    def process_batch(**times_by_id):
        payloads = (
            payload(transaction_id=txn_id, transaction_timestamp=day + time)
            for txn_id, time in times_by_id.items()
        )
        topic.append(
            frame(
                spark, MESSAGES, (make_message(0, value) for value in payloads)
            ).coalesce(1)
        )
        stream_df = decode_valid_transactions(topic.read_stream(spark, MESSAGES))
        config = Schedule(f"{tmp_path}/stream", drain=True)
        start_velocity_detector(
            stream_df, sink, config, once_each=True
        ).awaitTermination()

    with pytest.raises(PySparkException, match="simulated crash"):
        process_batch(**dict.fromkeys("abcdef", "T10:00:00Z"))
    process_batch(a=" 17:00:00+07:00", later="T11:00:00Z")
    assert (
        collect_tuples(alerts.read(spark, GOLD), "transaction_ids")
        == [(list("abcdef"),)] * 10
    )
