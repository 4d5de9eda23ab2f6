"""Test how batch jobs modify stored tables, with a focus on idempotent reruns."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.odd_tables import make_message, payload, make_transaction
from tests.support import START, at, frame, collect_tuples
from tillwatch.plans import cashflow, gold, maintenance, reporting, silver
from tillwatch.schemas import GOLD, MESSAGES, QUARANTINED_MESSAGES, SILVER
from tillwatch.sources.catalog import IcebergTable
from tillwatch.sources.datasets import load_silver
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.versions import PartitionedTable, VersionedTable

ROWS = {"id": "bigint", "noise": "string"}


def test_refresh_runs_alert_checks_after_table_checks_pass(spark, tmp_path):
    valid_df = frame(
        spark, SILVER, [make_transaction("a", 0), make_transaction("b", 1)]
    )
    alert = {
        "user_id": "a",
        "alert_type": "unheard of",
        "txn_count": 0,
        "detected_at": at(),
    }
    report_df = reporting.refresh_reporting(
        valid_df, frame(spark, GOLD, [alert]), str(tmp_path)
    )
    assert collect_tuples(report_df.filter("step > 1")) == [
        (2, "table_checks", "passed", 0),
        (3, "alert_checks", "failed", 2),
    ]
    assert VersionedTable(f"{tmp_path}/dim_user").read(spark).count() == 2
    assert spark.table(reporting.STAGING_VIEW).count() == 2


def test_monthly_load_merge_is_idempotent_and_skips_open_month(spark, tmp_path):
    mart = VersionedTable(str(tmp_path))
    df = frame(
        spark,
        SILVER,
        [make_transaction("a", 0), make_transaction("a", 1, ingested_at=at(days=30))],
    )
    count_columns = ("transaction_count", "load_count")
    assert collect_tuples(
        cashflow.merge_monthly_loads(mart, df, date(2026, 2, 20)), *count_columns
    ) == [(1, 1)]
    assert not cashflow.merge_load(mart, df, date(2026, 1, 1))
    for _ in range(2):
        assert collect_tuples(
            cashflow.merge_monthly_loads(mart, df), *count_columns
        ) == [(2, 2)]


def test_replay_overwrites_only_partitions_in_date_range(spark, tmp_path):
    paths = (f"{tmp_path}/silver", f"{tmp_path}/quarantine")
    start_date = START.date()

    def replay(values_by_offset, end_date):
        records = [
            make_message(offset, value) for offset, value in values_by_offset.items()
        ]
        silver.replay_bronze(
            silver.to_bronze(frame(spark, MESSAGES, records)),
            *paths,
            start_date,
            end_date,
        )

    # Offset 100 arrives a day later. Offset 1 is deliberately truncated, then fixed for the rerun.
    replay(
        {0: payload(), 1: "{", 100: payload(transaction_id="next day")},
        start_date + timedelta(1),
    )
    replay({0: payload(), 1: payload(transaction_id="repaired"), 100: "{"}, start_date)
    silver_table, quarantine = (
        PartitionedTable(path, "arrival_date") for path in paths
    )
    ids = collect_tuples(
        silver_table.read(spark, silver.REPLAYED_SILVER_SCHEMA), "transaction_id"
    )
    assert ids == [("next day",), ("repaired",), ("t-1",)]
    assert quarantine.read(spark, silver.REPLAYED_QUARANTINE_SCHEMA).isEmpty()


def test_upsert_messages_is_idempotent(spark, tmp_path):
    existing_df = frame(
        spark,
        SILVER,
        [make_transaction("a", 0, transaction_id="t-1"), make_transaction("b", 0)],
    )
    values = ["cut off on purpose", payload(), payload(transaction_id="new")]
    messages_df = frame(
        spark, MESSAGES, (make_message(*entry) for entry in enumerate(values))
    )
    quarantine = ParquetFolder(f"{tmp_path}/quarantine")
    actions = []
    for _ in range(2):
        table = silver.get_or_create_keyed_silver(existing_df, f"{tmp_path}/silver")
        changes_df = silver.upsert_messages(messages_df, table, quarantine)
        actions.append(collect_tuples(changes_df, "transaction_id", "action"))
    assert actions == [[("new", "inserted"), ("t-1", "updated")], []]
    amounts = dict(collect_tuples(table.read(spark), "transaction_id", "amount"))
    assert amounts == {"b-0": 100, "new": 1500, "t-1": 1500}
    assert quarantine.read(spark, QUARANTINED_MESSAGES).count() == 1


def test_merge_alerts_is_idempotent(spark, tmp_path):
    timestamps = dict.fromkeys(
        ("window_start", "window_end", "detected_at"), START.isoformat()
    )
    alert = {
        "user_id": "a",
        "alert_type": "x",
        "txn_count": 6,
        "total_amount": 1,
    } | timestamps
    messages_df = frame(
        spark, MESSAGES, [make_message(0, alert), make_message(1, alert)]
    )
    table = ParquetFolder(f"{tmp_path}/gold")
    quarantine = ParquetFolder(f"{tmp_path}/quarantine")
    assert [
        gold.merge_alerts(messages_df, table, quarantine).count() for _ in range(2)
    ] == [1, 0]
    assert table.read(spark, GOLD).count() == 1


def test_split_by_quality_preserves_all_rows(spark, odd_dir, tmp_path):
    silver_df = load_silver(spark, odd_dir)
    valid_df, invalid_df = silver.split_by_quality(silver_df, str(tmp_path))
    assert collect_tuples(
        valid_df.unionByName(invalid_df.drop("reasons"))
    ) == collect_tuples(silver_df)
    assert not valid_df.isEmpty()


def test_schema_evolution_allows_new_columns_but_rejects_drops_and_type_changes(
    spark, tmp_path
):
    table = ParquetFolder(str(tmp_path))
    silver.append_with_schema_evolution(spark.range(1), table)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    evolved_df = spark.range(1).selectExpr("id", "'new' AS noise")
    silver.append_with_schema_evolution(evolved_df, table)
    for incompatible_df in (
        evolved_df.drop("noise"),
        evolved_df.selectExpr("int(id) AS id", "noise"),
    ):
        with pytest.raises(ValueError, match="drop or retype"):
            silver.append_with_schema_evolution(incompatible_df, table)
    assert collect_tuples(table.read(spark, ROWS)) == [(0, None), (0, "new")]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_iceberg_maintenance_uses_stored_procedures(spark):
    rewrite_sql, expire_sql = maintenance.build_iceberg_maintenance_sql(
        IcebergTable("main.gold.alerts"), at()
    )
    assert rewrite_sql.startswith(
        "CALL main.system.rewrite_data_files(table => 'main.gold.alerts'"
    )
    assert "'target-file-size-bytes', '536870912'" in rewrite_sql
    assert "TIMESTAMP '2026-01-08T10:00:00+00:00'" in expire_sql
    for statement in (rewrite_sql, expire_sql):
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
