from __future__ import annotations

from decimal import Decimal

import pytest

from tests.odd_tables import CITIES, payload, make_request, make_transaction
from tests.support import at, frame, collect_tuples, write_tables
from tillwatch.cli import main
from tillwatch.plans.compaction import count_data_files
from tillwatch.plans.silver import REPLAYED_SILVER_SCHEMA
from tillwatch.queries.ingestion import SAMPLE_KEY
from tillwatch.schemas import GOLD, SILVER
from tillwatch.sources.lake import Lake
from tillwatch.sources.versions import PartitionedTable, VersionedTable


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI job against a temporary lake; ``{}`` expands to a small, valid dataset's path."""
    data_dir = write_tables(
        tmp_path,
        gateway_requests=[make_request(0, payload())],
        silver_transactions=[
            make_transaction("a", 0, amount=Decimal(20_000_000)),
            make_transaction("a", 1, location_city="Eastedge"),
        ],
        gold_alerts=[{"user_id": "a", "alert_type": "velocity", "detected_at": at()}],
        city_locations=CITIES,
    )

    def run(command: str) -> int:
        return main(
            [*command.replace("{}", data_dir).split(), "--lake", f"{tmp_path}/lake"],
            spark,
        )

    return run


def sum_report_column(spark, tmp_path, report_name, column):
    table = VersionedTable(f"{tmp_path}/lake/dashboard/reports/{report_name}")
    return table.read(spark).selectExpr(f"sum({column})").first()[0]


def test_quality_checks_print_report_and_set_exit_code(run, odd_dir, capsys):
    table_args = "--silver {}/silver_transactions.parquet --gold {}/gold_alerts.parquet"
    assert run(f"quality-gate {table_args}") == 0
    assert run(f"check-alerts --gold {odd_dir}/gold_alerts.parquet") == 1
    assert "false" in capsys.readouterr().out
    assert run(f"refresh {table_args.replace('{}', odd_dir)}") == 1
    assert "skipped" in capsys.readouterr().out


def test_quality_gate_fails_on_missing_table(run):
    with pytest.raises(SystemExit, match="no table"):
        run("quality-gate --silver {}/sliver_transactions.parquet")


def test_backfill_extra_rules_are_opt_in(run, spark, tmp_path):
    table = VersionedTable(f"{tmp_path}/lake/gold/backfill")
    backfill_command = "backfill --silver {}/silver_transactions.parquet"
    run(
        f"{backfill_command} --with-high-amount --with-travel {{}}/city_locations.parquet"
    )
    assert collect_tuples(table.read(spark), "alert_type") == [
        ("geo_anomaly",),
        ("high_amount",),
    ]
    run(f"{backfill_command} --max-transactions 1 --window 2")
    assert collect_tuples(table.read(spark), "alert_type") == [("velocity",)]

    run(
        "dashboard --silver {}/silver_transactions.parquet --gold {}/lake/gold/backfill"
    )
    assert sum_report_column(spark, tmp_path, "fraud_summary", "alert_count") == 1


def test_adopt_replaces_lake_table_with_rebuilt_table(run, spark, tmp_path, capsys):
    lake = Lake(f"{tmp_path}/lake")
    lake.gold.append(frame(spark, GOLD, [{"alert_type": "stale"}]), "old")
    for _ in range(2):
        run("backfill --silver {}/silver_transactions.parquet --with-high-amount")
    run("adopt --table gold --rebuilt {}/lake/gold/backfill")
    lake.gold.append(frame(spark, GOLD, [{"alert_type": "later"}]))
    assert collect_tuples(lake.gold.read(spark, GOLD), "alert_type") == [
        ("high_amount",),
        ("later",),
    ]

    for now_arg, expected in (
        ("", []),
        ("--now 2999-01-01", ["batch=old", "version=000000000"]),
    ):
        run(f"reclaimable {now_arg}")
        assert [
            line.rpartition("/")[2] for line in capsys.readouterr().out.split()
        ] == expected


def test_ingest_uses_token_key_from_environment(run, spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TILLWATCH_TOKEN_KEY", raising=False)
    with pytest.raises(SystemExit, match="TILLWATCH_TOKEN_KEY"):
        run("ingest --requests {}/gateway_requests.parquet")
    # The sample key is a public dummy value, not a secret.
    monkeypatch.setenv("TILLWATCH_TOKEN_KEY", SAMPLE_KEY.key)
    monkeypatch.setenv("TILLWATCH_TOKEN_TWEAK", SAMPLE_KEY.tweak)
    run("ingest --requests {}/gateway_requests.parquet")
    run("bronze-writer --drain")
    (day,) = (
        path.name[-10:]
        for path in (tmp_path / "lake" / "bronze").glob("arrival_date=*")
    )
    for _ in range(2):
        run(f"replay --first {day} --last {day}")
    run("dashboard --silver {}/lake/silver/replayed")
    assert (
        sum_report_column(spark, tmp_path, "overview_stats", "total_transactions") == 1
    )
    replayed = PartitionedTable(f"{tmp_path}/lake/silver/replayed", "arrival_date")
    assert collect_tuples(replayed.read(spark, REPLAYED_SILVER_SCHEMA), "user_id") == [
        ("t4oyjnhuin",)
    ]


def test_streaming_and_maintenance_jobs_run_on_same_lake(run, spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake")
    for minute in range(2):
        lake.silver.append(frame(spark, SILVER, [make_transaction("a", minute)]))
    for command in ("high-amount-detector --drain --amount-limit 99", "maintain") * 2:
        assert run(command) == 0
    run("gold-writer --drain")
    run("features --cities {}/city_locations.parquet --velocity-span 0.5")
    assert count_data_files(spark, lake.silver) == 1
    assert collect_tuples(lake.gold.read(spark, GOLD), "transaction_ids") == [
        (["a-0"],),
        (["a-1"],),
    ]
    assert collect_tuples(
        VersionedTable(lake.path("features")).read(spark), "count_10m"
    ) == [(1,), (1,)]


def test_all_detector_alerts_propagate_to_catalog_models(run, spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake", catalog="spark_catalog", table_format="parquet")
    catalog_args = "--catalog spark_catalog --format parquet"
    try:
        lake.silver.append(
            spark.read.parquet(f"{tmp_path}/silver_transactions.parquet")
        )
        run(
            f"all-detectors --drain --cities {{}}/city_locations.parquet {catalog_args}"
        )
        assert run(f"refresh {catalog_args}") == 0
        assert spark.table("models.staging").count() == 2
        alerts = collect_tuples(
            spark.table("models.alert_mart"), "alert_type", "total_amount"
        )
        assert alerts == [("geo_anomaly", 20_000_100), ("high_amount", 20_000_000)]
    finally:
        for namespace in ("models", "silver", "gold"):
            spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--help"])
    assert exc_info.value.code == 0
    assert "silver-writer" in capsys.readouterr().out


def test_query_runs_by_name(spark, odd_dir, capsys):
    assert main(["query", "reporting.overview_stats", "--data", odd_dir], spark) == 0
    assert "unique_users" in capsys.readouterr().out


def test_query_does_not_fall_back_to_sample_key(spark, odd_dir, monkeypatch):
    monkeypatch.delenv("TILLWATCH_TOKEN_KEY", raising=False)
    with pytest.raises(SystemExit, match="TILLWATCH_TOKEN_KEY"):
        main(["query", "ingestion.tokenize_identifiers", "--data", odd_dir], spark)
