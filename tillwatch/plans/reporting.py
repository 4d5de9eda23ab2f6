"""Daily refresh of the reporting tables and dashboard result sets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import TOTAL_TYPE
from tillwatch.functions.sql import literal
from tillwatch.operators import marts, reports
from tillwatch.operators.quality import ALERT_CHECKS, SUITES, TABLE_CHECKS, run_checks
from tillwatch.schemas import STAGING, create_literal_df
from tillwatch.session import run_concurrently
from tillwatch.sources.catalog import CatalogTable, Namespace
from tillwatch.sources.versions import VersionedTable

# Output location for models: a base path for folders, or a catalog namespace for named tables.
TableRoot = str | Namespace

STAGING_VIEW = "stg_transactions"
REFRESH_REPORT_SCHEMA = {
    "step": "int",
    "name": "string",
    "status": "string",
    "n": "bigint",
}

# The column of each dashboard report whose sum can be reconciled with Silver or Gold.
CONTROL_COLUMNS = {
    "overview_stats": "total_transactions",
    "cashflow_trend": "transaction_count",
    "top_users": "total_transactions",
    "user_activity": "user_count",
    "fraud_summary": "alert_count",
    "recent_alerts": "txn_count",
}


def create_staging_temp_view(
    silver: DataFrame, view_name: str = STAGING_VIEW
) -> DataFrame:
    """Register the staging model as a temporary view without materializing it."""
    staging = marts.stage_transactions(silver)
    staging.createOrReplaceTempView(view_name)
    return staging


def create_staging_catalog_view(
    spark: SparkSession, silver: CatalogTable, root: Namespace
) -> DataFrame:
    """Register the staging model as a catalog view that models can read instead of Silver."""
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in STAGING.items()
    )
    spark.catalog.refreshTable(silver.name)
    return root.publish_view(spark, "staging", f"SELECT {columns} FROM {silver.name}")


def define_marts(staging: DataFrame, gold: DataFrame) -> dict[str, DataFrame]:
    """Return the three marts as lazy DataFrames, keyed by name."""
    return {
        "monthly_cashflow": marts.monthly_cashflow(staging),
        "user_summary": marts.user_summary(staging),
        "alert_mart": marts.alert_mart(gold),
    }


def replace_tables(
    root: TableRoot, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the given tables in ``root`` concurrently and return the written data by name."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        table = (
            VersionedTable(f"{root}/{name}")
            if isinstance(root, str)
            else root.table(name)
        )
        return table.replace(tables[name])

    return dict(
        zip(
            tables,
            run_concurrently(spark, [partial(write_table, name) for name in tables]),
        )
    )


def build_models(
    silver: DataFrame, gold: DataFrame, root: TableRoot
) -> dict[str, DataFrame]:
    """Publish the staging view and overwrite the three marts and three dimensions."""
    staging = create_staging_temp_view(silver)
    dimensions = {
        "dim_source": marts.source_dimension(staging),
        "dim_time": marts.date_dimension(staging),
    }
    models = replace_tables(root, {**define_marts(staging, gold), **dimensions})
    user_dimension = replace_tables(
        root, {"dim_user": marts.user_dimension(models["user_summary"])}
    )
    return {"staging": staging, **models, **user_dimension}


def refresh_reporting(silver: DataFrame, gold: DataFrame, root: TableRoot) -> DataFrame:
    """Rebuild the models, then run the table and alert checks, stopping at the first failed step.

    Returns each model's row count and each suite's number of failed checks. Checks run on the
    written models, and a failure does not roll them back.
    """
    spark = silver.sparkSession
    models = build_models(silver, gold, root)
    row_counts = run_concurrently(spark, [model.count for model in models.values()])
    report_rows = [(1, name, "built", count) for name, count in zip(models, row_counts)]

    tables = {"silver": silver, "gold": gold, **models}
    skip_remaining = False
    suites = {"table_checks": TABLE_CHECKS, "alert_checks": ALERT_CHECKS}
    for step, (name, checks) in enumerate(suites.items(), start=2):
        if skip_remaining:
            report_rows.append((step, name, "skipped", None))
            continue
        failed_count = sum(
            not check.passed for check in run_checks(tables, {name: checks}).collect()
        )
        report_rows.append(
            (step, name, "failed" if failed_count else "passed", failed_count)
        )
        skip_remaining = failed_count > 0
    return create_literal_df(spark, REFRESH_REPORT_SCHEMA, report_rows)


def run_all_checks(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Run both check suites on Silver, Gold and their derived models without writing anything."""
    models = define_marts(marts.stage_transactions(silver), gold)
    # Staging has the same rows and IDs as Silver, so their checks can share a scan.
    tables = {"silver": silver, "gold": gold, "staging": silver, **models}
    return run_checks(tables, SUITES)


def publish_dashboard(silver: DataFrame, gold: DataFrame, root: TableRoot) -> DataFrame:
    """Overwrite the marts and the six reports; return each report's row count and control total."""
    staging = create_staging_temp_view(silver)
    models = {"staging": staging, **replace_tables(root, define_marts(staging, gold))}
    return publish_reports(models, f"{root}/reports" if isinstance(root, str) else root)


def publish_reports(models: Mapping[str, DataFrame], root: TableRoot) -> DataFrame:
    """Rebuild the six reports from stored models; return their row counts and control totals."""
    report_dfs = {
        "overview_stats": reports.overview_stats(models["staging"]),
        "cashflow_trend": reports.cashflow_trend(models["monthly_cashflow"]),
        "top_users": reports.top_users(models["user_summary"]),
        "user_activity": reports.users_by_source_count(models["user_summary"]),
        "fraud_summary": reports.daily_alert_summary(models["alert_mart"]),
        "recent_alerts": reports.recent_alerts(models["alert_mart"]),
    }
    control_totals = (
        df.selectExpr(
            f"{literal(name)} AS report",
            "count(*) AS row_count",
            f"coalesce(sum({CONTROL_COLUMNS[name]}), 0) AS control_total",
        )
        for name, df in replace_tables(root, report_dfs).items()
    )
    return reduce(DataFrame.union, control_totals)


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and total amount for reconciliation with Silver and Gold."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        amount_expr = next(
            (column for column in ("amount", "total_amount") if column in df.columns),
            "NULL",
        )
        total_expr = f"CAST(sum({amount_expr}) AS {TOTAL_TYPE}) AS total_amount"
        return df.selectExpr(
            f"{literal(name)} AS table_name", "count(*) AS row_count", total_expr
        )

    return reduce(
        DataFrame.union, (compute_totals(name, df) for name, df in tables.items())
    )
