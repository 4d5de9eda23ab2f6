"""Incremental updates to the monthly cashflow mart."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import TOTAL_TYPE
from tillwatch.functions.sql import alias_columns
from tillwatch.functions.time import timestamp_literal, utc_month
from tillwatch.operators.marts import CASHFLOW_GRAIN
from tillwatch.sources.versions import VersionedTable


def merge_load(mart: VersionedTable, df: DataFrame, load_date: date) -> bool:
    """Merge one load of Silver rows into the mart, unless it has already been applied.

    The list of applied loads is committed atomically with the mart's rows, so neither a crash nor
    a retry can double-count a load. Returns whether the mart changed.
    """
    spark = df.sparkSession
    applied_loads = _get_applied_loads(spark, mart)
    if load_date.isoformat() in applied_loads:
        return False
    partial_aggs_df = _aggregate_load(df, load_date)
    if applied_loads:
        partial_aggs_df = partial_aggs_df.unionByName(
            mart.read(spark).drop("avg_amount")
        )
    mart.replace(
        _merge_aggregates(partial_aggs_df),
        notes={"loads": [*applied_loads, load_date.isoformat()]},
    )
    return True


def merge_monthly_loads(
    mart: VersionedTable, silver: DataFrame, before: date | None = None
) -> DataFrame:
    """Merge each UTC month of ``ingested_at`` as one load, oldest first, and return the mart.

    Each load is merged only once, so pass an incomplete month as ``before`` to exclude it.
    """
    spark = silver.sparkSession
    if before is not None:
        silver = silver.filter(
            f"ingested_at < {timestamp_literal(before.replace(day=1))}"
        )
    for load_date in _get_applied_loads(spark, mart):
        silver = silver.filter(
            f"NOT ({_ingestion_month_filter(date.fromisoformat(load_date))})"
        )
    months_df = silver.select(*alias_columns(load=utc_month("ingested_at"))).distinct()
    for load_date in sorted(row.load for row in months_df.collect()):
        merge_load(mart, silver.filter(_ingestion_month_filter(load_date)), load_date)
    mart_df = (
        mart.read(spark)
        if mart.exists(spark)
        else _merge_aggregates(_aggregate_load(silver, date.min))
    )
    return mart_df.drop("amount_count")


def _get_applied_loads(spark: SparkSession, mart: VersionedTable) -> list[str]:
    return mart.notes(spark)["loads"] if mart.exists(spark) else []


def _ingestion_month_filter(month: date) -> str:
    next_month = (month + timedelta(days=31)).replace(day=1)
    return f"ingested_at >= {timestamp_literal(month)} AND ingested_at < {timestamp_literal(next_month)}"


def _aggregate_load(df: DataFrame, load_date: date) -> DataFrame:
    return df.groupBy(*alias_columns(**CASHFLOW_GRAIN)).agg(
        *alias_columns(
            transaction_count="count(*)",
            total_amount="sum(amount)",
            min_amount="min(amount)",
            max_amount="max(amount)",
            load_count="1L",
            last_load=f"DATE '{load_date}'",
            amount_count="count(amount)",
        )
    )


def _merge_aggregates(partial_aggs_df: DataFrame) -> DataFrame:
    return partial_aggs_df.groupBy(*CASHFLOW_GRAIN).agg(
        *alias_columns(
            transaction_count="sum(transaction_count)",
            total_amount=f"CAST(sum(total_amount) AS {TOTAL_TYPE})",
            avg_amount="try_divide(double(sum(total_amount)), sum(amount_count))",
            min_amount="min(min_amount)",
            max_amount="max(max_amount)",
            load_count="sum(load_count)",
            last_load="max(last_load)",
            amount_count="sum(amount_count)",
        )
    )
