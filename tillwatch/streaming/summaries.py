"""Incremental updates to the user mart from rows appended to Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.money import TOTAL_TYPE, mean
from tillwatch.functions.sql import alias_columns
from tillwatch.operators.marts import EVENT_DAY
from tillwatch.sources.versions import KeyedTable
from tillwatch.streaming.runner import Schedule, start


def start_user_summary(
    silver_df: DataFrame, mart: KeyedTable, config: Schedule
) -> StreamingQuery:
    """Upsert ``marts.user_summary`` rows for the users in each micro-batch.

    Aggregates are kept in Spark's state store, and partial aggregation combines a high-volume
    user's rows before the shuffle. Structured Streaming does not support ``count(DISTINCT)``,
    so sources, cities and days are collected as sets.
    """
    summary_df = silver_df.groupBy("user_id").agg(
        *alias_columns(
            total_transactions="count(*)",
            source_count="bigint(size(collect_set(source)))",
            total_amount=f"CAST(sum(amount) AS {TOTAL_TYPE})",
            avg_amount=mean("amount"),
            first_transaction_at="min(transaction_timestamp)",
            last_transaction_at="max(transaction_timestamp)",
            unique_cities="bigint(size(collect_set(location_city)))",
            active_days=f"bigint(size(collect_set({EVENT_DAY})))",
        )
    )
    # Rows hold totals rather than increments, so the upsert is idempotent without a batch key.
    return start(summary_df, lambda batch: mart.upsert(batch.rows), config, "update")
