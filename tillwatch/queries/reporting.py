"""Queries for the reporting models and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillwatch.operators import marts, reports
from tillwatch.plans import cashflow, reporting
from tillwatch.sources.datasets import load_gold, load_silver
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.versions import KeyedTable, VersionedTable
from tillwatch.streaming.replay import build_time_bucket_expr, replay
from tillwatch.streaming.runner import Schedule
from tillwatch.streaming.summaries import start_user_summary

# Silver enriched with the UTC event date, event month and source category.
DATED_SILVER_SQL = """(
SELECT *, CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS date_day,
       CAST(date_trunc('month', date_day) AS DATE) AS month,
       CASE WHEN source IN ('bca', 'mandiri') THEN 'Bank Transfer'
            WHEN source IN ('gopay', 'ovo') THEN 'E-Wallet'
            WHEN source = 'visa' THEN 'Credit Card' ELSE 'Unknown' END AS source_category
FROM silver_transactions)"""


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stage_transactions(load_silver(spark, data_dir))


def _materialize_model(model_df: DataFrame) -> DataFrame:
    return VersionedTable(
        create_scratch_folder(model_df.sparkSession, "model")
    ).replace(model_df)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging temp view over Silver and return it."""
    return reporting.create_staging_temp_view(load_silver(spark, data_dir))


STAGING_SQL = "SELECT * EXCLUDE (merchant_category) FROM silver_transactions"


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly cashflow mart and return it sorted by month, descending."""
    mart_df = _materialize_model(marts.monthly_cashflow(_staging(spark, data_dir)))
    return mart_df.orderBy(
        *reports.descending_order("month", "source", "transaction_type")
    )


MONTHLY_CASHFLOW_SQL = f"""
SELECT month, source, transaction_type, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM {DATED_SILVER_SQL} GROUP BY ALL ORDER BY month DESC, source, transaction_type
"""


def incremental_monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver into an empty cashflow mart, one ingestion month at a time."""
    mart_table = VersionedTable(create_scratch_folder(spark, "cashflow"))
    return cashflow.merge_monthly_loads(mart_table, load_silver(spark, data_dir))


LOADED_CASHFLOW_SQL = f"""
SELECT month, source, transaction_type, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT loaded) AS load_count, max(loaded) AS last_load
FROM (SELECT *, CAST(date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS DATE) AS loaded
      FROM {DATED_SILVER_SQL})
GROUP BY ALL
"""


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user summary mart."""
    return _materialize_model(marts.user_summary(_staging(spark, data_dir)))


def user_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user summary mart with streaming upserts from Silver in three micro-batches."""
    root = create_scratch_folder(spark, "summary")
    mart_table = KeyedTable(f"{root}/mart", ["user_id"])
    stream_config = Schedule(f"{root}/stream", drain=True)
    input_columns = (
        "user_id",
        "amount",
        "transaction_timestamp",
        "source",
        "location_city",
        "ingested_at",
    )
    silver_df = load_silver(spark, data_dir).selectExpr(*input_columns)
    batch_expr = build_time_bucket_expr(silver_df, "ingested_at")
    replay(
        silver_df,
        batch_expr,
        lambda stream_df: start_user_summary(stream_df, mart_table, stream_config),
    )
    return mart_table.read(spark)


USER_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS total_transactions, count(DISTINCT source) AS source_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, avg(amount) AS avg_amount,
       min(transaction_timestamp) AS first_transaction_at,
       max(transaction_timestamp) AS last_transaction_at,
       count(DISTINCT location_city) AS unique_cities, count(DISTINCT date_day) AS active_days
FROM {DATED_SILVER_SQL} GROUP BY user_id
"""


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension."""
    return _materialize_model(
        marts.user_dimension(marts.user_summary(_staging(spark, data_dir)))
    )


USER_DIMENSION_SQL = """
SELECT user_id, min(transaction_timestamp) AS first_seen_at,
       max(transaction_timestamp) AS last_seen_at,
       count(DISTINCT source) AS source_count, count(DISTINCT location_city) AS city_count
FROM silver_transactions GROUP BY user_id
"""


def source_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source dimension."""
    return _materialize_model(marts.source_dimension(_staging(spark, data_dir)))


SOURCE_DIMENSION_SQL = f"""
SELECT source AS source_id, source AS source_name, source_category,
       min(transaction_timestamp) AS first_transaction_at,
       max(transaction_timestamp) AS last_transaction_at, count(*) AS total_transactions
FROM {DATED_SILVER_SQL} GROUP BY ALL
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension and return it sorted by date."""
    dates_df = _materialize_model(marts.date_dimension(_staging(spark, data_dir)))
    return dates_df.orderBy(asc_nulls_last("date_day"))


DATE_DIMENSION_SQL = f"""
SELECT DISTINCT date_day, year(date_day) AS year, month(date_day) AS month,
       day(date_day) AS day_of_month, dayofweek(date_day) AS day_of_week,
       week(date_day) AS week_of_year, quarter(date_day) AS quarter,
       (dayofweek(date_day) IN (0, 6)) IS TRUE AS is_weekend,
       monthname(date_day) AS month_name, dayname(date_day) AS day_name
FROM {DATED_SILVER_SQL} ORDER BY date_day
"""


def alert_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert mart and return it sorted by detection time, descending."""
    mart_df = _materialize_model(marts.alert_mart(load_gold(spark, data_dir)))
    return mart_df.orderBy(*reports.descending_order("detected_at"))


ALERT_MART_SQL = """
SELECT * EXCLUDE (transaction_ids, sources, cities),
       date_diff('minute', date_trunc('minute', window_start), date_trunc('minute', window_end))
           AS window_duration_minutes
FROM gold_alerts
"""


def daily_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cashflow by source category, with month-to-date totals."""
    return marts.daily_cashflow(_staging(spark, data_dir))


DAILY_CASHFLOW_SQL = f"""
SELECT date_day, source_category, dayofweek(date_day) IN (0, 6) AS is_weekend,
       count(*) AS transaction_count, count(DISTINCT user_id) AS active_users,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount,
       CAST(sum(total_amount) OVER (PARTITION BY source_category, month ORDER BY date_day)
           AS DECIMAL(28, 2)) AS month_to_date_amount
FROM {DATED_SILVER_SQL} WHERE date_day IS NOT NULL GROUP BY date_day, month, source_category
"""


def user_monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cashflow per user across banks, wallets and cards."""
    return marts.user_monthly_cashflow(_staging(spark, data_dir))


USER_MONTHLY_CASHFLOW_SQL = f"""
WITH sums AS (
    SELECT user_id, month, count(*) AS transaction_count,
           sum(amount) FILTER (source IN ('bca', 'mandiri')) AS bank_amount,
           sum(amount) FILTER (source IN ('gopay', 'ovo')) AS wallet_amount,
           sum(amount) FILTER (source = 'visa') AS card_amount,
           sum(amount) AS total_amount, sum(cashback_amount) AS cashback_total
    FROM {DATED_SILVER_SQL} WHERE user_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
statements AS (
    SELECT user_id, month, transaction_count,
           CAST(coalesce(COLUMNS('.*_amount|cashback_total'), 0) AS DECIMAL(28, 2)) AS '\\0'
    FROM sums
)
SELECT s.*, CAST(s.total_amount - p.total_amount AS DECIMAL(28, 2)) AS change_amount
FROM statements s
LEFT JOIN statements p ON p.user_id = s.user_id AND p.month + INTERVAL 1 MONTH = s.month
"""


def cashflow_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows changed each month's totals after its month-end refresh."""
    return marts.cashflow_restatement(_staging(spark, data_dir))


CASHFLOW_RESTATEMENT_SQL = f"""
SELECT month, source, count(*) FILTER (in_time) AS closing_count,
       CAST(coalesce(sum(amount) FILTER (in_time), 0) AS DECIMAL(28, 2)) AS closing_amount,
       count(*) AS current_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS current_amount,
       CAST(current_amount - closing_amount AS DECIMAL(28, 2)) AS restated_amount,
       max(ingested_at) FILTER (NOT in_time) AS last_change_at
FROM (SELECT *, ingested_at AT TIME ZONE 'UTC' <= month + INTERVAL '1 month 2 hours' AS in_time
      FROM {DATED_SILVER_SQL} WHERE month IS NOT NULL)
GROUP BY month, source
"""


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics."""
    return reports.overview_stats(_staging(spark, data_dir))


OVERVIEW_STATS_SQL = """
SELECT count(*) AS total_transactions, count(DISTINCT user_id) AS unique_users,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_volume, count(DISTINCT source) AS active_sources
FROM silver_transactions
"""


def cashflow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 rows of monthly cashflow."""
    return reports.cashflow_trend(marts.monthly_cashflow(_staging(spark, data_dir)))


CASHFLOW_TREND_SQL = f"""
SELECT month, source, transaction_count, total_amount, avg_amount FROM ({MONTHLY_CASHFLOW_SQL})
ORDER BY month DESC, source, transaction_type LIMIT 60
"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by total transaction amount."""
    return reports.top_users_without_mart(_staging(spark, data_dir))


TOP_USERS_SQL = f"{USER_SUMMARY_SQL} ORDER BY total_amount DESC, user_id LIMIT 100"


def users_by_source_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts and average transaction counts by number of sources used."""
    return reports.users_by_source_count(
        marts.user_source_counts(_staging(spark, data_dir))
    )


USERS_BY_SOURCE_COUNT_SQL = f"""
SELECT source_count AS sources_used, count(*) AS user_count,
       avg(total_transactions) AS avg_transactions
FROM ({USER_SUMMARY_SQL}) GROUP BY ALL ORDER BY sources_used
"""


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alert counts and averages for the latest 30 days with alerts."""
    return reports.daily_alert_summary(marts.alert_mart(load_gold(spark, data_dir)))


DAILY_ALERTS_SQL = """
SELECT CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS alert_date, count(*) AS alert_count,
       avg(txn_count) AS avg_txn_per_alert, avg(total_amount) AS avg_amount_per_alert
FROM gold_alerts GROUP BY ALL ORDER BY alert_date DESC LIMIT 30
"""


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently detected alerts."""
    return reports.recent_alerts(marts.alert_mart(load_gold(spark, data_dir)))


RECENT_ALERTS_SQL = f"""
SELECT user_id, alert_type, txn_count, total_amount, window_duration_minutes, detected_at
FROM ({ALERT_MART_SQL})
ORDER BY detected_at DESC, user_id, window_start, alert_type, txn_count, total_amount, window_end
LIMIT 50
"""


def publish_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and the six reports; return each report's row count and control total."""
    silver_df = load_silver(spark, data_dir)
    gold_df = load_gold(spark, data_dir)
    return reporting.publish_dashboard(
        silver_df, gold_df, create_scratch_folder(spark, "dashboard")
    )


CONTROL_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, count(*) AS row_count,
        CAST(coalesce(sum({column}), 0) AS BIGINT) AS control_total FROM ({sql})"""
    for report, column, sql in (
        ("overview_stats", "total_transactions", OVERVIEW_STATS_SQL),
        ("cashflow_trend", "transaction_count", CASHFLOW_TREND_SQL),
        ("top_users", "total_transactions", TOP_USERS_SQL),
        ("user_activity", "user_count", USERS_BY_SOURCE_COUNT_SQL),
        ("fraud_summary", "alert_count", DAILY_ALERTS_SQL),
        ("recent_alerts", "txn_count", RECENT_ALERTS_SQL),
    )
)
