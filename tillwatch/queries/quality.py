"""Data quality checks and audit queries for Silver, Gold and the reporting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import with_columns
from tillwatch.operators import audits, duplicates, marts
from tillwatch.operators.quality import ALERT_CHECKS, run_checks
from tillwatch.plans import reporting
from tillwatch.plans.silver import split_by_quality
from tillwatch.queries.reporting import (
    DATE_DIMENSION_SQL,
    MONTHLY_CASHFLOW_SQL,
    USER_SUMMARY_SQL,
)
from tillwatch.sources.datasets import load_gold, load_silver
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.versions import VersionedTable


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 22 data quality checks and return their failure counts."""
    results_df = reporting.run_all_checks(
        load_silver(spark, data_dir), load_gold(spark, data_dir)
    )
    return results_df.drop("row_count", "null_count")


_FAILURES_SQL = {
    "not_null": "SELECT count(*) FROM {0} WHERE {1} IS NULL",
    "unique": "SELECT count({1}) FROM (SELECT {1} FROM {0} GROUP BY ALL HAVING count(*) > 1)",
    "in_set": "SELECT count(*) FROM {0} WHERE {1} NOT IN (SELECT unnest({1}) FROM allowed)",
    "between": "SELECT count(*) FROM {0} WHERE {1} < 1",
}
_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{suite}' AS suite, '{table}' AS table_name, '{column}' AS column_name,
        '{check}' AS check_name, ({_FAILURES_SQL[check].format(table, column)}) AS failures"""
    for suite, table, check, columns in (
        ("tables", "silver", "not_null", "transaction_id user_id amount source"),
        ("tables", "silver", "unique", "transaction_id"),
        ("tables", "silver", "in_set", "source"),
        ("tables", "gold", "not_null", "user_id alert_type"),
        ("tables", "staging", "not_null", "transaction_id"),
        ("tables", "staging", "unique", "transaction_id"),
        ("tables", "monthly_cashflow", "not_null", "month transaction_count"),
        ("tables", "user_summary", "not_null", "user_id total_transactions"),
        ("tables", "user_summary", "unique", "user_id"),
        ("tables", "alert_mart", "not_null", "user_id alert_type detected_at"),
        ("alerts", "alert_mart", "not_null", "user_id detected_at"),
        ("alerts", "alert_mart", "in_set", "alert_type"),
        ("alerts", "alert_mart", "between", "txn_count"),
    )
    for column in columns.split()
)
CHECK_FAILURES_SQL = f"""
WITH silver AS (FROM silver_transactions), staging AS (FROM silver_transactions),
gold AS (FROM gold_alerts), alert_mart AS (FROM gold_alerts),
monthly_cashflow AS ({MONTHLY_CASHFLOW_SQL}), user_summary AS ({USER_SUMMARY_SQL}),
allowed AS (SELECT ['bca', 'mandiri', 'gopay', 'ovo', 'visa'] AS source,
                   ['velocity', 'high_amount', 'geo_anomaly'] AS alert_type)
SELECT *, failures = 0 AS passed FROM ({_CHECKS_SQL})
"""


def refresh_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return the outcome of each model and step."""
    silver_df = load_silver(spark, data_dir)
    gold_df = load_gold(spark, data_dir)
    return reporting.refresh_reporting(
        silver_df, gold_df, create_scratch_folder(spark, "models")
    )


REFRESH_OUTCOME_SQL = f"""
WITH failed AS (
    SELECT count(*) FILTER (suite = 'tables') AS t, count(*) FILTER (suite = 'alerts') AS a
    FROM ({CHECK_FAILURES_SQL}) WHERE NOT passed
)
SELECT 1 AS step, 'staging' AS name, 'built' AS status, count(*) AS n FROM silver_transactions
UNION ALL SELECT 1, 'dim_user', 'built', count(DISTINCT [user_id]) FROM silver_transactions
UNION ALL SELECT 1, 'user_summary', 'built', count(DISTINCT [user_id]) FROM silver_transactions
UNION ALL SELECT 1, 'dim_source', 'built', count(DISTINCT [source]) FROM silver_transactions
UNION ALL SELECT 1, 'dim_time', 'built', count(*) FROM ({DATE_DIMENSION_SQL})
UNION ALL SELECT 1, 'monthly_cashflow', 'built', count(*) FROM ({MONTHLY_CASHFLOW_SQL})
UNION ALL SELECT 1, 'alert_mart', 'built', count(*) FROM gold_alerts
UNION ALL SELECT 2, 'table_checks', if(t > 0, 'failed', 'passed'), t FROM failed
UNION ALL SELECT 3, 'alert_checks', if(t > 0, 'skipped', if(a > 0, 'failed', 'passed')),
                 if(t > 0, NULL, a) FROM failed
"""


def validate_alert_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four checks that gate the fraud reports and flag whether the suite passed."""
    mart_df = marts.alert_mart(load_gold(spark, data_dir))
    results_df = run_checks({"alert_mart": mart_df}, {"alerts": ALERT_CHECKS})
    suite_passed_expr = "bool_and(passed) OVER (PARTITION BY suite)"
    return with_columns(results_df, suite_passed=suite_passed_expr).drop(
        "suite", "table_name"
    )


ALERT_SUITE_SQL = """
WITH checks AS (
    SELECT 'user_id' AS column_name, 'not_null' AS check_name, count(*) AS row_count,
           count(*) - count(user_id) AS null_count, count(*) - count(user_id) AS failures
    FROM gold_alerts
    UNION ALL
    SELECT 'detected_at', 'not_null', count(*), count(*) - count(detected_at),
           count(*) - count(detected_at)
    FROM gold_alerts
    UNION ALL
    SELECT 'alert_type', 'in_set', count(*), count(*) - count(alert_type),
           count(*) FILTER (alert_type NOT IN ('velocity', 'high_amount', 'geo_anomaly'))
    FROM gold_alerts
    UNION ALL
    SELECT 'txn_count', 'between', count(*), count(*) - count(txn_count),
           count(*) FILTER (txn_count < 1)
    FROM gold_alerts
)
SELECT *, failures = 0 AS passed, sum(failures) OVER () = 0 AS suite_passed FROM checks
"""


def quarantine_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Silver into valid and invalid rows; return the invalid rows with failure reasons."""
    _, invalid_df = split_by_quality(
        load_silver(spark, data_dir), create_scratch_folder(spark, "checked")
    )
    return invalid_df.select(
        "transaction_id", "user_id", "amount", "source", "ingested_at", "reasons"
    )


FAILING_ROWS_SQL = """
SELECT transaction_id, user_id, amount, source, ingested_at, list_filter([
    if(transaction_id IS NULL, 'null_transaction_id', NULL),
    if(user_id IS NULL, 'null_user_id', NULL),
    if(amount IS NULL, 'null_amount', NULL),
    if(source IS NULL, 'null_source', NULL),
    if(source NOT IN ('bca', 'mandiri', 'gopay', 'ovo', 'visa'), 'unknown_source', NULL),
    if(count(transaction_id) OVER (PARTITION BY transaction_id) > 1, 'duplicate_id', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM silver_transactions QUALIFY len(reasons) > 0
"""


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate transaction IDs, distinguishing exact duplicates from conflicts."""
    return duplicates.summarize_duplicate_ids(load_silver(spark, data_dir))


DUPLICATE_IDS_SQL = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (ingested_at)))) AS variant_count,
       min(amount) AS min_amount, max(amount) AS max_amount,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM silver_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest ingested row per transaction ID in full and return its main columns."""
    deduped_df = duplicates.dedupe_transactions(load_silver(spark, data_dir))
    stored_df = VersionedTable(create_scratch_folder(spark, "deduped")).replace(
        deduped_df
    )
    output_columns = (
        "transaction_id",
        "user_id",
        "amount",
        "transaction_timestamp",
        "source",
    )
    return stored_df.selectExpr(*output_columns, "ingested_at", "copies")


FIRST_ARRIVALS_SQL = """
SELECT transaction_id, user_id, amount, transaction_timestamp, source, ingested_at,
       count(*) OVER (PARTITION BY transaction_id) AS copies
FROM silver_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY ingested_at, amount, transaction_timestamp, user_id, source) = 1
"""


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that are behind the detector's watermark or future-dated, by day and source."""
    return audits.count_late_arrivals(load_silver(spark, data_dir))


LATE_ARRIVALS_SQL = """
WITH timed AS (
    SELECT source, ingested_at, transaction_timestamp AS ts,
           ts > ingested_at + INTERVAL 5 MINUTE AS ahead
    FROM silver_transactions WHERE transaction_timestamp IS NOT NULL
),
marked AS (
    SELECT *, max(if(ahead, NULL, ts)) OVER (ORDER BY epoch_us(ingested_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS mark
    FROM timed
)
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingested_date, source,
       count(*) AS row_count, count(*) FILTER (ts < mark) AS late_rows,
       count(*) FILTER (ahead) AS ahead_rows,
       max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM marked GROUP BY ALL
"""


def detection_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize detection latency and alerts over the latency budget, by day and alert type."""
    return audits.summarize_detection_delays(load_gold(spark, data_dir))


DETECTION_DELAYS_SQL = """
SELECT CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS alert_date, alert_type,
       count(*) AS alert_count, count(*) FILTER (delay > 20 * 60) AS over_budget,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(detected_at) - epoch_us(window_end)) / 1e6 AS delay FROM gold_alerts)
WHERE delay IS NOT NULL GROUP BY ALL
"""
