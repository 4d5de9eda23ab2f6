"""Test that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, sample_dir, write_tables
from tillwatch.queries import (
    casework,
    catalog,
    features,
    fraud,
    health,
    ingestion,
    maintenance,
    quality,
    reporting,
    topics,
    traffic,
)

SQL_BY_QUERY = {
    ingestion.validate_payloads: ingestion.VALIDATE_PAYLOADS_SQL,
    ingestion.rejection_summary: ingestion.REJECTION_SUMMARY_SQL,
    ingestion.schema_drift_report: ingestion.SCHEMA_DRIFT_REPORT_SQL,
    topics.land_bronze_stream: topics.BRONZE_FINGERPRINTS_SQL,
    topics.silver_writer_stream: topics.VALID_TRANSACTIONS_SQL,
    topics.alerts_sink_stream: topics.VALID_ALERTS_SQL,
    topics.deduped_velocity_stream: topics.DEDUPED_VELOCITY_SQL,
    topics.replay_bronze: topics.REPLAY_SUMMARY_SQL,
    topics.merge_messages_into_silver: topics.MERGED_SILVER_SQL,
    topics.merge_alerts_into_gold: topics.MERGED_GOLD_SQL,
    topics.offset_gap_audit: topics.OFFSET_GAPS_SQL,
    reporting.stage_transactions: reporting.STAGING_SQL,
    reporting.monthly_cashflow: reporting.MONTHLY_CASHFLOW_SQL,
    reporting.incremental_monthly_cashflow: reporting.LOADED_CASHFLOW_SQL,
    reporting.user_summary: reporting.USER_SUMMARY_SQL,
    reporting.user_summary_stream: reporting.USER_SUMMARY_SQL,
    reporting.user_dimension: reporting.USER_DIMENSION_SQL,
    reporting.source_dimension: reporting.SOURCE_DIMENSION_SQL,
    reporting.date_dimension: reporting.DATE_DIMENSION_SQL,
    reporting.alert_mart: reporting.ALERT_MART_SQL,
    reporting.daily_cashflow: reporting.DAILY_CASHFLOW_SQL,
    reporting.user_monthly_cashflow: reporting.USER_MONTHLY_CASHFLOW_SQL,
    reporting.cashflow_restatement: reporting.CASHFLOW_RESTATEMENT_SQL,
    reporting.overview_stats: reporting.OVERVIEW_STATS_SQL,
    reporting.cashflow_trend: reporting.CASHFLOW_TREND_SQL,
    reporting.top_users: reporting.TOP_USERS_SQL,
    reporting.users_by_source_count: reporting.USERS_BY_SOURCE_COUNT_SQL,
    reporting.daily_alerts: reporting.DAILY_ALERTS_SQL,
    reporting.recent_alerts: reporting.RECENT_ALERTS_SQL,
    reporting.publish_dashboard_reports: reporting.CONTROL_TOTALS_SQL,
    catalog.topics_to_named_tables: catalog.TABLE_TOTALS_SQL,
    quality.quality_gate: quality.CHECK_FAILURES_SQL,
    quality.refresh_reporting: quality.REFRESH_OUTCOME_SQL,
    quality.validate_alert_mart: quality.ALERT_SUITE_SQL,
    quality.quarantine_silver_rows: quality.FAILING_ROWS_SQL,
    quality.duplicate_transaction_ids: quality.DUPLICATE_IDS_SQL,
    quality.dedupe_transactions: quality.FIRST_ARRIVALS_SQL,
    quality.late_arrival_audit: quality.LATE_ARRIVALS_SQL,
    quality.detection_delay_audit: quality.DETECTION_DELAYS_SQL,
    fraud.window_activity: fraud.WINDOW_ACTIVITY_SQL,
    fraud.velocity_alerts: fraud.VELOCITY_ALERTS_SQL,
    fraud.fraud_detection_stream: fraud.CLOSED_VELOCITY_ALERTS_SQL,
    fraud.velocity_late_data_stream: fraud.MONTHLY_BATCH_ALERTS_SQL,
    fraud.velocity_threshold_backtest: fraud.THRESHOLD_BACKTEST_SQL,
    fraud.high_amount_alerts: fraud.HIGH_AMOUNT_ALERTS_SQL,
    fraud.high_amount_alerts_stream: fraud.HIGH_AMOUNT_ALERTS_SQL,
    fraud.geo_alerts: fraud.GEO_ALERTS_SQL,
    fraud.geo_alerts_stream: fraud.TRAVEL_ALERTS_SQL,
    fraud.all_alerts_to_gold_stream: fraud.STREAMED_GOLD_SQL,
    fraud.backfill_gold_alerts: fraud.ALL_ALERTS_SQL,
    features.rolling_velocity: features.ROLLING_VELOCITY_SQL,
    features.amount_zscore: features.AMOUNT_ZSCORE_SQL,
    features.amount_zscore_stream: features.ARRIVAL_ZSCORE_SQL,
    features.geo_displacement: features.GEO_DISPLACEMENT_SQL,
    features.hour_rarity: features.HOUR_RARITY_SQL,
    features.cross_source_activity: features.CROSS_SOURCE_ACTIVITY_SQL,
    features.fraud_feature_table: features.FRAUD_FEATURES_SQL,
    casework.alert_episodes: casework.ALERT_EPISODES_SQL,
    casework.alert_evidence: casework.ALERT_EVIDENCE_SQL,
    casework.alerted_user_profiles: casework.ALERTED_USER_PROFILES_SQL,
    casework.post_alert_activity: casework.POST_ALERT_ACTIVITY_SQL,
    casework.linked_user_groups: casework.LINKED_USER_GROUPS_SQL,
    casework.fraud_proximity: casework.FRAUD_PROXIMITY_SQL,
    health.counter_rate: health.COUNTER_RATE_SQL,
    health.latency_p95: health.LATENCY_P95_SQL,
    health.error_rate_alerts: health.ERROR_RATE_ALERTS_SQL,
    health.latency_alerts: health.LATENCY_ALERTS_SQL,
    health.writer_lag_alerts: health.WRITER_LAG_ALERTS_SQL,
    health.job_down_alerts: health.JOB_DOWN_ALERTS_SQL,
    health.disk_usage_alerts: health.DISK_USAGE_ALERTS_SQL,
    health.stale_maintenance_alerts: health.STALE_MAINTENANCE_ALERTS_SQL,
    health.evaluate_health_rules: health.FIRING_PERIODS_SQL,
    health.health_notifications_stream: health.NOTIFICATIONS_SQL,
    maintenance.plan_compaction: maintenance.COMPACTION_PLAN_SQL,
    maintenance.expire_snapshots: maintenance.SNAPSHOT_EXPIRY_SQL,
    maintenance.reclaimable_files: maintenance.RECLAIMABLE_FILES_SQL,
    traffic.heavy_hitter_users: traffic.HEAVY_HITTERS_SQL,
}
SIZE_DEPENDENT_QUERIES = (
    features.rolling_velocity,
    features.amount_zscore_stream,
    features.fraud_feature_table,
    fraud.geo_alerts,
    fraud.geo_alerts_stream,
    casework.alert_episodes,
    casework.post_alert_activity,
    casework.linked_user_groups,
    quality.duplicate_transaction_ids,
    quality.dedupe_transactions,
    quality.late_arrival_audit,
    health.evaluate_health_rules,
    health.health_notifications_stream,
    maintenance.reclaimable_files,
)
MULTI_STEP_QUERIES = (
    topics.replay_bronze,
    topics.merge_messages_into_silver,
    reporting.incremental_monthly_cashflow,
    reporting.publish_dashboard_reports,
    reporting.user_summary_stream,
    quality.refresh_reporting,
    quality.validate_alert_mart,
    quality.quarantine_silver_rows,
    fraud.fraud_detection_stream,
    fraud.velocity_threshold_backtest,
    fraud.geo_alerts_stream,
    casework.alerted_user_profiles,
    casework.linked_user_groups,
    casework.fraud_proximity,
)
CORE_QUERIES = (
    ingestion.validate_payloads,
    topics.silver_writer_stream,
    topics.alerts_sink_stream,
    reporting.monthly_cashflow,
    reporting.user_summary,
    reporting.publish_dashboard_reports,
    quality.quality_gate,
    fraud.fraud_detection_stream,
    fraud.backfill_gold_alerts,
    features.fraud_feature_table,
    health.evaluate_health_rules,
    maintenance.reclaimable_files,
)
QUERIES_BY_DATASET = {
    "odd": SQL_BY_QUERY,
    "busy": SIZE_DEPENDENT_QUERIES,
    "empty": MULTI_STEP_QUERIES,
    "sample": CORE_QUERIES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, slicing_spark, odd_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    inputs = {
        "odd": (spark, odd_dir),
        "busy": (slicing_spark, odd_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
        "sample": (spark, sample_dir("sf0.001")),
    }

    def compare(dataset, query):
        session, data_dir = inputs[dataset]
        return assert_matches_sql(
            query(session, data_dir), SQL_BY_QUERY[query], data_dir
        )

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["tables"], item.callspec.params["query"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "query"),
    [
        (dataset, query)
        for dataset, queries in QUERIES_BY_DATASET.items()
        for query in queries
    ],
)
def test_query_matches_reference_sql(comparisons, tables, query):
    row_count = comparisons[tables, query].result()
    assert row_count > 0 or tables == "empty"
