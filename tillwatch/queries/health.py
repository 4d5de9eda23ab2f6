"""Queries over the platform's monitoring metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import health, metrics
from tillwatch.sources.datasets import load
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.versions import VersionedTable
from tillwatch.streaming.health import NOTIFICATIONS_SCHEMA, start_notifier
from tillwatch.streaming.replay import build_time_bucket_expr, replay
from tillwatch.streaming.runner import Schedule


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second request and error rates over a five-minute window."""
    return metrics.compute_counter_rates(_samples(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's p95 ingestion latency over time."""
    quantiles = metrics.latency_quantiles(_samples(spark, data_dir))
    return quantiles.filter("request_count > 0").withColumnRenamed(
        "seconds", "p95_seconds"
    )


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a source's error rate exceeded 5% for five minutes."""
    return health.find_firing_periods(_samples(spark, data_dir), [health.ERROR_RATE])


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a gateway's p95 latency exceeded two seconds for ten minutes."""
    return health.find_firing_periods(_samples(spark, data_dir), [health.LATENCY])


def writer_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when Silver writer lag exceeded ten minutes for 15 minutes."""
    return health.find_firing_periods(_samples(spark, data_dir), [health.WRITER_LAG])


def job_down_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a fraud detector was down for five minutes."""
    return health.find_firing_periods(_samples(spark, data_dir), [health.DETECTOR_DOWN])


def disk_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when broker or object store disk usage exceeded 85% for 30 minutes."""
    rules = [health.BROKER_DISK, health.OBJECT_STORE_DISK]
    return health.find_firing_periods(_samples(spark, data_dir), rules)


def stale_maintenance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the last successful table maintenance was over two days old for an hour."""
    return health.find_firing_periods(
        _samples(spark, data_dir), [health.STALE_MAINTENANCE]
    )


def evaluate_health_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the firing periods of all seven rules to one table and return it."""
    table = VersionedTable(create_scratch_folder(spark, "health"))
    return table.replace(health.find_firing_periods(_samples(spark, data_dir)))


def health_notifications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the critical rules over three micro-batches; return the stored notifications."""
    root = create_scratch_folder(spark, "notifier")
    sink = ParquetFolder(f"{root}/notifications")
    config = Schedule(f"{root}/stream", drain=True)
    samples = _samples(spark, data_dir)
    replay(
        samples,
        build_time_bucket_expr(samples, "ts"),
        lambda stream: start_notifier(stream, sink, config),
    )
    return sink.read(spark, NOTIFICATIONS_SCHEMA)


SAMPLES_SQL = """(
SELECT DISTINCT metric, labels AS series, ts, sample_value AS v
FROM metric_samples WHERE isfinite(sample_value))"""

# Increase, rate and reset count over the five-minute window ending at each counter sample.
INCREASES_SQL = f"""(
WITH steps AS (
    SELECT *, lag(ts) OVER w AS old_ts, lag(v) OVER w AS old_v
    FROM {SAMPLES_SQL} WHERE metric LIKE 'ingestion%'
    WINDOW w AS (PARTITION BY metric, series ORDER BY ts)
)
SELECT p.metric, p.series, p.ts,
       coalesce(sum(if(s.v < s.old_v, s.v, s.v - s.old_v)), 0) AS increase,
       increase / ((epoch_us(p.ts) - epoch_us(min(s.old_ts))) / 1e6) AS rate_per_second,
       count(*) FILTER (s.v < s.old_v) AS resets
FROM steps p LEFT JOIN steps s ON s.metric = p.metric AND s.series = p.series
    AND s.ts <= p.ts AND epoch_us(s.old_ts) > epoch_us(p.ts) - 300000000
GROUP BY p.metric, p.series, p.ts)"""

COUNTER_RATE_SQL = f"""
SELECT * FROM {INCREASES_SQL}
WHERE metric IN ('ingestion_requests_total', 'ingestion_errors_total')
  AND rate_per_second IS NOT NULL
"""

# One row per latency histogram scrape; p95 is null when there were no requests.
LATENCY_POINTS_SQL = f"""(
WITH buckets AS (
    SELECT array_to_string(list_filter(split(series, ','), lambda p: p NOT LIKE 'le=%'), ',')
               AS series,
           try_cast(regexp_extract(series, '(^|,)le=([^,]*)', 2) AS DOUBLE) AS le, ts, increase AS n
    FROM {INCREASES_SQL} WHERE metric = 'ingestion_duration_seconds_bucket'
),
placed AS (
    SELECT *, max(if(isinf(le), n, NULL)) OVER (PARTITION BY series, ts) AS total,
           lag(le, 1, 0) OVER w AS low, lag(n, 1, 0) OVER w AS low_n
    FROM buckets WHERE le IS NOT NULL WINDOW w AS (PARTITION BY series, ts ORDER BY le)
)
SELECT series, ts, max(total) AS request_count,
       arg_min(if(isinf(le), low, low + (le - low) * (0.95 * total - low_n) / (n - low_n)), le)
           FILTER (total > 0 AND n >= 0.95 * total) AS p95_seconds
FROM placed GROUP BY series, ts)"""

LATENCY_P95_SQL = f"SELECT * FROM {LATENCY_POINTS_SQL} WHERE request_count > 0"

# Firing periods in {points}; resolved_at is the timestamp of the first point after each period.
FIRED_RUNS_SQL = """(
WITH points AS (
    SELECT *, lead(ts) OVER w AS next_ts,
           (lag(breach) OVER w AND ts <= lag(ts) OVER w + INTERVAL 5 MINUTE) IS NOT TRUE AS opens
    FROM ({points}) WINDOW w AS (PARTITION BY series ORDER BY ts)
),
runs AS (
    SELECT *, max(if(opens, ts, NULL)) OVER (PARTITION BY series ORDER BY ts) AS pending_since
    FROM points WHERE breach
)
SELECT '{alert}' AS alert, '{severity}' AS severity, series, pending_since, min(ts) AS fired_at,
       max(ts) AS last_seen_at, arg_max_null(next_ts, ts) AS resolved_at
FROM runs WHERE ts >= pending_since + INTERVAL {minutes} MINUTE GROUP BY series, pending_since)"""

_ERROR_RATE_RUNS_SQL = FIRED_RUNS_SQL.format(
    alert="HighIngestionErrorRate",
    severity="warning",
    minutes=5,
    points=f"""
    SELECT series, ts, r.increase > 0 AND e.increase / r.increase > 0.05 AS breach
    FROM {INCREASES_SQL} e JOIN {INCREASES_SQL} r USING (series, ts)
    WHERE e.metric = 'ingestion_errors_total' AND r.metric = 'ingestion_requests_total'""",
)
_LATENCY_RUNS_SQL = FIRED_RUNS_SQL.format(
    alert="IngestionLatencyHigh",
    severity="warning",
    minutes=10,
    points=f"SELECT series, ts, p95_seconds > 2 AS breach FROM {LATENCY_POINTS_SQL}",
)
_WRITER_LAG_RUNS_SQL = FIRED_RUNS_SQL.format(
    alert="SilverWriterLag",
    severity="critical",
    minutes=15,
    points=f"""
    SELECT series, ts, v > 600 AS breach FROM {SAMPLES_SQL}
    WHERE metric = 'silver_writer_lag_seconds'""",
)
_JOB_DOWN_RUNS_SQL = FIRED_RUNS_SQL.format(
    alert="FraudDetectionDown",
    severity="critical",
    minutes=5,
    points=f"""
    SELECT series, ts, v = 0 AS breach FROM {SAMPLES_SQL}
    WHERE metric = 'up' AND list_contains(split(series, ','), 'job=fraud-detection')""",
)
_BROKER_DISK_RUNS_SQL = FIRED_RUNS_SQL.format(
    alert="BrokerDiskUsageHigh",
    severity="warning",
    minutes=30,
    points=f"""
    SELECT series, ts, (s.v - f.v) / nullif(s.v, 0) > 0.85 AS breach
    FROM {SAMPLES_SQL} s JOIN {SAMPLES_SQL} f USING (series, ts)
    WHERE s.metric = 'node_filesystem_size_bytes' AND f.metric = 'node_filesystem_free_bytes'
      AND list_contains(split(series, ','), 'mountpoint=/var/lib/broker')""",
)
_OBJECT_STORE_DISK_RUNS_SQL = FIRED_RUNS_SQL.format(
    alert="ObjectStoreDiskUsageHigh",
    severity="warning",
    minutes=30,
    points=f"""
    SELECT series, ts, u.v / nullif(t.v, 0) > 0.85 AS breach
    FROM {SAMPLES_SQL} u JOIN {SAMPLES_SQL} t USING (series, ts)
    WHERE u.metric = 'disk_storage_used_bytes' AND t.metric = 'disk_storage_total_bytes'""",
)
_STALE_MAINTENANCE_RUNS_SQL = FIRED_RUNS_SQL.format(
    alert="MaintenanceFailure",
    severity="critical",
    minutes=60,
    points=f"""
    SELECT series, ts, epoch(ts) - v > 172800 AS breach FROM {SAMPLES_SQL}
    WHERE metric = 'maintenance_last_success_timestamp'""",
)

_SELECT_PERIODS_SQL = "SELECT * EXCLUDE (resolved_at) FROM"
ERROR_RATE_ALERTS_SQL = f"{_SELECT_PERIODS_SQL} {_ERROR_RATE_RUNS_SQL}"
LATENCY_ALERTS_SQL = f"{_SELECT_PERIODS_SQL} {_LATENCY_RUNS_SQL}"
WRITER_LAG_ALERTS_SQL = f"{_SELECT_PERIODS_SQL} {_WRITER_LAG_RUNS_SQL}"
JOB_DOWN_ALERTS_SQL = f"{_SELECT_PERIODS_SQL} {_JOB_DOWN_RUNS_SQL}"
STALE_MAINTENANCE_ALERTS_SQL = f"{_SELECT_PERIODS_SQL} {_STALE_MAINTENANCE_RUNS_SQL}"
DISK_USAGE_ALERTS_SQL = f"""
{_SELECT_PERIODS_SQL} {_BROKER_DISK_RUNS_SQL} UNION ALL {_SELECT_PERIODS_SQL} {_OBJECT_STORE_DISK_RUNS_SQL}
"""
FIRING_PERIODS_SQL = f"""
{ERROR_RATE_ALERTS_SQL} UNION ALL {LATENCY_ALERTS_SQL} UNION ALL {WRITER_LAG_ALERTS_SQL} UNION ALL
{JOB_DOWN_ALERTS_SQL} UNION ALL {DISK_USAGE_ALERTS_SQL} UNION ALL {STALE_MAINTENANCE_ALERTS_SQL}
"""

NOTIFICATIONS_SQL = f"""
WITH fired AS (
    FROM {_WRITER_LAG_RUNS_SQL} UNION ALL FROM {_JOB_DOWN_RUNS_SQL}
    UNION ALL FROM {_STALE_MAINTENANCE_RUNS_SQL}
)
SELECT alert, series, pending_since, 'firing' AS state, fired_at AS changed_at FROM fired
UNION ALL
SELECT alert, series, pending_since, 'resolved', resolved_at FROM fired
WHERE resolved_at IS NOT NULL
"""
