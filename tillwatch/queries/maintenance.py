"""Queries that plan table maintenance from catalog metadata."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import retention
from tillwatch.plans.maintenance import write_retained_snapshots
from tillwatch.sources.datasets import load
from tillwatch.sources.scratch import create_scratch_folder

# Time of the first nightly run after the sample data ends. The jobs use the system clock.
SAMPLE_NOW = datetime(2026, 4, 1, 3, tzinfo=timezone.utc)


def plan_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the live files to compact and the target file count for each partition."""
    live_files_df = load(spark, data_dir, "table_files").filter(
        "removed_snapshot_id IS NULL"
    )
    return retention.compaction_plan(live_files_df, ["table_name", "partition_day"])


COMPACTION_PLAN_SQL = """
SELECT table_name, partition_day, count(*) AS live_files,
       count(*) FILTER (candidate) AS candidate_files,
       CAST(sum(if(candidate, size_bytes, 0)) AS BIGINT) AS candidate_bytes,
       CAST(sum(if(candidate, record_count, 0)) AS BIGINT) AS candidate_records,
       candidate_files >= 2 OR max(size_bytes) > 1073741824 AS needs_rewrite,
       CAST(if(needs_rewrite, greatest(1, ceil(candidate_bytes / 536870912)), 0) AS BIGINT)
           AS target_files
FROM (SELECT *, size_bytes < 268435456 OR size_bytes > 1073741824 AS candidate
      FROM table_files WHERE removed_snapshot_id IS NULL)
GROUP BY table_name, partition_day
"""


def expire_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = SAMPLE_NOW
) -> DataFrame:
    """Write the snapshots retained by the seven-day policy and return every snapshot's action."""
    actions_df = retention.with_expiry_action(
        load(spark, data_dir, "table_snapshots"), now
    )
    write_retained_snapshots(actions_df, create_scratch_folder(spark, "history"))
    return actions_df.select("snapshot_id", "table_name", "committed_at", "action")


SNAPSHOT_EXPIRY_SQL = """
SELECT snapshot_id, table_name, committed_at, CASE
    WHEN 1 = row_number() OVER (
        PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC)
        THEN 'current'
    WHEN committed_at < TIMESTAMPTZ '2026-03-25 03:00:00+00' THEN 'expire' ELSE 'keep' END AS action
FROM table_snapshots
"""


def reclaimable_files(
    spark: SparkSession, data_dir: str, now: datetime = SAMPLE_NOW
) -> DataFrame:
    """Return the data files that no retained snapshot references."""
    files_df, snapshots_df = (
        load(spark, data_dir, name) for name in ("table_files", "table_snapshots")
    )
    return retention.find_reclaimable_files(files_df, snapshots_df, now)


RECLAIMABLE_FILES_SQL = f"""
SELECT file_path, f.table_name, size_bytes, a.committed_at AS added_at, r.committed_at AS removed_at
FROM table_files f
JOIN table_snapshots a ON a.snapshot_id = added_snapshot_id
JOIN table_snapshots r ON r.snapshot_id = removed_snapshot_id
WHERE NOT EXISTS (
    FROM ({SNAPSHOT_EXPIRY_SQL}) s WHERE action <> 'expire' AND s.table_name = f.table_name
    AND s.committed_at >= a.committed_at AND s.committed_at < r.committed_at)
"""
