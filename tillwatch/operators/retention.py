"""Plan compaction, snapshot expiry and file cleanup from catalog metadata. Nothing is deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.functions.time import HOUR, timestamp_literal, to_micros
from tillwatch.operators.timelines import apply_over_timelines

MIB = 1 << 20
DEFAULT_RETENTION = timedelta(days=7)


@dataclass(frozen=True)
class FileSizePolicy:
    """File size thresholds for compaction, in bytes.

    Files below ``smallest`` or above ``largest`` are candidates for rewriting to ``target`` size.
    """

    smallest: int = 256 * MIB
    target: int = 512 * MIB
    largest: int = 1024 * MIB

    @property
    def is_candidate(self) -> str:
        return f"size_bytes NOT BETWEEN {self.smallest} AND {self.largest}"


def compaction_plan(
    live_files: DataFrame,
    group_columns: Sequence[str] = (),
    policy: FileSizePolicy = FileSizePolicy(),
) -> DataFrame:
    """Summarize the compaction candidates and target file count for each group.

    A group is not rewritten if its only candidate is a single small file.
    """
    candidate_filter = f"FILTER (WHERE {policy.is_candidate})"
    has_oversized_file = f"max(size_bytes) > {policy.largest}"
    group_stats = live_files.groupBy(*group_columns).agg(
        *alias_columns(
            live_files="count(*)",
            candidate_files=f"count(*) {candidate_filter}",
            candidate_bytes=f"coalesce(sum(size_bytes) {candidate_filter}, 0)",
            candidate_records=f"coalesce(sum(record_count) {candidate_filter}, 0)",
            needs_rewrite=f"(count(*) {candidate_filter} > 1 OR {has_oversized_file}) IS TRUE",
        )
    )
    target_file_count = (
        f"greatest(1, (candidate_bytes + {policy.target - 1}) div {policy.target})"
    )
    return with_columns(
        group_stats, target_files=f"IF(needs_rewrite, {target_file_count}, 0)"
    )


def with_expiry_action(
    snapshots: DataFrame, now: datetime, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Add an ``action`` of ``current``, ``expire`` or ``keep`` to each snapshot.

    A table's latest snapshot is always ``current``, regardless of age.
    """
    latest_snapshots = snapshots.groupBy("table_name").agg(
        *alias_columns(_current="max(struct(committed_at, snapshot_id)).snapshot_id")
    )
    action = f"""CASE
        WHEN is_current THEN 'current'
        WHEN committed_at < {timestamp_literal(now - retention)} THEN 'expire'
        ELSE 'keep' END"""
    current_ids = latest_snapshots.selectExpr(
        "_current AS snapshot_id", "true AS is_current"
    )
    joined_df = snapshots.join(current_ids, "snapshot_id", "left")
    return joined_df.selectExpr(*snapshots.columns, f"{action} AS action")


def find_reclaimable_files(
    files: DataFrame,
    snapshots: DataFrame,
    now: datetime,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Find removed files that no retained snapshot references.

    A file is referenced by its table's snapshots from the one that added it (inclusive) to the one
    that removed it (exclusive), so only the last retained snapshot before removal needs checking.
    """
    file_lifetimes = (
        files.join(_commit_times(snapshots, "added"), "added_snapshot_id")
        .join(_commit_times(snapshots, "removed"), "removed_snapshot_id")
        .selectExpr("file_path", "table_name", "size_bytes", "added_at", "removed_at")
    )
    retained_snapshots = (
        with_expiry_action(snapshots, now, retention)
        .filter("action <> 'expire'")
        .selectExpr("table_name", "committed_at AS retained_at")
    )
    timeline_df = apply_over_timelines(
        file_lifetimes.unionByName(retained_snapshots, allowMissingColumns=True),
        ["table_name"],
        "unix_micros(coalesce(removed_at, retained_at))",
        lambda timeline: timeline.greatest_before(
            ["retained_at NULLS FIRST"], last="retained_at"
        ),
        to_micros(HOUR),
    )
    is_reclaimable = "removed_at IS NOT NULL AND (last IS NULL OR last < added_at)"
    return timeline_df.filter(is_reclaimable).selectExpr(*file_lifetimes.columns)


def _commit_times(snapshots: DataFrame, prefix: str) -> DataFrame:
    return snapshots.selectExpr(
        f"snapshot_id AS {prefix}_snapshot_id", f"committed_at AS {prefix}_at"
    )
