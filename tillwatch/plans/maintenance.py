"""Nightly maintenance: compact the small files from five-minute batches, then expire snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import literal
from tillwatch.functions.time import ensure_timezone
from tillwatch.operators.retention import (
    DEFAULT_RETENTION,
    FileSizePolicy,
    with_expiry_action,
)
from tillwatch.plans.compaction import compact_table, find_expired_parts
from tillwatch.sources.catalog import IcebergTable
from tillwatch.sources.files import (
    HadoopFileSystem,
    get_parent_path,
    parse_partition_value,
)
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.lake import GOLD_NAME, SILVER_NAME, Lake
from tillwatch.sources.versions import VersionedTable

# Loads and reports filter on these timestamps, so compacted files are sorted by them.
TABLE_SORT_COLUMNS = {SILVER_NAME: ["ingested_at"], GOLD_NAME: ["detected_at"]}


def maintain_tables(
    tables: Mapping[str, ParquetFolder],
    snapshots: DataFrame,
    history_root: str,
    now: datetime,
    size_policy: FileSizePolicy = FileSizePolicy(),
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Compact each table and then expire its snapshots, stopping at the first error.

    A snapshot belongs to a table if its ``table_name`` ends with that table's name. Retained
    snapshots are written under ``history_root``. Returns one report row per table.
    """
    spark, reports = snapshots.sparkSession, []
    for name, table in tables.items():
        files_before, files_after = compact_table(
            spark, table, now, size_policy, TABLE_SORT_COLUMNS.get(name, ())
        )
        table_snapshots_df = snapshots.filter(f"endswith(table_name, {literal(name)})")
        snapshot_actions_df = with_expiry_action(table_snapshots_df, now, retention)
        write_retained_snapshots(snapshot_actions_df, f"{history_root}/{name}")
        reports.append(
            snapshot_actions_df.selectExpr(
                f"{literal(name)} AS table_name",
                f"{files_before}L AS files_before",
                f"{files_after}L AS files_after",
                "count_if(action = 'expire') AS snapshots_expired",
                "count_if(action <> 'expire') AS snapshots_kept",
            )
        )
    return reduce(DataFrame.union, reports)


def write_retained_snapshots(snapshot_actions_df: DataFrame, path: str) -> DataFrame:
    """Write the snapshots that ``with_expiry_action`` did not mark for expiry."""
    return VersionedTable(path).replace(
        snapshot_actions_df.filter("action <> 'expire'").drop("action")
    )


def find_reclaimable_folders(
    spark: SparkSession,
    lake: Lake,
    now: datetime,
    retention: timedelta = DEFAULT_RETENTION,
) -> list[str]:
    """Return compacted appends and old versions that were replaced more than ``retention`` ago."""
    tables = (
        table for table in (lake.silver, lake.gold) if isinstance(table, ParquetFolder)
    )
    expired_paths = [
        path
        for table in tables
        for path in find_expired_parts(spark, table, now, retention)
    ]
    fs = HadoopFileSystem(spark, lake.root)
    cutoff = ensure_timezone(now) - retention
    for depth in range(1, 4):
        folders = fs.matching(f"{lake.root}/{'*/' * depth}{{version,changes}}=*")
        versions_at_cutoff = {
            get_parent_path(folder): int(parse_partition_value(folder))
            for folder in fs.matching(f"{lake.root}/{'*/' * depth}version=*")
            if fs.modified_at(folder) < cutoff
        }
        expired_paths += (
            path
            for path in folders
            if int(parse_partition_value(path))
            < versions_at_cutoff.get(get_parent_path(path), -1)
        )
    return expired_paths


def build_iceberg_maintenance_sql(
    table: IcebergTable,
    now: datetime,
    size_policy: FileSizePolicy = FileSizePolicy(),
    retention: timedelta = DEFAULT_RETENTION,
) -> list[str]:
    """Build the catalog procedure calls that compact an Iceberg table and expire its snapshots."""
    catalog = table.name.partition(".")[0]
    table_literal = literal(table.name)
    options = {
        "min-file-size-bytes": size_policy.smallest,
        "target-file-size-bytes": size_policy.target,
        "max-file-size-bytes": size_policy.largest,
    }
    options_sql = ", ".join(f"'{option}', '{size}'" for option, size in options.items())
    cutoff = (ensure_timezone(now) - retention).isoformat()
    return [
        f"CALL {catalog}.system.rewrite_data_files(table => {table_literal}, options => map({options_sql}))",
        f"CALL {catalog}.system.expire_snapshots({table_literal}, TIMESTAMP '{cutoff}')",
    ]
