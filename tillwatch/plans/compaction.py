"""Compact the small files written by five-minute batches into a time-ordered generation."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tillwatch.functions.time import ensure_timezone
from tillwatch.operators.retention import DEFAULT_RETENTION, FileSizePolicy
from tillwatch.session import run_concurrently, get_task_count
from tillwatch.sources.files import HadoopFileSystem, get_parent_path, new_staging_path
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.generations import (
    APPEND_PREFIX,
    GENERATIONS_DIR,
    add_generation,
    list_append_paths,
    list_generations,
    get_replaced_sources,
)
from tillwatch.sources.versions import is_versioned


def compact_table(
    spark: SparkSession,
    table: ParquetFolder,
    now: datetime,
    sizes: FileSizePolicy = FileSizePolicy(),
    order_by: Sequence[str] = (),
) -> tuple[int, int]:
    """Rewrite appends with undersized or oversized files; return the file count before and after.

    Rows are sorted by ``order_by`` to enable file skipping. Partitioning is preserved, with at most
    one new small file per partition. Writers, streams and reports can run concurrently. The table
    is unchanged if the job is interrupted, or if it fails because no split satisfies ``sizes``.
    """
    fs = HadoopFileSystem(spark, table.path)
    if is_versioned(fs, table.path) or fs.exists(f"{table.path}/_spark_metadata"):
        raise ValueError(
            f"Cannot compact {table.path}: it is versioned or a Spark file sink"
        )
    generations = list_generations(fs, table.path)
    parts = table.parts(fs, generations)
    files_before = _count_files(fs, table, parts)

    # Each run rewrites the small file left by the previous run, so older generations have none.
    older_generations = {generation.name for generation in generations[:-1]}
    sizes_by_part = {
        name: fs.sizes(f"{table.path}/{name}")
        for name in parts
        if name not in older_generations
    }
    parts_to_rewrite = [
        name
        for name in sizes_by_part
        if _needs_rewrite(name, sizes_by_part[name], sizes)
    ]
    input_sizes = {
        f"{name}{subpath}": size
        for name in parts_to_rewrite
        for subpath, size in sizes_by_part[name].items()
    }
    if _is_compact(input_sizes, sizes):
        return files_before, files_before

    partition_columns = list(
        dict.fromkeys(
            name for path in input_sizes for name, _ in _parse_partition_values(path)
        )
    )
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    file_dtypes = reader.parquet(
        *(f"{table.path}/{name}" for name in parts_to_rewrite)
    ).dtypes
    # Read partition values as strings so they are written back unchanged.
    rows = table.read_parts(
        spark,
        {**dict(file_dtypes), **dict.fromkeys(partition_columns, "string")},
        parts_to_rewrite,
    )
    staging_path = _write_sized_files(
        rows, table.path, partition_columns, order_by, sum(input_sizes.values()), sizes
    )
    files_after = files_before - len(input_sizes) + len(fs.sizes(staging_path))
    add_generation(fs, table.path, staging_path, generations, parts_to_rewrite, now)
    return files_before, files_after


def count_data_files(spark: SparkSession, table: ParquetFolder) -> int:
    """Count the data files opened by a full read of the table."""
    fs = HadoopFileSystem(spark, table.path)
    return _count_files(fs, table, table.parts(fs, list_generations(fs, table.path)))


def find_expired_parts(
    spark: SparkSession,
    table: ParquetFolder,
    now: datetime,
    retention: timedelta = DEFAULT_RETENTION,
) -> list[str]:
    """Return the paths that were replaced more than ``retention`` ago and can be deleted."""
    fs = HadoopFileSystem(spark, table.path)
    cutoff = ensure_timezone(now) - retention
    generations = list_generations(fs, table.path)
    expired_parts = get_replaced_sources(
        generation for generation in generations if generation.written_at < cutoff
    )
    existing_parts = [
        *list_append_paths(fs, table.path),
        *(generation.name for generation in generations),
    ]
    return [f"{table.path}/{name}" for name in existing_parts if name in expired_parts]


def _count_files(
    fs: HadoopFileSystem, table: ParquetFolder, parts: Iterable[str]
) -> int:
    return sum(len(fs.sizes(f"{table.path}/{name}")) for name in parts)


def _parse_partition_values(path: str) -> tuple[tuple[str, str], ...]:
    """Parse partition (column, value) pairs from a file path relative to the table root."""
    folders = get_parent_path(path).split("/")[2 * path.startswith(GENERATIONS_DIR) :]
    partition_folders = (
        name for name in folders if "=" in name and not name.startswith(APPEND_PREFIX)
    )
    return tuple(tuple(name.split("=", 1)) for name in partition_folders)


def _needs_rewrite(
    name: str, file_sizes: dict[str, int], sizes: FileSizePolicy
) -> bool:
    """Return whether a part has files outside the size limits.

    Partitioned generations are skipped, or their small partitions would be rewritten every night.
    """
    if name.startswith(GENERATIONS_DIR) and any(
        map(_parse_partition_values, file_sizes)
    ):
        return False
    return not all(
        sizes.smallest <= size <= sizes.largest for size in file_sizes.values()
    )


def _is_compact(file_sizes: dict[str, int], sizes: FileSizePolicy) -> bool:
    small_file_partitions = [
        _parse_partition_values(path)
        for path, size in file_sizes.items()
        if size < sizes.smallest
    ]
    return (
        len(small_file_partitions) == len(set(small_file_partitions))
        and max(file_sizes.values(), default=0) <= sizes.largest
    )


def _write_sized_files(
    rows: DataFrame,
    root: str,
    partition_by: list[str],
    order_by: Sequence[str],
    expected_bytes: int,
    sizes: FileSizePolicy,
) -> str:
    """Write to a staging folder, retrying with an adjusted file count if ``sizes`` is not met."""
    fs = HadoopFileSystem(rows.sparkSession, root)
    attempted_counts = set()
    # The hash is a tiebreaker, so many rows with the same timestamp can be split across files.
    sort_keys = [
        *partition_by,
        *order_by,
        xxhash64(*(f"`{name}`" for name in rows.columns)),
    ]
    file_count = max(math.ceil(expected_bytes / sizes.target), 1)
    while file_count not in attempted_counts:
        attempted_counts.add(file_count)
        staging_path = _write_sorted(rows, root, partition_by, sort_keys, file_count)
        output_sizes = fs.sizes(staging_path)
        if _is_compact(output_sizes, sizes):
            return staging_path
        fs.remove(staging_path)
        estimated_count = math.ceil(sum(output_sizes.values()) / sizes.target)
        has_oversized_file = max(output_sizes.values()) > sizes.largest
        file_count = (
            max(file_count + 1, estimated_count)
            if has_oversized_file
            else max(min(file_count - 1, estimated_count), 1)
        )
    raise RuntimeError(
        f"No split of {root} into {sorted(attempted_counts)} files meets {sizes}"
    )


def _write_sorted(
    rows: DataFrame,
    root: str,
    partition_by: list[str],
    sort_keys: Sequence[Column | str],
    file_count: int,
) -> str:
    """Write the rows to a new staging folder as ``file_count`` consecutive sorted ranges.

    A file's rows take about ten times its size in memory, too much for one task to sort. Instead,
    many tasks each write a short sorted run, and each file's runs are then concatenated.
    """
    spark = rows.sparkSession
    fs = HadoopFileSystem(spark, root)
    runs_path = new_staging_path(root)
    runs_per_file = math.ceil(get_task_count(spark, rows.count()) / file_count)
    sorted_df = rows.repartitionByRange(
        file_count * runs_per_file, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.write.parquet(runs_path, partitionBy=partition_by)
    if runs_per_file == 1:
        return runs_path

    staging_path = new_staging_path(root)
    schema = rows.drop(*partition_by).schema
    runs_by_file = defaultdict(list)
    for run in sorted(fs.sizes(runs_path), key=_parse_task_number):
        runs_by_file[
            get_parent_path(run), _parse_task_number(run) // runs_per_file
        ].append(run)

    def concatenate_runs(runs: list[str]) -> None:
        output_file = f"{runs_path}{runs[0]}"
        if len(runs) > 1:
            merged_path = new_staging_path(runs_path)
            # Scan runs separately to preserve sort order; a single scan would order them by size.
            run_dfs = (
                spark.read.schema(schema).parquet(f"{runs_path}{run}") for run in runs
            )
            reduce(DataFrame.union, run_dfs).coalesce(1).write.parquet(merged_path)
            (output_file,) = (f"{merged_path}{name}" for name in fs.sizes(merged_path))
        fs.move(output_file, f"{staging_path}{runs[0]}")

    run_concurrently(
        spark, [partial(concatenate_runs, runs) for runs in runs_by_file.values()]
    )
    fs.remove(runs_path)
    return staging_path


def _parse_task_number(path: str) -> int:
    """Return the number of the task that wrote a ``part-<number>-...`` file."""
    return int(path.rpartition("/")[2].split("-")[1])
