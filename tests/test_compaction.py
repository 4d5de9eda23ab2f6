"""Test that compaction preserves rows for batch readers and for both resumed and new streams."""

from __future__ import annotations

import shutil
from itertools import pairwise

import pytest

from tests.support import at, frame, collect_tuples
from tillwatch.operators.retention import FileSizePolicy
from tillwatch.plans import compaction, maintenance
from tillwatch.plans.compaction import (
    compact_table,
    find_expired_parts,
    count_data_files,
)
from tillwatch.schemas import SNAPSHOTS
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.versions import VersionedTable
from tillwatch.streaming.runner import Schedule, start_appending

ROWS = {"id": "bigint", "noise": "string"}
FILE_SIZES = FileSizePolicy(50_000, 100_000, 200_000)


def noise(spark, start_id, num_rows):
    """Generate a single partition of poorly compressible rows, about 65 bytes each."""
    ids_df = spark.range(start_id, start_id + num_rows, numPartitions=1)
    return ids_df.selectExpr("id", "sha2(string(id), 256) AS noise")


def run_copy_stream(spark, table, work_dir, schema=ROWS):
    """Start or resume a stream that copies the table, and return all rows in the sink."""
    sink = ParquetFolder(f"{work_dir}/copy")
    config = Schedule(f"{work_dir}/stream", drain=True)
    stream_df = table.read_stream(spark, schema, config.checkpoint)
    start_appending(stream_df, sink, config).awaitTermination()
    return collect_tuples(sink.read(spark, schema))


def delete_expired_parts(spark, table):
    for path in find_expired_parts(spark, table, at(days=8)):
        shutil.rmtree(path)


def test_maintenance_rewrites_only_files_outside_size_range(spark, tmp_path):
    table = ParquetFolder(f"{tmp_path}/table")
    for batch, num_rows in enumerate([10, 10, 10, 1500, 4000]):
        table.append(noise(spark, batch * 10_000, num_rows), f"of{num_rows}-{batch}")
    expected_rows = collect_tuples(table.read(spark, ROWS))
    snapshot_rows = (
        {
            "snapshot_id": days,
            "table_name": "site.silver",
            "committed_at": at(days=-days),
        }
        for days in (8, 9, 10)
    )
    snapshots_df = frame(spark, SNAPSHOTS, snapshot_rows)
    for files_before in (5, 4):
        tables = {"silver": table}
        report_df = maintenance.maintain_tables(
            tables, snapshots_df, str(tmp_path), at(), FILE_SIZES
        )
        assert collect_tuples(report_df) == [("silver", files_before, 4, 2, 1)]

    assert collect_tuples(
        VersionedTable(f"{tmp_path}/silver").read(spark), "snapshot_id"
    ) == [(8,)]
    assert [
        len(find_expired_parts(spark, table, at(days=days))) for days in (7, 8)
    ] == [0, 4]
    assert collect_tuples(table.read(spark, ROWS)) == expected_rows
    delete_expired_parts(spark, table)
    live_files = list((tmp_path / "table").rglob("*.parquet"))
    assert all(
        FILE_SIZES.smallest <= path.stat().st_size <= FILE_SIZES.largest
        for path in live_files
    )
    assert sum("batch=of1500" in str(path) for path in live_files) == 1
    assert collect_tuples(table.read(spark, ROWS)) == expected_rows


def test_generation_is_plain_parquet_range_partitioned_by_sort_key(spark, tmp_path):
    table = ParquetFolder(str(tmp_path))
    table.append(noise(spark, 0, 4000).repartition(8))
    assert compact_table(spark, table, at(), FILE_SIZES, order_by=["id"]) == (8, 3)
    by_file = spark.read.parquet(f"{tmp_path}/_generations").groupBy(
        "_metadata.file_path"
    )
    ids_per_file = collect_tuples(
        by_file.agg({"id": "collect_list"}).toDF("file", "ids"), "sort_array(ids)"
    )
    assert len(ids_per_file) == 3 and all(
        prev[-1] < curr[0] for (prev,), (curr,) in pairwise(ids_per_file)
    )


def test_streams_read_rows_exactly_once_across_compactions(spark, tmp_path):
    table = ParquetFolder(f"{tmp_path}/a+b table")
    for batch, num_rows in enumerate([1, 1, 0]):
        table.append(noise(spark, batch, num_rows))
    run_copy_stream(spark, table, f"{tmp_path}/early")
    table.append(noise(spark, 2, 1))
    assert compact_table(spark, table, at()) == (4, 1)
    table.append(noise(spark, 3, 1))
    for name in ("early", "between"):
        assert run_copy_stream(spark, table, f"{tmp_path}/{name}") == collect_tuples(
            noise(spark, 0, 4)
        )

    assert compact_table(spark, table, at()) == (2, 1)
    delete_expired_parts(spark, table)
    table.append(noise(spark, 4, 1))
    assert (
        len(list(tmp_path.glob("a+b table/**/*.parquet")))
        == count_data_files(spark, table)
        == 2
    )
    for name in ("early", "between", "late"):
        assert run_copy_stream(spark, table, f"{tmp_path}/{name}") == collect_tuples(
            noise(spark, 0, 5)
        )
    with pytest.raises(ValueError, match="checkpoint"):
        table.read_stream(spark, ROWS)


def test_conflicting_compaction_fails_without_losing_concurrent_append(
    spark, tmp_path, monkeypatch
):
    table = ParquetFolder(str(tmp_path))
    original_add_generation = compaction.add_generation
    for batch in range(2):
        table.append(noise(spark, batch, 1))

    def add_generation_with_conflict(*args):
        monkeypatch.undo()
        compact_table(spark, table, at())
        table.append(noise(spark, 2, 1))
        original_add_generation(*args)

    monkeypatch.setattr(compaction, "add_generation", add_generation_with_conflict)
    with pytest.raises(FileExistsError):
        compact_table(spark, table, at())
    assert collect_tuples(table.read(spark, ROWS)) == collect_tuples(noise(spark, 0, 3))


def test_compaction_preserves_string_partition_values(spark, tmp_path):
    table = ParquetFolder(f"{tmp_path}/site=a/table")
    schema = {**ROWS, "batch_id": "string"}
    assert compact_table(spark, table, at()) == (0, 0)
    df = noise(spark, 0, 12).selectExpr(
        "*", "array('007', '1', NULL)[id % 3] AS batch_id"
    )
    for predicate in ("id < 6", "id >= 6"):
        df.filter(predicate).write.parquet(table.path, "append", "batch_id")
    assert [compact_table(spark, table, at()) for _ in range(2)] == [(6, 3), (3, 3)]
    assert collect_tuples(table.read(spark, schema)) == collect_tuples(df)


def test_compaction_runs_per_date_partition(spark, tmp_path):
    table = ParquetFolder(f"{tmp_path}/table", partition_by="day")
    schema = {"day": "date", **ROWS}
    df = noise(spark, 0, 12).selectExpr(
        "date_add('2026-01-01', int(id % 2)) AS day", "*"
    )
    for batch in range(2):
        table.append(df.filter(f"id div 4 = {batch}"))
    assert compact_table(spark, table, at()) == (4, 2)
    table.append(df.filter("id >= 8"))
    assert collect_tuples(table.read(spark, schema)) == run_copy_stream(
        spark, table, tmp_path, schema
    )
    assert collect_tuples(table.read(spark, schema)) == collect_tuples(df)


def test_compaction_raises_on_unsatisfiable_size_policy(spark, tmp_path):
    table = ParquetFolder(str(tmp_path))
    table.append(noise(spark, 0, 2000))
    with pytest.raises(RuntimeError, match="No split"):
        compact_table(spark, table, at(), FileSizePolicy(99_000, 100_000, 101_000))
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
