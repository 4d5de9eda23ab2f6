"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import Schema
from tillwatch.sources.datasets import TABLES
from tillwatch.sources.folders import ParquetFolder

START = datetime(2026, 1, 15, 10, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


@dataclass
class CrashOnceSink:
    """A sink that simulates a job crash by raising after its first successful write."""

    table: ParquetFolder
    crashes: list = field(default_factory=lambda: [RuntimeError("simulated crash")])

    def append(self, df, key=None):
        written = self.table.append(df, key)
        if self.crashes:
            raise self.crashes.pop()
        return written


def sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def frame(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_row_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for doubles."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []
    assert all(set(row) == set(columns) for row in expected[:1])
    sorted_rows = (
        sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names and rows match the DuckDB result, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names, (
        result_df.columns,
        expected.column_names,
    )
    assert_same_rows(collect_dicts(result_df), expected.to_pylist())
    return len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that puts nulls first and rounds doubles to ignore floating-point error."""

    def to_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            value = float(f"{value:.7g}")
        elif isinstance(value, list):
            value = _row_sort_key(value)
        return (False, 0) if value is None else (True, value)

    return tuple(map(to_sort_key, row))
