"""Versioned Parquet tables, where each replace or upsert writes a new numbered folder.

Nothing is overwritten, so readers and interrupted jobs always see a complete snapshot. If two
jobs write to the same table concurrently, the second to commit fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.keys import filter_by_keys
from tillwatch.schemas import Schema, to_ddl, empty
from tillwatch.sources.files import (
    HadoopFileSystem,
    get_parent_path,
    publish,
    publish_partitions,
    parse_partition_value,
)
from tillwatch.sources.scratch import stored


def _parse_version(folder: str) -> int:
    return int(parse_partition_value(folder))


def _get_next_version(folders: Iterable[str]) -> int:
    return max(map(_parse_version, folders), default=-1) + 1


@dataclass(frozen=True)
class VersionedTable:
    """A table whose current snapshot is its highest ``version=<n>`` folder."""

    path: str

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Write rows as ``version`` (default: the next) unless it exists, then read it back."""
        return self._store("version", rows, version, notes)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one earlier than ``before``."""
        return self._load(spark, self._current(spark, before))

    def notes(self, spark: SparkSession, before: int | None = None) -> dict[str, Any]:
        """Return the metadata of the version that :meth:`read` returns."""
        return HadoopFileSystem(spark, self.path).read_notes(
            self._current(spark, before)
        )

    def exists(self, spark: SparkSession, before: int | None = None) -> bool:
        return bool(self._folders(spark, "version", before))

    def has_version(self, spark: SparkSession, version: int) -> bool:
        return version in map(_parse_version, self._folders(spark, "version"))

    def superseded(
        self, spark: SparkSession, before: int | None = None
    ) -> dict[str, int]:
        """Map each folder not needed by reads as of ``before`` or later to its version."""
        current_version = _parse_version(self._current(spark, before))
        return {
            folder: _parse_version(folder)
            for folder in self._folders(spark, "*", current_version)
        }

    def _current(self, spark: SparkSession, before: int | None) -> str:
        version_folders = self._folders(spark, "version", before)
        if not version_folders:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        if _get_next_version(
            self._folders(spark, "changes", before)
        ) > _get_next_version(version_folders):
            raise ValueError(
                f"{self.path} has changes=<n> folders that no version includes yet"
            )
        return version_folders[-1]

    def _folders(
        self, spark: SparkSession, prefix: str, before: int | None = None
    ) -> list[str]:
        folders = HadoopFileSystem(spark, self.path).matching(f"{self.path}/{prefix}=*")
        return [
            folder
            for folder in folders
            if before is None or _parse_version(folder) < before
        ]

    def _store(
        self,
        prefix: str,
        rows: DataFrame,
        version: int | None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        spark = rows.sparkSession
        target_version = (
            _get_next_version(self._folders(spark, "*")) if version is None else version
        )
        folder_name = f"{prefix}={target_version:09d}"
        schema = to_ddl(dict(rows.dtypes))
        published = publish(
            rows, self.path, folder_name, {**(notes or {}), "schema": schema}
        )
        if version is None and not published:
            raise FileExistsError(f"Another job is writing {self.path}")
        return spark.read.schema(schema).parquet(f"{self.path}/{folder_name}")

    def _load(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(
            HadoopFileSystem(spark, folder).read_notes(folder)["schema"]
        ).parquet(folder)


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A table with one row per key. Each version is a full snapshot in plain Parquet."""

    keys: Sequence[str]

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows (one per key) as a new version. Empty updates are a no-op if one exists."""
        spark = updates_df.sparkSession
        with stored(updates_df) as rows:
            # Choose the version before reading so a concurrent commit conflicts and is not lost.
            next_version = _get_next_version(self._folders(spark, "*"))
            if self.exists(spark, next_version):
                if rows.isEmpty():
                    return
                unchanged_df = filter_by_keys(
                    self.read(spark, next_version), rows, self.keys, "anti"
                )
                rows = unchanged_df.unionByName(rows)
            notes = {"schema": to_ddl(dict(rows.dtypes))}
            if not publish(rows, self.path, f"version={next_version:09d}", notes):
                raise FileExistsError(f"Another job is writing {self.path}")


@dataclass(frozen=True)
class PartitionedTable:
    """A table versioned per partition, laid out as ``<column>=<value>/version=<n>``."""

    path: str
    column: str

    def replace(self, rows: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Replace the partitions present in ``rows`` and truncate any others in ``partitions``."""
        version_folders = self._versions(rows.sparkSession)
        stale_partitions = {
            parse_partition_value(get_parent_path(folder)) for folder in version_folders
        } & set(map(str, partitions))
        folder_name = f"version={_get_next_version(version_folders):09d}"
        publish_partitions(rows, self.path, folder_name, self.column, stale_partitions)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read each partition's latest version. ``schema`` must include the partition column."""
        latest_by_partition = {
            get_parent_path(folder): folder for folder in self._versions(spark)
        }
        if not latest_by_partition:
            return empty(spark, schema)
        reader = spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*latest_by_partition.values()).selectExpr(*schema)

    def _versions(self, spark: SparkSession) -> list[str]:
        return HadoopFileSystem(spark, self.path).matching(
            f"{self.path}/{self.column}=*/version=*"
        )


def is_versioned(files: HadoopFileSystem, path: str) -> bool:
    """Return whether ``path`` contains a versioned table, partitioned or not."""
    return (
        files.has_match(f"{path}/version=*")
        or _infer_partition_column(files, path) is not None
    )


def read_current_version(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Detect the layout of the versioned table at ``path`` and read its current rows."""
    files = HadoopFileSystem(spark, path)
    if partition_column := _infer_partition_column(files, path):
        return PartitionedTable(path, partition_column).read(spark, schema)
    return VersionedTable(path).read(spark).selectExpr(*schema)


def _infer_partition_column(files: HadoopFileSystem, path: str) -> str | None:
    """Infer the partition column of a :class:`PartitionedTable` from one of its folders."""
    folder = files.first_match(f"{path}/*=*")
    if folder and files.has_match(f"{folder}/version=*"):
        return folder.rpartition("/")[2].partition("=")[0]
    return None
