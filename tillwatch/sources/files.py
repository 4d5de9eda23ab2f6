"""Folder operations on whatever file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

METADATA_FILE = "_notes.json"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, for use outside Spark."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def modified_at(self, path: str) -> datetime:
        millis = self._system.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def first_match(self, pattern: str) -> str | None:
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[0].getPath().toString() if statuses else None

    def has_match(self, pattern: str) -> bool:
        return self.first_match(pattern) is not None

    def sizes(self, path: str) -> dict[str, int]:
        """Return the size in bytes of each data file at or under ``path``, keyed by path suffix."""
        file_sizes = {}
        for status in self._system.listStatus(self._path(path)):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                file_sizes |= {
                    f"/{name}{suffix}": size
                    for suffix, size in self.sizes(f"{path}/{name}").items()
                }
            else:
                file_sizes["" if path.endswith(f"/{name}") else f"/{name}"] = (
                    status.getLen()
                )
        return file_sizes

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a folder. The target must not already exist."""
        self.make_folder(get_parent_path(target))
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"Could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small folder, such as a stream's offset log."""
        destination = self._path(target)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._system,
            self._path(source),
            destination.getFileSystem(self._settings),
            destination,
            False,
            self._settings,
        )

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Only use on folders the calling job created in this run."""
        self._system.delete(self._path(folder), True)
        self._system.cancelDeleteOnExit(self._path(folder))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is removed when the application ends."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))
        return path

    def write_notes(self, folder: str, metadata: Mapping[str, Any]) -> None:
        """Write a small JSON metadata file alongside a folder's data files."""
        stream = self._system.create(self._path(f"{folder}/{METADATA_FILE}"), False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_notes(self, folder: str) -> dict[str, Any]:
        stream = self._system.open(self._path(f"{folder}/{METADATA_FILE}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def get_parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def parse_partition_value(folder: str) -> str:
    """Extract the partition value from a ``name=value`` folder name."""
    return folder.rpartition("=")[2]


def new_staging_path(root: str) -> str:
    """Return a unique staging path under ``root`` that is hidden from readers of ``root``."""
    return f"{root}/_staging/{uuid.uuid4().hex}"


def publish(
    df: DataFrame, root: str, name: str, metadata: Mapping[str, Any] | None = None
) -> bool:
    """Atomically write ``df`` to ``root/name``. Return False if that folder already exists.

    The data is written to a staging path and then renamed, so the file system must support atomic
    folder renames, as Spark's own streaming checkpoints require.
    """
    fs = HadoopFileSystem(df.sparkSession, root)
    if fs.exists(f"{root}/{name}"):
        return False
    staging_path = new_staging_path(root)
    df.write.parquet(staging_path)
    if metadata is not None:
        fs.write_notes(staging_path, metadata)
    fs.move(staging_path, f"{root}/{name}")
    return True


def publish_partitions(
    df: DataFrame,
    root: str,
    name: str,
    column: str,
    required_values: Iterable[object] = (),
) -> None:
    """:func:`publish` each partition's rows as ``root/column=value/name``, in a single pass.

    Partitions listed in ``required_values`` get a folder even if they have no rows.
    """
    fs = HadoopFileSystem(df.sparkSession, root)
    staging_path = new_staging_path(root)
    df.write.partitionBy(column).parquet(staging_path)
    for value in required_values:
        fs.make_folder(f"{staging_path}/{column}={value}")
    for folder in fs.matching(f"{staging_path}/{column}=*"):
        target = f"{root}/{column}={parse_partition_value(folder)}/{name}"
        if not fs.exists(target):
            fs.move(folder, target)
    fs.remove(staging_path)
