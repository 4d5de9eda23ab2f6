"""Helpers for tasks to write formats that Spark does not support to a folder shared by executors.

Each task attempt writes under a unique name, and only the names committed to the folder's manifest
are valid. A failed or speculative attempt can leave orphan files but cannot corrupt the output.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import HadoopFileSystem


class SharedFolder(NamedTuple):
    """An executor-side handle to a folder on a shared mount or any filesystem PyArrow supports."""

    uri: str

    def create(self, name: str) -> pa.NativeFile:
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        return filesystem.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading, using a memory map if mounted and range reads otherwise."""
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            return pa.memory_map(f"{path}/{name}")
        return filesystem.open_input_file(f"{path}/{name}")


def get_shared_folder(spark: SparkSession, folder: str) -> SharedFolder:
    return SharedFolder(HadoopFileSystem(spark, folder).uri(folder))


def create_shared_folder(spark: SparkSession, folder: str) -> SharedFolder:
    """Create an output folder, raising ``FileExistsError`` if it already has a manifest."""
    filesystem = HadoopFileSystem(spark, folder)
    if filesystem.exists(_manifest_path(folder)):
        raise FileExistsError(f"{folder} has been written before")
    filesystem.make_folder(folder)
    return get_shared_folder(spark, folder)


def make_attempt_name(partition_id: int) -> str:
    return f"part-{partition_id:05d}-{uuid.uuid4().hex}"


def write_manifest(manifest_df: DataFrame, folder: str) -> None:
    manifest_df.write.parquet(_manifest_path(folder))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of committed files into as many partitions as it has entries."""
    manifest_df = spark.read.parquet(_manifest_path(folder))
    return manifest_df.repartitionByRange(max(manifest_df.count(), 1), "name")


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest"
