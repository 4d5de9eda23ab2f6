"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_broadcastable
from tillwatch.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = HadoopFileSystem(spark, root).make_temporary_folder(
        root, f"tillwatch-{purpose}"
    )
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit so long-running streams don't accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            HadoopFileSystem(spark, folder).remove(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared scratch folder and read them back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows once for reuse inside the block, without caching them on executors."""
    with scratch_scope(rows.sparkSession):
        yield materialize(rows)


def prepare_for_skew_join(aggregate_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on a potentially skewed key.

    Broadcastable aggregates are returned unchanged. Others are materialized, because Spark splits
    a skewed join only between plain shuffles, not when one side has a pending aggregation.
    """
    return aggregate_df if is_broadcastable(aggregate_df) else materialize(aggregate_df)
