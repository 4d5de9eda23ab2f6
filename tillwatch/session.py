"""Spark session settings, and small helpers for running jobs on a session."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

# These settings only affect performance, never results.
STATIC_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each micro-batch reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile methods above this size, and the payload rules generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The default INT96 timestamps carry no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of users, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Target number of rows per task for in-memory sorts and aggregations.
TASK_ROWS_SETTING = "spark.tillwatch.taskRows"
DEFAULT_TASK_ROWS = 200_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
# Per-session stack of the settings saved by active ``sized_shuffles`` blocks, oldest first.
_saved_settings: dict[SparkSession, list[dict[str, str]]] = {}
_settings_lock = threading.Lock()


def build_session(
    name: str = "tillwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, applying any ``SQL_DEFAULTS`` not set by the caller or cluster."""
    builder = SparkSession.builder.appName(name).config(
        map={**STATIC_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for setting, value in SQL_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


def is_broadcastable(df: DataFrame, fraction: float = 1.0) -> bool:
    """Check whether the plan's size estimate is within ``fraction`` of the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= fraction * threshold
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition for expensive per-row work if the input would use fewer than half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores // 2 else df


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks needed to process ``size`` rows within the per-task target."""
    return max(math.ceil(size / get_rows_per_task(spark)), 1)


def repartition_by_row_count(
    df: DataFrame, size: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``size``.

    Spark sizes partitions by compressed shuffle bytes, up to a fixed count. That underestimates
    tasks that explode rows or sort them repeatedly, so Spark only picks the count for small inputs.
    """
    spark = df.sparkSession
    task_count = get_task_count(spark, size)
    if task_count == 1:
        return df.repartition(*keys)
    return df.repartition(max(task_count, spark.sparkContext.defaultParallelism), *keys)


@contextmanager
def sized_shuffles(spark: SparkSession, size: int) -> Iterator[None]:
    """Ensure that each shuffle run inside the block has enough partitions for about ``size`` rows.

    Unlike :func:`repartition_by_row_count`, this still allows map-side aggregation of hot keys and
    skew join splitting. The settings are session-wide, so they also affect other threads. They are
    restored when the session's last active block exits.
    """
    task_count = get_task_count(spark, size)
    with _settings_lock:
        previous_settings = {
            setting: spark.conf.get(setting)
            for setting in (_SHUFFLE_PARTITIONS_SETTING, _COALESCE_PARTITIONS_SETTING)
        }
        if task_count > int(previous_settings[_SHUFFLE_PARTITIONS_SETTING]):
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, str(task_count))
            spark.conf.set(_COALESCE_PARTITIONS_SETTING, "false")
        _saved_settings.setdefault(spark, []).append(previous_settings)
    try:
        yield
    finally:
        with _settings_lock:
            previous_settings = _saved_settings[spark].pop()
            if not _saved_settings[spark]:
                del _saved_settings[spark]
                for setting, value in previous_settings.items():
                    spark.conf.set(setting, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
