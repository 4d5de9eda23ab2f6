"""Replay historical data through a streaming job to bootstrap its state or test a rule."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.sql import with_columns
from tillwatch.sources.files import HadoopFileSystem, parse_partition_value
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.scratch import create_scratch_folder


def build_time_bucket_expr(df: DataFrame, time_column: str, parts: int = 3) -> str:
    """Build a SQL expression that assigns rows to consecutive buckets of ``time_column``.

    Equal timestamps share a bucket, and buckets hold roughly equal numbers of distinct timestamps.
    """
    quantiles = ", ".join(str(part / parts) for part in range(1, parts))
    timestamps_df = df.selectExpr(f"unix_micros({time_column}) AS at").distinct()
    (boundaries,) = timestamps_df.selectExpr(
        f"percentile_approx(at, array({quantiles}))"
    ).first()
    return " + ".join(
        [
            "0",
            *(
                f"int(unix_micros({time_column}) > {boundary})"
                for boundary in boundaries or ()
            ),
        ]
    )


def replay_batches(
    df: DataFrame, batch_expr: str, input_folder: ParquetFolder
) -> Iterator[str]:
    """Publish rows to ``input_folder`` one ``batch_expr`` value at a time, yielding each value."""
    staging = f"{input_folder.path}/_pending/rows"
    with_columns(df, batch=batch_expr).write.partitionBy("batch").parquet(staging)
    files = HadoopFileSystem(df.sparkSession, staging)
    for folder in sorted(
        files.matching(f"{staging}/batch=*"), key=lambda path: (len(path), path)
    ):
        files.move(folder, f"{input_folder.path}/batch={parse_partition_value(folder)}")
        yield parse_partition_value(folder)


def replay(
    df: DataFrame, batch_expr: str, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Run a job once per value of ``batch_expr`` (a date or a count), in ascending order.

    The job must drain its input and stop after each batch, then resume from its checkpoint for the
    next. If ``df`` is empty, the job still receives one empty batch.
    """
    spark = df.sparkSession
    input_folder = ParquetFolder(create_scratch_folder(spark, "replay"))
    has_batches = False
    for _ in replay_batches(df, batch_expr, input_folder):
        start_job(input_folder.read_stream(spark, dict(df.dtypes))).awaitTermination()
        has_batches = True
    if not has_batches:
        input_folder.append(df)
        start_job(input_folder.read_stream(spark, dict(df.dtypes))).awaitTermination()
