"""Helpers for starting streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.folders import Sink


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings. ``drain`` processes all available data and then stops."""

    checkpoint: str
    drain: bool = False
    interval: str = "5 minutes"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its idempotency ``key`` is stable across retries and unique across queries."""

    rows: DataFrame
    number: int
    key: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession


def start(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    config: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query. ``process_batch`` must be idempotent."""

    def foreach_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id:09d}"))

    trigger = (
        {"availableNow": True} if config.drain else {"processingTime": config.interval}
    )
    return (
        stream_df.writeStream.foreachBatch(foreach_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_appending(
    stream_df: DataFrame, sink: Sink, config: Schedule
) -> StreamingQuery:
    """Append every row of a stream to a sink."""

    def process_batch(batch: MicroBatch) -> None:
        if not sink.append(batch.rows, batch.key):
            # A retried batch must still run, or a stateful stream would not commit its state.
            batch.rows.write.format("noop").mode("append").save()

    return start(stream_df, process_batch, config)
