"""Streaming ingestion jobs for the gateway and the Bronze, Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.cipher import TokenKey
from tillwatch.functions.sql import with_columns
from tillwatch.plans.ingestion import ingest_requests, write_gold, write_silver
from tillwatch.plans.silver import to_bronze
from tillwatch.sources.folders import Sink
from tillwatch.streaming.runner import MicroBatch, Schedule, start, start_appending


def start_gateway(
    requests_df: DataFrame,
    token_key: TokenKey,
    topics: Sink,
    quarantine: Sink,
    schedule: Schedule,
) -> StreamingQuery:
    """Validate and tokenize incoming requests, and publish the valid ones to their topics."""

    def process_batch(batch: MicroBatch) -> None:
        ingest_requests(batch.rows, token_key, topics, quarantine, batch.key)

    return start(requests_df, process_batch, schedule)


def start_bronze_writer(
    messages: DataFrame, bronze: Sink, schedule: Schedule
) -> StreamingQuery:
    """Archive raw transaction records so Silver can be rebuilt after topic retention expires."""
    return start_appending(to_bronze(messages), bronze, schedule)


def start_silver_writer(
    messages: DataFrame, silver: Sink, quarantine: Sink, schedule: Schedule
) -> StreamingQuery:
    """Normalize transaction messages into Silver, with the batch timestamp as ``ingested_at``."""

    def process_batch(batch: MicroBatch) -> None:
        write_silver(batch.rows, silver, quarantine, batch.key)

    return start(
        with_columns(messages, ingested_at="current_timestamp()"),
        process_batch,
        schedule,
    )


def start_gold_writer(
    messages: DataFrame, gold: Sink, quarantine: Sink, schedule: Schedule
) -> StreamingQuery:
    """Write alert messages to the Gold table for reporting."""

    def process_batch(batch: MicroBatch) -> None:
        write_gold(batch.rows, gold, quarantine, batch.key)

    return start(messages, process_batch, schedule)
