"""Streaming implementation of the velocity rule.

The watermark is the maximum event time minus the rule's allowed lateness. A window is emitted
once, when the watermark reaches its end; a late row still counts in any of its windows that
remain open.
"""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.keys import first_per_key
from tillwatch.functions.time import to_micros, micros_between
from tillwatch.operators.fraud_rules import with_detected_at
from tillwatch.operators.messages import decode_transactions, select_valid_rows
from tillwatch.operators.velocity import (
    ALERT_INPUT_COLUMNS,
    HAS_USER_AND_TIMESTAMP,
    VelocityRule,
    velocity_alerts,
)
from tillwatch.schemas import SILVER, empty, create_literal_df
from tillwatch.session import run_concurrently
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.folders import Sink
from tillwatch.sources.scratch import stored
from tillwatch.sources.versions import VersionedTable
from tillwatch.streaming.runner import MicroBatch, Schedule, start

logger = logging.getLogger(__name__)

# On arrival, ``late_rows`` had at least one window closed and ``dropped_rows`` had all closed.
LATE_REPORT_SCHEMA = {
    "batch_number": "bigint",
    "input_rows": "bigint",
    "late_rows": "bigint",
    "dropped_rows": "bigint",
}
_DEDUP_KEY = ("user_id", "transaction_id", "transaction_timestamp")
_NO_WATERMARK = -(2**62)


def start_velocity_detector(
    silver_df: DataFrame,
    alerts_sink: Sink,
    config: Schedule,
    rule: VelocityRule = VelocityRule(),
    late_report: Sink | None = None,
    max_clock_skew: timedelta | None = None,
    once_each: bool = False,
) -> StreamingQuery:
    """Append an alert in the Gold schema for each closed window that exceeds the threshold.

    Each row in an open window is stored once and unioned with the next batch. A streaming
    aggregation would keep every row in ten state entries, for all users, before it could apply
    the threshold.

    A single future timestamp can close every user's windows. With ``max_clock_skew``, a row
    further than that ahead of its ``ingested_at`` still counts but does not advance the watermark.

    With ``once_each``, rows are deduplicated by transaction ID, user and event time, so that
    resubmissions raise no alerts. The row with the lowest amount is kept.
    """
    state = _OpenWindowState(config.checkpoint)
    is_within_skew = "true"
    if max_clock_skew is not None:
        clock_skew = micros_between("ingested_at", "transaction_timestamp")
        is_within_skew = f"{clock_skew} <= {to_micros(max_clock_skew)}"
    first_window_end, last_window_end = (
        f"({rule.step} + {n}) * {to_micros(rule.slide)}" for n in (1, rule.steps)
    )

    def detect_alerts(batch: MicroBatch) -> None:
        buffered_df, prev_watermark = state.before(batch)
        max_event_time = (
            "max(unix_micros(transaction_timestamp)) FILTER (WHERE trusted)"
        )
        watermark, *row_counts = batch.rows.selectExpr(
            f"greatest({prev_watermark}, {max_event_time} - {to_micros(rule.allowed_lateness)})",
            "count(*)",
            f"count_if({first_window_end} <= {prev_watermark})",
            f"count_if({last_window_end} <= {prev_watermark})",
        ).first()
        logger.info("Batch %d: %d rows, %d late, %d dropped", batch.number, *row_counts)

        transactions_df = (
            batch.rows.drop("trusted")
            .filter(f"{last_window_end} > {prev_watermark}")
            .unionByName(buffered_df)
        )
        if once_each:
            transactions_df = first_per_key(
                transactions_df, _DEDUP_KEY, "amount NULLS LAST, source, location_city"
            )
        is_newly_closed = (
            f"unix_micros(window_end) BETWEEN {prev_watermark + 1} AND {watermark}"
        )
        open_window_df = transactions_df.filter(f"{last_window_end} > {watermark}")
        alerts_df = velocity_alerts(transactions_df, rule, size=row_counts[0]).filter(
            is_newly_closed
        )
        writes = [
            partial(alerts_sink.append, with_detected_at(alerts_df), batch.key),
            partial(state.keep, batch, open_window_df, watermark),
        ]
        if late_report is not None:
            report_df = create_literal_df(
                batch.spark, LATE_REPORT_SCHEMA, [(batch.number, *row_counts)]
            )
            writes.append(partial(late_report.append, report_df, batch.key))
        run_concurrently(batch.spark, writes)

    def process_batch(batch: MicroBatch) -> None:
        # The batch is read three times, which is costly if its rows are parsed from messages.
        with stored(batch.rows) if once_each else nullcontext(batch.rows) as batch_df:
            detect_alerts(replace(batch, rows=batch_df))

    input_df = silver_df.filter(HAS_USER_AND_TIMESTAMP).selectExpr(
        *ALERT_INPUT_COLUMNS, f"{is_within_skew} AS trusted"
    )
    return start(input_df, process_batch, config)


def migrate_watermark(
    spark: SparkSession, old_checkpoint: str, new_checkpoint: str
) -> None:
    """Copy the watermark so a new detector can replay Silver without emitting duplicate alerts.

    The new detector drops rows in closed windows as late and rebuilds open windows from Silver.
    """
    old_table = _OpenWindowState(old_checkpoint).table
    new_table = _OpenWindowState(new_checkpoint).table
    if old_table.exists(spark):
        new_table.replace(
            _empty_alert_inputs(spark), version=-1, notes=old_table.notes(spark)
        )


def decode_valid_transactions(messages_df: DataFrame) -> DataFrame:
    """Decode valid messages into detector input rows, so detection need not wait for Silver."""
    return select_valid_rows(
        decode_transactions(messages_df),
        *ALERT_INPUT_COLUMNS,
        "broker_ts AS ingested_at",
    )


class _OpenWindowState:
    """Open-window rows and the watermark, versioned by batch so a retry reads the same state.

    A run deletes the versions it wrote once no retry can need them. Its last two versions remain
    after it stops, and ``table.superseded`` lists them for external cleanup.
    """

    def __init__(self, checkpoint: str) -> None:
        self.table = VersionedTable(f"{checkpoint}/open_windows")
        self._written: set[int] = set()

    def before(self, batch: MicroBatch) -> tuple[DataFrame, int]:
        as_of = (batch.spark, batch.number)
        if not self.table.exists(*as_of):
            return _empty_alert_inputs(batch.spark), _NO_WATERMARK
        for path, version in self.table.superseded(*as_of).items():
            if version in self._written:
                HadoopFileSystem(batch.spark, path).remove(path)
                self._written.remove(version)
        return self.table.read(*as_of), self.table.notes(*as_of)["watermark"]

    def keep(self, batch: MicroBatch, df: DataFrame, watermark: int) -> None:
        if not self.table.has_version(batch.spark, batch.number):
            self.table.replace(df, batch.number, {"watermark": watermark})
            self._written.add(batch.number)


def _empty_alert_inputs(spark: SparkSession) -> DataFrame:
    return empty(spark, SILVER).selectExpr(*ALERT_INPUT_COLUMNS)
