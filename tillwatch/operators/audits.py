"""Audits for missing, invalid and late records that the streaming jobs silently skip."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.functions.time import (
    HOUR,
    SECOND,
    elapsed_time,
    floor_div,
    to_micros,
    micros_between,
    period_index,
    utc_day,
)
from tillwatch.operators.messages import INVALID_REASONS
from tillwatch.operators.velocity import VelocityRule
from tillwatch.sources.scratch import prepare_for_skew_join

# A healthy detector alerts within its allowed lateness plus one five-minute batch.
DETECTION_SLA = VelocityRule.allowed_lateness + timedelta(minutes=5)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def find_offset_gaps(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Return one row per range of missing offsets within a topic partition.

    A broker partition is too large for a single task, so consecutive offsets are compared within
    fixed-size blocks first, and then across block boundaries.
    """
    records = messages.select(
        "topic",
        "partition_no",
        *alias_columns(block=floor_div("offset_no", block_size)),
        *alias_columns(
            low="offset_no", high="offset_no", low_ts="broker_ts", high_ts="broker_ts"
        ),
    )
    blocks = records.groupBy("topic", "partition_no", "block").agg(
        *alias_columns(
            low="min(low)",
            high="max(high)",
            low_ts="min_by(low_ts, low)",
            high_ts="max_by(high_ts, high)",
        )
    )
    intra_block_gaps = _find_range_gaps(records, "topic, partition_no, block")
    return intra_block_gaps.union(_find_range_gaps(blocks, "topic, partition_no"))


def _find_range_gaps(ranges: DataFrame, partition_by: str) -> DataFrame:
    over_clause = f"OVER (PARTITION BY {partition_by} ORDER BY low)"
    return ranges.selectExpr(
        "topic",
        "partition_no",
        f"lag(high) {over_clause} + 1 AS first_missing",
        "low - 1 AS last_missing",
        f"low - lag(high) {over_clause} - 1 AS missing_count",
        f"lag(high_ts) {over_clause} AS before_ts",
        "low_ts AS after_ts",
    ).filter("missing_count > 0")


def count_late_arrivals(
    silver: DataFrame,
    allowed_lateness: timedelta = VelocityRule.allowed_lateness,
    max_clock_skew: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count late and future-dated rows per ingestion date and source.

    A row is late if its event time is more than ``allowed_lateness`` behind the maximum event time
    of all earlier batches. Rows more than ``max_clock_skew`` ahead of their ingestion time are
    future-dated and do not advance that maximum.
    """
    clock_skew = micros_between("ingested_at", "transaction_timestamp")
    events = with_columns(
        silver.filter("transaction_timestamp IS NOT NULL"),
        ahead=f"{clock_skew} > {to_micros(max_clock_skew)}",
    )
    lateness = micros_between("transaction_timestamp", "newest_before")
    return (
        events.join(
            prepare_for_skew_join(_max_event_time_before_batch(events)), "ingested_at"
        )
        .groupBy(*alias_columns(ingested_date=utc_day("ingested_at")), "source")
        .agg(
            *alias_columns(
                row_count="count(*)",
                late_rows=f"count_if({lateness} > {to_micros(allowed_lateness)})",
                ahead_rows="count_if(ahead)",
                max_delay_seconds=f"max({elapsed_time('transaction_timestamp', 'ingested_at')})",
            )
        )
    )


def _max_event_time_before_batch(events: DataFrame) -> DataFrame:
    """Return, for each batch, the maximum event time across all earlier batches.

    The running maximum is computed in two stages: within each hour, then over one row per hour.
    """
    batches = events.groupBy(
        "ingested_at", *alias_columns(hour=period_index("ingested_at", HOUR))
    ).agg(*alias_columns(newest="max(transaction_timestamp) FILTER (WHERE NOT ahead)"))
    hours = batches.groupBy("hour").agg(
        *alias_columns(
            earlier_hours=f"max(max(newest)) OVER (ORDER BY hour {_PRECEDING_ROWS_FRAME})"
        )
    )
    same_hour_max = f"max(newest) OVER (PARTITION BY hour ORDER BY ingested_at {_PRECEDING_ROWS_FRAME})"
    return batches.join(hours, "hour").selectExpr(
        "ingested_at", f"greatest(earlier_hours, {same_hour_max}) AS newest_before"
    )


def count_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Count invalid decoded records by reason for each arrival date and topic."""
    reason_counts = {
        reason: f"count_if(reason = '{reason}')" for reason in INVALID_REASONS
    }
    grouped = decoded.groupBy(
        *alias_columns(arrival_date=utc_day("broker_ts")), "topic"
    )
    return grouped.agg(
        *alias_columns(
            record_count="count(*)", unsound_count="count(reason)", **reason_counts
        )
    )


def summarize_detection_delays(
    gold: DataFrame, sla: timedelta = DETECTION_SLA
) -> DataFrame:
    """Summarize the delay from window end to detection, per detection date and alert type."""
    delays = with_columns(
        gold, delay=micros_between("window_end", "detected_at")
    ).dropna(subset="delay")
    return delays.groupBy(
        *alias_columns(alert_date=utc_day("detected_at")), "alert_type"
    ).agg(
        *alias_columns(
            alert_count="count(*)",
            over_budget=f"count_if(delay > {to_micros(sla)})",
            avg_delay_seconds=f"avg(delay) / {to_micros(SECOND)}",
            max_delay_seconds=f"max(delay) / {to_micros(SECOND)}",
        )
    )
