"""The velocity rule: too many transactions by one user in a sliding event-time window.

Grouping by ``window(ts, size, slide)`` copies every row into each of its ten windows before the
shuffle. Instead, each row is shuffled once (twice near a block boundary) to a block of one user's
consecutive windows, and windows are built within the task. Hot user keys are spread across blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tillwatch.functions.money import TOTAL_TYPE, checked_cast_to_money
from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.functions.time import floor_div, period_index, period_start
from tillwatch.schemas import EVIDENCE_COLUMNS
from tillwatch.session import repartition_by_row_count

# Filter for rows that can be assigned to a per-user event-time window.
HAS_USER_AND_TIMESTAMP = "user_id IS NOT NULL AND transaction_timestamp IS NOT NULL"
# Columns required to build alerts.
ALERT_INPUT_COLUMNS = (
    "user_id",
    "transaction_timestamp",
    "transaction_id",
    "source",
    "location_city",
    "amount",
)

_WINDOW_LENGTHS_PER_BLOCK = 6


@dataclass(frozen=True)
class VelocityRule:
    """Alert on more than ``max_transactions`` in a ``window`` that starts every ``slide``.

    Windows are epoch-aligned and end-exclusive. In streaming, a window closes once event time has
    passed its end by ``allowed_lateness``.

    With ``evidence``, an alert lists every transaction in its window, which must fit in one row.
    Without it, the lists are null, rows are counted before the shuffle, and burst size is unlimited.
    """

    window: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=1)
    max_transactions: int = 5
    allowed_lateness: timedelta = timedelta(minutes=15)
    evidence: bool = True

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.window or self.window % self.slide:
            raise ValueError("The window must be a whole, positive number of slides")

    @property
    def steps(self) -> int:
        """The number of slides per window, which is also the number of windows containing a row."""
        return self.window // self.slide

    @property
    def step(self) -> str:
        """SQL expression for the index of the slide interval containing a transaction."""
        return period_index("transaction_timestamp", self.slide)


def velocity_alerts(
    silver: DataFrame, rule: VelocityRule = VelocityRule(), size: int = 0
) -> DataFrame:
    """Return one alert per user and window over the threshold, with evidence in event-time order.

    Windows overlap, so one short burst raises up to ten alerts. If the input row count is known,
    pass it as ``size`` to limit the rows per task.
    """
    events_df = with_columns(
        silver.filter(HAS_USER_AND_TIMESTAMP).selectExpr(*ALERT_INPUT_COLUMNS),
        step=rule.step,
    )
    windows_df = (
        _aggregate_windows_with_evidence(events_df, rule, size)
        if rule.evidence
        else _aggregate_window_totals(events_df, rule)
    )
    evidence_exprs = {
        name: (
            f"array_compact(seen.{column})"
            if rule.evidence
            else "CAST(NULL AS array<string>)"
        )
        for name, column in zip(
            EVIDENCE_COLUMNS, ("transaction_id", "source", "location_city")
        )
    }
    return windows_df.filter(f"n > {rule.max_transactions}").select(
        "user_id",
        *alias_columns(
            **_window_bounds(rule),
            txn_count="int(n)",
            total_amount=checked_cast_to_money("total"),
        ),
        *alias_columns(**evidence_exprs, alert_type="'velocity'"),
    )


def window_activity(
    silver: DataFrame, rule: VelocityRule = VelocityRule()
) -> DataFrame:
    """Aggregate count, total amount and distinct sources and cities per user and non-empty window.

    A task holds up to ten windows per input row, so this triggers an eager count to size the
    partitions.
    """

    def previous_step(column: str) -> str:
        return f"lag(step) OVER (PARTITION BY user_id, block, {column} ORDER BY step)"

    def count_distinct(column: str, prev_step_column: str) -> str:
        # Count each value only at its first occurrence in the window.
        return f"count_if({column} IS NOT NULL AND ({prev_step_column} IS NULL OR {prev_step_column} < start))"

    step_totals_df = (
        silver.filter(HAS_USER_AND_TIMESTAMP)
        .groupBy("user_id", "source", "location_city", *alias_columns(step=rule.step))
        .agg(*alias_columns(n="count(*)", total="sum(amount)"))
    )
    lagged_df = with_columns(
        _explode_to_blocks(step_totals_df, rule, silver.count()),
        source_seen=previous_step("source"),
        city_seen=previous_step("location_city"),
    )
    return (
        _explode_to_windows(lagged_df, rule)
        .groupBy("user_id", "block", "start")
        .agg(
            *alias_columns(
                **_window_bounds(rule),
                txn_count="sum(n)",
                total_amount=f"CAST(sum(total) AS {TOTAL_TYPE})",
                source_count=count_distinct("source", "source_seen"),
                city_count=count_distinct("location_city", "city_seen"),
            )
        )
        .drop("block", "start")
    )


def backtest_thresholds(
    silver: DataFrame,
    labels: DataFrame,
    rule: VelocityRule = VelocityRule(),
    max_threshold: int = 10,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for thresholds 1 to ``max_threshold``.

    ``labels`` has one ``is_fraud`` value per transaction ID. An ID is flagged if any window
    containing one of its rows exceeds the threshold.
    """
    events_df = silver.filter(HAS_USER_AND_TIMESTAMP).select(
        "transaction_id", "user_id", *alias_columns(step=rule.step)
    )
    # After grouping, even a hot user has at most one row per slide. Only windows starting on a
    # non-empty slide are needed, since a row's peak window can always be shifted to start on one.
    window_prefix = "PARTITION BY user_id ORDER BY step RANGE BETWEEN"
    max_offset = rule.steps - 1
    window_counts_df = with_columns(
        events_df.groupBy("user_id", "step").count(),
        held=f"sum(count) OVER ({window_prefix} CURRENT ROW AND {max_offset} FOLLOWING)",
    )
    peaks_df = with_columns(
        window_counts_df,
        peak=f"max(held) OVER ({window_prefix} {max_offset} PRECEDING AND CURRENT ROW)",
    )
    labeled_df = (
        events_df.join(labels, "transaction_id")
        .join(peaks_df, ["user_id", "step"])
        .groupBy("transaction_id", "is_fraud")
        .agg(*alias_columns(peak="max(peak)"))
    )
    confusion_matrices = ", ".join(
        f"""struct({threshold} AS threshold,
            count_if(is_fraud AND peak > {threshold}) AS true_positives,
            count_if(NOT is_fraud AND peak > {threshold}) AS false_positives,
            count_if(is_fraud AND peak <= {threshold}) AS false_negatives,
            count_if(NOT is_fraud AND peak <= {threshold}) AS true_negatives)"""
        for threshold in range(1, max_threshold + 1)
    )
    return with_columns(
        labeled_df.agg(
            *alias_columns(matrices=f"array({confusion_matrices})")
        ).selectExpr("inline(matrices)"),
        precision_share="try_divide(true_positives, true_positives + false_positives)",
        recall_share="try_divide(true_positives, true_positives + false_negatives)",
    )


def _aggregate_windows_with_evidence(
    df: DataFrame, rule: VelocityRule, size: int
) -> DataFrame:
    """Aggregate the count ``n``, amount ``total`` and evidence ``seen`` per candidate window."""
    evidence_expr = "collect_list(struct(transaction_timestamp, transaction_id, source, location_city))"
    step_totals_df = (
        _filter_candidate_blocks(df, rule, weight="1", size=size)
        .groupBy("user_id", "block", "step")
        .agg(
            *alias_columns(
                n="count(*)", total="sum(amount)", seen=f"sort_array({evidence_expr})"
            )
        )
    )
    sorted_evidence_expr = "flatten(sort_array(collect_list(struct(step, seen))).seen)"
    by_window = _explode_to_windows(step_totals_df, rule).groupBy(
        "user_id", "block", "start"
    )
    return by_window.agg(
        *alias_columns(n="sum(n)", total="sum(total)", seen=sorted_evidence_expr)
    )


def _aggregate_window_totals(df: DataFrame, rule: VelocityRule) -> DataFrame:
    """Aggregate ``n`` and ``total`` per candidate window without collecting evidence."""
    step_totals_df = df.groupBy("user_id", "step").agg(
        *alias_columns(n="count(*)", total="sum(amount)")
    )
    windows_df = _explode_to_windows(
        _filter_candidate_blocks(step_totals_df, rule, weight="n"), rule
    )
    return windows_df.groupBy("user_id", "block", "start").agg(
        *alias_columns(n="sum(n)", total="sum(total)")
    )


def _filter_candidate_blocks(
    df: DataFrame, rule: VelocityRule, weight: str, size: int = 0
) -> DataFrame:
    """Keep only blocks with enough transactions to raise an alert, which prunes most blocks."""
    block_count_expr = f"sum({weight}) OVER (PARTITION BY user_id, block)"
    return with_columns(
        _explode_to_blocks(df, rule, size), held=block_count_expr
    ).filter(f"held > {rule.max_transactions}")


def _explode_to_blocks(df: DataFrame, rule: VelocityRule, size: int = 0) -> DataFrame:
    """Shuffle rows to the blocks where their windows start. ``size`` is the row count, if known."""
    steps_per_block = _WINDOW_LENGTHS_PER_BLOCK * rule.steps
    first_block = floor_div(f"step - {rule.steps - 1}", steps_per_block)
    last_block = floor_div("step", steps_per_block)
    exploded_df = df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    return repartition_by_row_count(exploded_df, size, "user_id", "block")


def _explode_to_windows(df: DataFrame, rule: VelocityRule) -> DataFrame:
    """Explode each row into the windows that contain it and start in its block."""
    steps_per_block = _WINDOW_LENGTHS_PER_BLOCK * rule.steps
    first_start = f"greatest(step - {rule.steps - 1}, block * {steps_per_block})"
    last_start = f"least(step, block * {steps_per_block} + {steps_per_block - 1})"
    return df.selectExpr(
        "*", f"explode(sequence({first_start}, {last_start})) AS start"
    )


def _window_bounds(rule: VelocityRule) -> dict[str, str]:
    return {
        "window_start": period_start("start", rule.slide),
        "window_end": period_start(f"start + {rule.steps}", rule.slide),
    }
