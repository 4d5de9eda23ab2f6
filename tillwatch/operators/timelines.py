"""Per-key window calculations that tolerate skew, such as one key holding a third of the table.

A window partitioned by user sends all of a user's rows to one task. That is the cheapest plan
for typical users, with one shuffle for any number of columns, but it does not scale to a pooled
account. :func:`apply_over_timelines` detects hot keys and runs the same calculation on them in time
slices, each seeded with an aggregate of the preceding slices. The results are identical.

Every window frame here starts at the beginning of its partition, so the cost is linear. Spark
re-aggregates a sliding frame for each row, which is quadratic for a dense timeline.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from tillwatch.functions.sql import with_columns, is_in, alias_columns
from tillwatch.functions.time import MINUTE, floor_div, to_micros
from tillwatch.session import (
    repartition_by_row_count,
    sized_shuffles,
    get_rows_per_task,
)
from tillwatch.sources.scratch import materialize

# A key with at most this many rows is not considered hot.
HOT_KEY_ROWS_CONF = "spark.tillwatch.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Above this many hot keys, slice all keys instead of listing the hot ones in a filter.
MAX_LISTED_KEYS = 10_000
# Maximum number of a hot key's duplicate rows that one collapsed row can represent.
MAX_COPIES = 100_000

_STRICTLY_EARLIER_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class _RunningAggregate:
    """A ``sum``, ``min`` or ``max`` of named expressions over an expanding window frame."""

    function: str
    values: dict[str, str]
    frame: str
    by: Sequence[str] = ()
    direction: str = "ASC"
    ties: Sequence[str] = ()

    def windows(
        self, partition_columns: Sequence[str], time_column: str = "_at"
    ) -> dict[str, str]:
        order_by = ", ".join([f"{time_column} {self.direction}", *self.ties])
        window = f"PARTITION BY {', '.join([*partition_columns, *self.by])} ORDER BY {order_by} {self.frame}"
        return {
            name: f"{self.function}({name}) OVER ({window})" for name in self.values
        }


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by the bigint ``_at`` within each key. Each method adds the named columns.

    Call :meth:`settled` before referencing a column added by an earlier method.
    """

    rows: DataFrame
    keys: Sequence[str]

    def earlier_totals(self, by: Sequence[str] = (), **measures: str) -> Timeline:
        """Sum each measure over strictly earlier rows with the same ``by`` values; null if none."""
        return self._add(
            _RunningAggregate("sum", measures, _STRICTLY_EARLIER_FRAME, by)
        )

    def greatest_before(self, ties: Sequence[str] = (), **values: str) -> Timeline:
        """Compute each value's maximum over the preceding rows, ordered by time and then ``ties``.

        Passing a struct of the time and ``ties`` therefore yields the previous row.
        """
        return self._add(
            _RunningAggregate("max", values, _PRECEDING_ROWS_FRAME, ties=ties)
        )

    def trailing_totals(self, span: int, **measures: str) -> Timeline:
        """Sum each measure over the trailing window from ``_at - span`` to ``_at``, inclusive."""
        return self._totals_until(f"_at + {span + 1}", measures)

    def trailing_distinct(self, span: int, column: str, name: str) -> Timeline:
        """Count a column's distinct non-null values over the :meth:`trailing_totals` window.

        Each row is counted until it leaves the window or the same value occurs again.
        """
        with_next = self._add(
            _RunningAggregate(
                "min", {"_next": "_at"}, _PRECEDING_ROWS_FRAME, [column], "DESC"
            )
        )
        expires_at = f"least(_at + {span + 1}, _next)"
        with_counts = with_next.settled()._totals_until(
            expires_at, {name: f"int({column} IS NOT NULL)"}
        )
        return replace(with_counts, rows=with_counts.rows.drop("_next"))

    def settled(self) -> Timeline:
        """Make the columns added so far available to subsequent method calls."""
        return self

    def _add(self, step: _RunningAggregate) -> Timeline:
        rows = with_columns(
            with_columns(self.rows, **step.values), **step.windows(self.keys)
        )
        return replace(self, rows=rows)

    def _totals_until(self, expires_at: str, measures: dict[str, str]) -> Timeline:
        """Compute running sums that add each row at ``_at`` and retract it at ``expires_at``."""
        signed_df = self.rows.selectExpr("*", "explode(array(1, -1)) AS _sign")
        events = replace(
            self, rows=with_columns(signed_df, _at=f"IF(_sign = 1, _at, {expires_at})")
        )
        signed_measures = {
            name: f"({measure}) * _sign" for name, measure in measures.items()
        }
        totals = events._add(
            _RunningAggregate("sum", signed_measures, _CUMULATIVE_FRAME)
        ).rows
        return replace(self, rows=totals.filter("_sign = 1").drop("_sign"))


@dataclass(frozen=True)
class _SlicedTimeline(Timeline):
    """A time-sliced timeline for hot keys. Steps are deferred so that they share one shuffle.

    Seeds and ``retractions`` are unioned in as extra rows, with values only for their own step.
    """

    width: int
    size: int
    steps: tuple[_RunningAggregate, ...] = ()
    retractions: tuple[DataFrame, ...] = ()

    def settled(self) -> Timeline:
        return _SlicedTimeline(
            materialize(self.result()), self.keys, self.width, self.size
        )

    def result(self) -> DataFrame:
        events = with_columns(
            _union_rows(self.rows, *self.retractions),
            _slice=floor_div("_at", self.width),
        )
        window_specs = dict.fromkeys(
            (tuple(step.by), step.direction) for step in self.steps
        )
        row_count = self.size * (1 + len(self.retractions))
        with sized_shuffles(events.sparkSession, row_count):
            seeds = [self._seeds(events, *spec) for spec in window_specs]
            seeded_df = (
                _union_rows(events, materialize(_union_rows(*seeds)))
                if seeds
                else events
            )
        rows = repartition_by_row_count(seeded_df, row_count, *self.keys, "_slice")
        for step in self.steps:
            rows = with_columns(rows, **step.windows([*self.keys, "_slice"]))
        return rows.filter("_copies IS NOT NULL").drop("_slice")

    def _add(self, step: _RunningAggregate) -> Timeline:
        if step.function == "sum":
            values = {
                name: f"({value}) * _copies" for name, value in step.values.items()
            }
        else:
            values, step = step.values, replace(step, ties=[*step.ties, "_part"])
        return replace(
            self, rows=with_columns(self.rows, **values), steps=(*self.steps, step)
        )

    def _totals_until(self, expires_at: str, measures: dict[str, str]) -> Timeline:
        negated_measures = {
            name: f"({measure}) * -_copies" for name, measure in measures.items()
        }
        retractions_df = self.rows.select(
            *self.keys, *alias_columns(_at=expires_at, **negated_measures)
        )
        with_totals = self._add(_RunningAggregate("sum", measures, _CUMULATIVE_FRAME))
        return replace(with_totals, retractions=(*self.retractions, retractions_df))

    def _seeds(
        self, events: DataFrame, by: tuple[str, ...], direction: str
    ) -> DataFrame:
        """Build one seed row per slice that sorts first and aggregates all preceding slices."""
        slice_aggs, running_aggs = {}, {}
        for step in self.steps:
            if (tuple(step.by), step.direction) == (by, direction):
                slice_aggs |= {name: f"{step.function}({name})" for name in step.values}
                cross_slice_step = replace(step, frame=_PRECEDING_ROWS_FRAME, ties=())
                running_aggs |= cross_slice_step.windows(self.keys, "_slice")
        slices = events.groupBy(*self.keys, *by, "_slice").agg(
            *alias_columns(**slice_aggs)
        )
        seed_offset = -1 if direction == "ASC" else self.width
        return with_columns(
            slices, **running_aggs, _at=f"_slice * {self.width} + {seed_offset}"
        )


def _union_rows(rows: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        rows = rows.unionByName(other_df, allowMissingColumns=True)
    return rows


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    at: str,
    transform: Callable[[Timeline], Timeline],
    slice_width: int = to_micros(MINUTE),
) -> DataFrame:
    """Add the columns that ``transform`` computes over each key's timeline.

    ``at`` must be a non-null bigint expression. Rows are counted eagerly per key to detect
    hot keys.
    """

    def compute_unsliced(regular: DataFrame) -> DataFrame:
        return transform(Timeline(with_columns(regular, _at=at), keys)).rows.drop("_at")

    def compute_sliced(busy: DataFrame, size: int) -> DataFrame:
        with sized_shuffles(busy.sparkSession, size):
            collapsed_df = with_columns(materialize(_collapse_duplicates(busy)), _at=at)
        timeline = transform(_SlicedTimeline(collapsed_df, keys, slice_width, size))
        return _expand_duplicates(timeline.result(), size).drop("_at")

    return apply_with_skew_handling(rows, keys, compute_unsliced, compute_sliced)


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    regular: Callable[[DataFrame], DataFrame],
    busy: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Run one calculation with separate plans for regular and hot keys, and union the results.

    Rows are counted eagerly per key to detect hot keys. ``regular`` receives the regular keys'
    rows, repartitioned by key into partitions of bounded size. ``busy`` receives the hot keys'
    rows and their count, and must distribute each key across tasks.
    """
    is_hot_key, regular_row_count, hot_row_count = _detect_hot_keys(rows, keys)
    if is_hot_key is None:
        return regular(repartition_by_row_count(rows, regular_row_count, *keys))
    regular_df = regular(
        repartition_by_row_count(
            rows.filter(f"NOT {is_hot_key}"), regular_row_count, *keys
        )
    )
    return regular_df.unionByName(busy(rows.filter(is_hot_key), hot_row_count))


def _detect_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[str | None, int, int]:
    """Detect keys with more than one task's share of the rows.

    Returns a predicate matching those keys (None if there are none), the number of non-matching
    rows and the number of matching rows.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = rows.groupBy(*alias_columns(key=key_hash)).agg(
        *alias_columns(size="count(*)")
    )
    # Group keys with at most min_rows rows under a null key, so the same job also gives the total.
    grouped_counts = key_counts.groupBy(
        *alias_columns(key=f"IF(size > {min_rows}, key, NULL)")
    ).sum("size")
    top_counts = grouped_counts.orderBy(desc("sum(size)")).take(MAX_LISTED_KEYS + 2)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    is_complete = len(top_counts) < MAX_LISTED_KEYS + 2
    total_rows = sum(size for _, size in top_counts) if is_complete else rows.count()
    threshold = min(total_rows // num_partitions, get_rows_per_task(rows.sparkSession))
    hot_keys = {
        key: size for key, size in top_counts if key is not None and size > threshold
    }
    if len(hot_keys) > MAX_LISTED_KEYS:
        return "true", 0, total_rows
    hot_row_count = sum(hot_keys.values())
    return (
        f"({is_in(key_hash, hot_keys)})" if hot_keys else None,
        total_rows - hot_row_count,
        hot_row_count,
    )


def _collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse duplicate rows into a few rows weighted by ``_copies``.

    The first occurrence stays separate because it is the only one not preceded by an identical row.
    """
    duplicate_counts = rows.groupBy(*rows.columns).agg(
        *alias_columns(_rest="count(*) - 1")
    )
    chunks = duplicate_counts.selectExpr(
        "*", f"explode(sequence(0, ceil(_rest / {MAX_COPIES}))) AS _part"
    )
    chunk_size = (
        f"IF(_part = 0, 1, least({MAX_COPIES}, _rest - (_part - 1) * {MAX_COPIES}))"
    )
    return with_columns(chunks, _copies=f"int({chunk_size})").drop("_rest")


def _expand_duplicates(rows: DataFrame, size: int) -> DataFrame:
    repartitioned_df = repartition_by_row_count(rows, size, xxhash64(*rows.columns))
    exploded_df = repartitioned_df.selectExpr(
        "*", "explode(array_repeat(0, _copies)) AS _copy"
    )
    return exploded_df.drop("_part", "_copies", "_copy")
