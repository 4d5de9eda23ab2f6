"""The seven alerting rules that monitor platform health.

Each rule derives data points from metric samples and checks them against a breach condition. A run
of consecutive breaches ends at a non-breaching point or a scrape gap. The alert fires once the run
has lasted for the rule's ``hold`` duration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tillwatch.functions.sql import literal, lookup, alias_columns
from tillwatch.functions.time import DAY, HOUR, SECOND, to_micros, micros_between
from tillwatch.operators.metrics import (
    error_shares,
    select_finite_samples,
    has_label,
    latency_quantiles,
)
from tillwatch.operators.timelines import Timeline, apply_over_timelines
from tillwatch.session import is_broadcastable
from tillwatch.sources.scratch import materialize

# Alert thresholds. A value above its threshold is a breach.
MAX_ERROR_SHARE = 0.05
MAX_P95_SECONDS = 2
MAX_WRITER_LAG_SECONDS = 600
MAX_DISK_USAGE = 0.85
MAX_MAINTENANCE_AGE = 2 * DAY

MAX_SCRAPE_GAP = timedelta(minutes=5)


@dataclass(frozen=True)
class HealthRule:
    """An alerting rule over metric samples.

    ``measure`` transforms samples into rows keyed by ``series`` and ``ts``, and ``breach`` is the
    SQL predicate evaluated on each row.
    """

    alert: str
    severity: str
    hold: timedelta
    measure: Callable[[DataFrame], DataFrame]
    breach: str


@dataclass(frozen=True)
class Gauge:
    """A measure that selects one metric's ``value``, optionally filtered by a label pair."""

    metric: str
    label: str | None = None

    def __call__(self, samples: DataFrame) -> DataFrame:
        return select_finite_samples(samples, self.metric).filter(
            _label_filter(self.label)
        )


def make_multi_gauge_measure(
    label: str | None = None, **metrics: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a measure that pivots metrics into columns, dropping scrapes that lack any of them."""

    def measure(samples: DataFrame) -> DataFrame:
        pivot_exprs = {
            name: f"max(value) FILTER (WHERE metric = {literal(metric)})"
            for name, metric in metrics.items()
        }
        gauge_samples = select_finite_samples(samples, *metrics.values()).filter(
            _label_filter(label)
        )
        return (
            gauge_samples.groupBy("series", "ts")
            .agg(*alias_columns(**pivot_exprs))
            .dropna(subset=list(metrics))
        )

    return measure


def _label_filter(label: str | None) -> str:
    return has_label(label) if label else "true"


ERROR_RATE = HealthRule(
    "HighIngestionErrorRate",
    "warning",
    timedelta(minutes=5),
    error_shares,
    f"error_share > {MAX_ERROR_SHARE}",
)
LATENCY = HealthRule(
    "IngestionLatencyHigh",
    "warning",
    timedelta(minutes=10),
    latency_quantiles,
    f"seconds > {MAX_P95_SECONDS}",
)
WRITER_LAG = HealthRule(
    "SilverWriterLag",
    "critical",
    timedelta(minutes=15),
    Gauge("silver_writer_lag_seconds"),
    f"value > {MAX_WRITER_LAG_SECONDS}",
)
DETECTOR_DOWN = HealthRule(
    "FraudDetectionDown",
    "critical",
    timedelta(minutes=5),
    Gauge("up", "job=fraud-detection"),
    "value = 0",
)
BROKER_DISK = HealthRule(
    "BrokerDiskUsageHigh",
    "warning",
    timedelta(minutes=30),
    make_multi_gauge_measure(
        "mountpoint=/var/lib/broker",
        size="node_filesystem_size_bytes",
        free="node_filesystem_free_bytes",
    ),
    f"try_divide(size - free, size) > {MAX_DISK_USAGE}",
)
OBJECT_STORE_DISK = HealthRule(
    "ObjectStoreDiskUsageHigh",
    "warning",
    timedelta(minutes=30),
    make_multi_gauge_measure(
        used="disk_storage_used_bytes", total="disk_storage_total_bytes"
    ),
    f"try_divide(used, total) > {MAX_DISK_USAGE}",
)
STALE_MAINTENANCE = HealthRule(
    "MaintenanceFailure",
    "critical",
    timedelta(hours=1),
    Gauge("maintenance_last_success_timestamp"),
    f"value < (unix_micros(ts) - {to_micros(MAX_MAINTENANCE_AGE)}) / {to_micros(SECOND)}",
)
RULES = (
    ERROR_RATE,
    LATENCY,
    WRITER_LAG,
    DETECTOR_DOWN,
    BROKER_DISK,
    OBJECT_STORE_DISK,
    STALE_MAINTENANCE,
)
CRITICAL_RULES = tuple(rule for rule in RULES if rule.severity == "critical")


def evaluate_rules(samples: DataFrame, rules: Sequence[HealthRule]) -> DataFrame:
    """Evaluate each rule, returning ``alert``, ``series``, ``ts`` and ``breach`` per data point.

    Single-gauge rules share one scan.
    """

    def build_result_expr(rule: HealthRule) -> str:
        return (
            f"struct({literal(rule.alert)} AS alert, ({rule.breach}) IS TRUE AS breach)"
        )

    def build_gauge_result_expr(rule: HealthRule) -> str:
        matches_gauge = f"metric = {literal(rule.measure.metric)} AND {_label_filter(rule.measure.label)}"
        return f"IF({matches_gauge}, {build_result_expr(rule)}, NULL)"

    gauge_rules = [rule for rule in rules if isinstance(rule.measure, Gauge)]
    points = [
        rule.measure(samples).selectExpr(
            "series", "ts", f"{build_result_expr(rule)} AS verdict"
        )
        for rule in rules
        if rule not in gauge_rules
    ]
    if gauge_rules:
        gauge_samples = select_finite_samples(
            samples, *(rule.measure.metric for rule in gauge_rules)
        )
        results_expr = f"explode(array({', '.join(map(build_gauge_result_expr, gauge_rules))})) AS verdict"
        points.append(
            gauge_samples.selectExpr("series", "ts", results_expr).filter(
                "verdict IS NOT NULL"
            )
        )
    return reduce(DataFrame.union, points).select(
        "verdict.alert", "series", "ts", "verdict.breach"
    )


def with_pending_since(points: DataFrame) -> DataFrame:
    """Add ``pending_since``, the start of the current run of breaches; null if not breaching."""
    within_max_gap = (
        f"{micros_between('previous.ts', 'ts')} <= {to_micros(MAX_SCRAPE_GAP)}"
    )
    continues_run = f"(breach AND previous.breach AND {within_max_gap}) IS TRUE"

    def find_run_starts(timeline: Timeline) -> Timeline:
        with_previous = timeline.greatest_before(
            previous="struct(ts, breach)"
        ).settled()
        run_start = f"IF(breach AND NOT ({continues_run}), ts, NULL)"
        return with_previous.greatest_before(["previous.ts"], previous_since=run_start)

    runs = apply_over_timelines(
        points, ["alert", "series"], "unix_micros(ts)", find_run_starts, to_micros(HOUR)
    )
    pending_since = (
        f"CASE WHEN {continues_run} THEN previous_since WHEN breach THEN ts END"
    )
    return runs.selectExpr(*points.columns, f"{pending_since} AS pending_since")


def find_firing_periods(
    samples: DataFrame, rules: Sequence[HealthRule] = RULES
) -> DataFrame:
    """Return one row per firing period, with its pending, fired and last-seen timestamps."""
    severity = lookup("alert", {rule.alert: rule.severity for rule in rules})
    hold_micros = lookup("alert", {rule.alert: to_micros(rule.hold) for rule in rules})
    points = evaluate_rules(samples, rules)
    # Materialize large inputs: skew detection rereads the points, and some are costly to compute.
    return (
        with_pending_since(points if is_broadcastable(points) else materialize(points))
        .filter(f"{micros_between('pending_since', 'ts')} >= {hold_micros}")
        .groupBy("alert", *alias_columns(severity=severity), "series", "pending_since")
        .agg(*alias_columns(fired_at="min(ts)", last_seen_at="max(ts)"))
    )
