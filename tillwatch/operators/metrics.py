"""Compute rates and quantiles from stored monitoring samples.

A series is identified by a metric and its ``labels``. Non-finite and duplicate samples are dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, is_in, literal, alias_columns
from tillwatch.functions.time import SECOND, floor_div, to_micros
from tillwatch.session import repartition_by_row_count

REQUESTS_METRIC = "ingestion_requests_total"
ERRORS_METRIC = "ingestion_errors_total"
LATENCY_BUCKETS_METRIC = "ingestion_duration_seconds_bucket"
RATE_WINDOW = timedelta(minutes=5)

_BUCKET_LABEL_PATTERN = (
    r"(?:^|,)le=(\+Inf|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)(?:,|\z)"
)


def select_finite_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Select the given metrics' finite samples as ``metric``, ``series``, ``ts`` and ``value``."""
    predicate = f"{is_in('metric', metrics)} AND abs(sample_value) < double('inf')"
    return samples.filter(predicate).selectExpr(
        "metric", "labels AS series", "ts", "sample_value AS value"
    )


def has_label(label: str) -> str:
    """Build a predicate that checks whether ``series`` contains this exact ``name=value`` label."""
    return f"contains(',' || series || ',', {literal(f',{label},')})"


def with_increase(
    samples: DataFrame, counter_column: str, span: timedelta = RATE_WINDOW
) -> DataFrame:
    """Add each counter's ``increase``, ``resets`` and elapsed ``seconds`` over a trailing window.

    ``counter_column`` identifies the counters within a series. The window start is exclusive, a
    counter reset contributes the new value, and there is no extrapolation.

    Samples are bucketed into time slices of length ``span``, so each window is a prefix of the
    sample's own slice plus a suffix of the previous one. Both are running totals, which keeps the
    cost linear for dense series without subtracting doubles. The result stays partitioned by
    ``series`` and ``slice``. Each task sorts its samples several times, so the input is counted
    eagerly to size the partitions.
    """
    slice_width = to_micros(span)
    projected_df = samples.selectExpr(
        "series", counter_column, "ts", "unix_micros(ts) AS at", "value"
    )
    replicated_df = with_columns(
        projected_df.distinct().selectExpr(
            "*", "explode(array(false, true)) AS carried"
        ),
        slice=f"{floor_div('at', slice_width)} + int(carried)",
        offset=f"pmod(at, {slice_width})",
    )
    partitioned_df = repartition_by_row_count(
        replicated_df, 2 * samples.count(), "series", "slice"
    )

    # Each sample holds the delta to the next one, so the frames exclude the current sample.
    partition_clause = f"PARTITION BY series, slice, {counter_column}"
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    delta = "IF(following < value, following, following - value)"

    def build_prefix_suffix_exprs(function: str, value: str) -> tuple[str, str]:
        return (
            f"{function}(IF(carried, NULL, {value})) OVER ({partition_clause} ORDER BY offset {frame})",
            f"{function}(IF(carried, {value}, NULL)) OVER ({partition_clause} ORDER BY offset DESC {frame})",
        )

    def sum_over_window(value: str) -> str:
        return " + ".join(
            f"coalesce({partial_sum}, 0)"
            for partial_sum in build_prefix_suffix_exprs("sum", value)
        )

    windowed_df = with_columns(
        with_columns(
            partitioned_df,
            following=f"lead(value) OVER ({partition_clause} ORDER BY at)",
        ),
        increase=sum_over_window(delta),
        resets=sum_over_window("int(following < value)"),
        seconds=f"(at - least({', '.join(build_prefix_suffix_exprs('min', 'at'))})) / {to_micros(SECOND)}",
    )
    return windowed_df.filter("NOT carried").drop(
        "at", "offset", "carried", "following"
    )


def compute_counter_rates(
    samples: DataFrame,
    metrics: tuple[str, ...] = (REQUESTS_METRIC, ERRORS_METRIC),
    span: timedelta = RATE_WINDOW,
) -> DataFrame:
    """Compute the per-second rate at each sample whose window contains at least two samples."""
    windowed_df = with_increase(
        select_finite_samples(samples, *metrics), "metric", span
    )
    return windowed_df.filter("seconds IS NOT NULL").selectExpr(
        "metric",
        "series",
        "ts",
        "increase",
        "increase / seconds AS rate_per_second",
        "resets",
    )


def error_shares(samples: DataFrame, span: timedelta = RATE_WINDOW) -> DataFrame:
    """Compute errors per request where both counters were sampled; null without new requests."""
    increases = {
        name: f"max(increase) FILTER (WHERE metric = '{metric}')"
        for name, metric in (("errors", ERRORS_METRIC), ("requests", REQUESTS_METRIC))
    }
    return (
        with_increase(
            select_finite_samples(samples, REQUESTS_METRIC, ERRORS_METRIC),
            "metric",
            span,
        )
        .groupBy("series", "slice", "ts")
        .agg(*alias_columns(counters="count(*)", **increases))
        .filter("counters = 2")
        .selectExpr(
            "series", "ts", "IF(requests > 0, errors / requests, NULL) AS error_share"
        )
    )


def latency_quantiles(
    samples: DataFrame, quantile: float = 0.95, span: timedelta = RATE_WINDOW
) -> DataFrame:
    """Estimate a latency quantile per series and scrape, interpolating within its histogram bucket.

    ``seconds`` is null if the window contains no requests. A quantile above the highest finite
    bucket bound is clamped to that bound.
    """
    upper_bound = f"regexp_extract(series, r'{_BUCKET_LABEL_PATTERN}')"
    buckets = with_columns(
        select_finite_samples(samples, LATENCY_BUCKETS_METRIC),
        bound=f"try_cast({upper_bound} AS double)",
        series="regexp_replace(series, ',le=[^,]*|^le=[^,]*,?', '')",
    ).filter("bound IS NOT NULL")
    histogram_window = "PARTITION BY series, slice, ts ORDER BY bound"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    bucket_counts = with_columns(
        with_increase(buckets, "bound", span),
        total=f"max(IF(bound = double('inf'), increase, NULL)) OVER ({histogram_window} {unbounded_frame})",
        lower_bound=f"lag(bound, 1, 0D) OVER ({histogram_window})",
        lower_count=f"lag(increase, 1, 0D) OVER ({histogram_window})",
    )
    target_rank = f"{literal(quantile)} * total"
    bucket_fraction = f"try_divide({target_rank} - lower_count, increase - lower_count)"
    estimate = f"lower_bound + IF(bound = double('inf'), 0, (bound - lower_bound) * {bucket_fraction})"
    quantile_expr = f"min_by({estimate}, bound) FILTER (WHERE total > 0 AND increase >= {target_rank})"
    scrapes = bucket_counts.groupBy("series", "slice", "ts")
    return scrapes.agg(
        *alias_columns(request_count="max(total)", seconds=quantile_expr)
    ).drop("slice")
