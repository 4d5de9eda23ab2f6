"""Streaming fraud detection and scoring for individual transactions.

Stateful streams expect batches in ``ingested_at`` order, with no ``ingested_at`` value split across
batches, as produced by the Silver writer. Rows for an unskewed user are shuffled once to a single
task. For a skewed user, history is computed once per arrival (``user_id``, ``ingested_at``) and
joined back to the rows, so a hot key does not become a bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.moments import MOMENT_COLUMNS, build_moment_terms, with_zscore
from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.operators.features import apply_per_user, places, with_previous_row
from tillwatch.operators.fraud_rules import (
    HIGH_AMOUNT,
    TRAVEL_COLUMNS,
    MAX_SPEED_KMH,
    high_amount_alerts,
    impossible_travel_alerts,
    with_detected_at,
)
from tillwatch.operators.messages import encode_alerts
from tillwatch.operators.timelines import (
    Timeline,
    apply_with_skew_handling,
    apply_over_timelines,
)
from tillwatch.operators.velocity import HAS_USER_AND_TIMESTAMP
from tillwatch.schemas import GOLD, SILVER, Schema
from tillwatch.sources.folders import Sink
from tillwatch.sources.scratch import materialize, stored
from tillwatch.streaming.positions import POSITION_COLUMNS, get_previous_positions
from tillwatch.streaming.runner import MicroBatch, Schedule, start, start_appending

_SCORE_INPUT_COLUMNS = ("transaction_id", "user_id", "ingested_at", "amount")
AMOUNT_SCORES_SCHEMA = {
    **{name: SILVER[name] for name in _SCORE_INPUT_COLUMNS},
    "prior_count": "bigint",
    "zscore": "double",
}
TRAVEL_ALERTS_SCHEMA = {
    "user_id": "string",
    **{
        name: "timestamp" if name.startswith("window") else "string"
        for name in TRAVEL_COLUMNS
    },
    "distance_km": "double",
    "alert_type": "string",
}
_ARRIVAL_KEY = ["user_id", "ingested_at"]
_IN_ORDER_FILTER = "known_until IS NULL OR transaction_timestamp >= known_until"
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class AlertPublisher:
    """A sink that publishes alerts as JSON messages on the alert topic."""

    topics: Sink

    def append(self, rows: DataFrame, key: str | None = None) -> bool:
        return self.topics.append(encode_alerts(rows), key)


def start_high_amount_detector(
    silver: DataFrame,
    alert_sink: Sink,
    schedule: Schedule,
    amount_limit: Decimal = HIGH_AMOUNT,
) -> StreamingQuery:
    """Append an alert immediately for every transaction above the limit, including late data."""
    return start_appending(
        with_detected_at(high_amount_alerts(silver, amount_limit)), alert_sink, schedule
    )


def start_travel_detector(
    silver: DataFrame,
    cities_df: DataFrame,
    alert_sink: Sink,
    schedule: Schedule,
    max_speed_kmh: float = MAX_SPEED_KMH,
    columns: Schema = GOLD,
) -> StreamingQuery:
    """Append an alert for each row implying impossible travel from the user's last position.

    The last position is the row with a known city and the latest event time so far. Older rows are
    skipped; any other row is compared with it and then replaces it. ``columns`` defaults to the
    Gold schema; pass ``TRAVEL_ALERTS_SCHEMA`` to output travel details instead.
    """

    def process_batch(batch: MicroBatch) -> None:
        with stored(batch.rows) as rows:
            alerts_df = impossible_travel_alerts(
                get_in_order_steps(rows), cities_df, max_speed_kmh
            )
            alert_sink.append(
                with_detected_at(alerts_df).selectExpr(*columns), batch.key
            )

    located_df = (
        silver.filter(HAS_USER_AND_TIMESTAMP)
        .select("user_id", *POSITION_COLUMNS)
        .join(
            places(cities_df).selectExpr("city AS location_city"),
            "location_city",
            "left_semi",
        )
    )
    return start(
        located_df.unionByName(get_previous_positions(located_df)),
        process_batch,
        schedule,
    )


def get_in_order_steps(rows: DataFrame) -> DataFrame:
    """Drop rows that arrived out of event-time order and add the user's ``previous`` position."""
    return apply_with_skew_handling(
        rows,
        ["user_id"],
        _get_unskewed_steps,
        lambda skewed_df, _: _get_skewed_steps(skewed_df),
    )


def _get_unskewed_steps(rows: DataFrame) -> DataFrame:
    prior_arrivals_frame = "ORDER BY unix_micros(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    max_event_time_expr = (
        f"max(transaction_timestamp) OVER (PARTITION BY user_id {prior_arrivals_frame})"
    )
    in_order_df = (
        with_columns(rows, known_until=max_event_time_expr)
        .filter(_IN_ORDER_FILTER)
        .select(rows.columns)
    )
    position_fields = ", ".join(POSITION_COLUMNS)
    previous_expr = f"lag(struct({position_fields})) OVER (PARTITION BY user_id ORDER BY {position_fields})"
    return with_columns(
        in_order_df.filter("ingested_at IS NOT NULL"), previous=previous_expr
    )


def _get_skewed_steps(rows: DataFrame) -> DataFrame:
    history_df = _with_arrival_history(
        rows,
        {"newest": "max(transaction_timestamp)"},
        "unix_micros(ingested_at)",
        lambda timeline: timeline.greatest_before(known_until="newest"),
    )
    in_order_df = materialize(history_df.filter(_IN_ORDER_FILTER).select(rows.columns))
    return apply_per_user(
        in_order_df, lambda timeline: with_previous_row(timeline, POSITION_COLUMNS[1:])
    )


def start_amount_scorer(
    silver: DataFrame, scores: Sink, schedule: Schedule
) -> StreamingQuery:
    """Append each amount's z-score against the user's amounts ingested strictly before it.

    Output follows ``AMOUNT_SCORES_SCHEMA``. A user's profile is four exact sums in Spark's state
    store, so scores don't depend on batch boundaries. Each batch contains its transactions and
    their users' profile rows, which have a null ``ingested_at``.
    """

    def process_batch(batch: MicroBatch) -> None:
        with stored(batch.rows) as rows:
            scores.append(score_arrivals(rows), batch.key)

    amounts_df = silver.filter("user_id IS NOT NULL AND amount IS NOT NULL").selectExpr(
        *_SCORE_INPUT_COLUMNS
    )
    moments_df = with_columns(amounts_df, **build_moment_terms())
    profiles_df = moments_df.groupBy("user_id").agg(
        *alias_columns(**{name: f"sum({name})" for name in MOMENT_COLUMNS})
    )
    combined_df = amounts_df.unionByName(profiles_df, allowMissingColumns=True)
    return start(combined_df, process_batch, schedule, "update")


def score_arrivals(rows: DataFrame) -> DataFrame:
    """Score a batch, deriving prior totals by subtracting arrivals from profiles, latest first."""
    deltas = {
        name: f"IF(amount IS NULL, {name}, -{term})"
        for name, term in build_moment_terms().items()
    }
    latest_first_expr = f"coalesce(-unix_micros(ingested_at), {-(2**62)})"

    def compute_unskewed_totals(df: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY user_id ORDER BY _at RANGE UNBOUNDED PRECEDING"
        totals = {name: f"sum({name}) OVER ({window_spec})" for name in MOMENT_COLUMNS}
        return with_columns(
            with_columns(df, **deltas, _at=latest_first_expr), **totals
        ).select(*_SCORE_INPUT_COLUMNS, *MOMENT_COLUMNS)

    def compute_skewed_totals(df: DataFrame, _: int) -> DataFrame:
        arrival_sums = {
            f"own_{name}": f"sum({delta})" for name, delta in deltas.items()
        }
        running_sums = {f"later_{name}": f"own_{name}" for name in MOMENT_COLUMNS}
        cumulative_df = _with_arrival_history(
            df,
            arrival_sums,
            latest_first_expr,
            lambda timeline: timeline.earlier_totals(**running_sums),
        )
        totals = {name: f"later_{name} + own_{name}" for name in MOMENT_COLUMNS}
        return with_columns(cumulative_df, **totals).select(
            *_SCORE_INPUT_COLUMNS, *MOMENT_COLUMNS
        )

    history_df = apply_with_skew_handling(
        rows, ["user_id"], compute_unskewed_totals, compute_skewed_totals
    )
    scored_df = with_zscore(
        history_df.filter("amount IS NOT NULL AND ingested_at IS NOT NULL")
    )
    return scored_df.selectExpr(
        *_SCORE_INPUT_COLUMNS, "amount_count AS prior_count", "zscore"
    )


def _with_arrival_history(
    rows: DataFrame,
    aggregations: Mapping[str, str],
    order_expr: str,
    transform: Callable[[Timeline], Timeline],
) -> DataFrame:
    """Aggregate by arrival, apply ``transform`` to each user's timeline and join the results back.

    The join key is salted, and each arrival's result is replicated once per salt its rows use.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = with_columns(
        rows, salt=f"pmod(xxhash64(*), {_SALTS_PER_TASK * num_partitions})"
    )
    arrivals_df = salted_df.groupBy(*_ARRIVAL_KEY).agg(
        *alias_columns(**aggregations, salts="collect_set(salt)")
    )
    history_df = apply_over_timelines(
        materialize(arrivals_df), ["user_id"], order_expr, transform
    )
    return salted_df.join(
        with_columns(history_df, salt="explode(salts)").drop("salts"),
        [*_ARRIVAL_KEY, "salt"],
    )
