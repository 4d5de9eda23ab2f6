"""Per-transaction fraud features, using only the same user's data up to the event time.

Rows without a user or event time are dropped. Duplicate rows are kept and each one is counted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.geo import great_circle_km
from tillwatch.functions.moments import build_moment_terms, with_zscore
from tillwatch.functions.money import TOTAL_TYPE
from tillwatch.functions.sql import with_columns
from tillwatch.functions.time import HOUR, elapsed_time, local_hour, to_micros
from tillwatch.operators.timelines import Timeline, apply_over_timelines
from tillwatch.operators.velocity import ALERT_INPUT_COLUMNS, HAS_USER_AND_TIMESTAMP

IDENTITY_COLUMNS = ("transaction_id", "user_id", "transaction_timestamp")
# Sort order for a user's rows that share a timestamp.
TIEBREAK_COLUMNS = ("transaction_id", "location_city", "amount")


@dataclass(frozen=True)
class FeatureSettings:
    """Trailing window durations and the time zone used for the hour of day."""

    velocity_span: timedelta = timedelta(minutes=10)
    source_span: timedelta = timedelta(hours=1)
    zone: str = "+07:00"


def apply_per_user(df: DataFrame, compute: Callable[[Timeline], Timeline]) -> DataFrame:
    """Apply ``compute`` to each user's transactions in event-time order."""
    event_time = "unix_micros(transaction_timestamp)"
    return apply_over_timelines(
        df.filter(HAS_USER_AND_TIMESTAMP), ["user_id"], event_time, compute
    )


def with_previous_row(
    timeline: Timeline, tiebreakers: Sequence[str] = TIEBREAK_COLUMNS
) -> Timeline:
    """Add ``previous``: the preceding row's event time and ``tiebreakers``, or null if none."""
    row_struct = f"struct(transaction_timestamp, {', '.join(tiebreakers)})"
    return timeline.greatest_before(tiebreakers, previous=row_struct)


def places(cities: DataFrame) -> DataFrame:
    """Return cities that have both coordinates, as ``city`` and a ``place`` struct."""
    geocoded = cities.filter("lat IS NOT NULL AND lon IS NOT NULL")
    return geocoded.selectExpr("city", "struct(lat, lon) AS place")


def with_distance(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``distance_km`` from the ``previous`` row's city; null if either city lacks coordinates.

    Spark broadcasts the city table as long as it is under the broadcast threshold.
    """
    for place_column, city_column in (
        ("_from", "previous.location_city"),
        ("_to", "location_city"),
    ):
        city_lookup = places(cities).toDF("_city", place_column)
        df = df.join(city_lookup, expr(f"_city = {city_column}"), "left").drop("_city")
    return with_columns(df, distance_km=great_circle_km("_from", "_to")).drop(
        "_from", "_to"
    )


def rolling_velocity(
    silver: DataFrame, lookback: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute the user's transaction count and volume over an inclusive trailing window."""
    totals = apply_per_user(
        silver.selectExpr(*IDENTITY_COLUMNS, "amount"),
        lambda timeline: timeline.trailing_totals(
            to_micros(lookback),
            count_10m="1",
            amounts="int(amount IS NOT NULL)",
            volume="amount",
        ),
    )
    volume = f"IF(amounts > 0, CAST(volume AS {TOTAL_TYPE}), NULL) AS amount_10m"
    return totals.selectExpr(*IDENTITY_COLUMNS, "count_10m", volume)


def amount_zscore(silver: DataFrame) -> DataFrame:
    """Compute each amount's z-score against the user's strictly earlier amounts."""
    history = apply_per_user(
        silver.selectExpr(*IDENTITY_COLUMNS, "amount"),
        lambda timeline: timeline.earlier_totals(**build_moment_terms()),
    )
    return with_zscore(history).selectExpr(
        *IDENTITY_COLUMNS,
        "amount",
        "coalesce(amount_count, 0) AS prior_count",
        "prior_mean",
        "zscore",
    )


def geo_displacement(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the distance and implied travel speed from the user's previous transaction."""
    transaction_pairs = apply_per_user(
        silver.selectExpr(*IDENTITY_COLUMNS, "location_city"),
        lambda timeline: with_previous_row(
            timeline, ("transaction_id", "location_city")
        ),
    )
    timestamp_columns = ("previous.transaction_timestamp", "transaction_timestamp")
    return with_distance(transaction_pairs, cities).selectExpr(
        *IDENTITY_COLUMNS,
        "location_city",
        "previous.location_city AS previous_city",
        f"{elapsed_time(*timestamp_columns)} AS elapsed_seconds",
        "distance_km",
        f"try_divide(distance_km, {elapsed_time(*timestamp_columns, HOUR)}) AS speed_kmh",
    )


def hour_rarity(silver: DataFrame, time_zone: str = FeatureSettings.zone) -> DataFrame:
    """Compute the share of the user's strictly earlier transactions in the same hour of day."""

    def compute(timeline: Timeline) -> Timeline:
        with_prior_count = timeline.earlier_totals(prior_count="1")
        return with_prior_count.earlier_totals(["local_hour"], same_hour_count="1")

    hour = local_hour("transaction_timestamp", time_zone)
    transactions = with_columns(silver.selectExpr(*IDENTITY_COLUMNS), local_hour=hour)
    return _with_hour_share(apply_per_user(transactions, compute))


def cross_source_activity(
    silver: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count the user's distinct sources over an inclusive trailing window."""
    return apply_per_user(
        silver.selectExpr(*IDENTITY_COLUMNS, "source"),
        lambda timeline: timeline.trailing_distinct(
            to_micros(lookback), "source", "sources_1h"
        ),
    )


def with_features(
    silver: DataFrame,
    cities: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    totals: Mapping[str, str] | None = None,
    matches: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add all five features and their intermediate columns in a single shuffle.

    Extra aggregates over the user's earlier rows can be computed in the same pass: ``totals`` sums
    expressions, and ``matches`` counts the rows that match the current row on a given column.
    """

    def compute(timeline: Timeline) -> Timeline:
        timeline = timeline.trailing_totals(
            to_micros(settings.velocity_span), count_10m="1"
        )
        timeline = timeline.trailing_distinct(
            to_micros(settings.source_span), "source", "sources_1h"
        )
        for name, column in {
            "same_hour_count": "local_hour",
            **(matches or {}),
        }.items():
            timeline = timeline.earlier_totals([column], **{name: "1"})
        sum_exprs = {"prior_count": "1", **build_moment_terms(), **(totals or {})}
        return with_previous_row(timeline).earlier_totals(**sum_exprs)

    hour = local_hour("transaction_timestamp", settings.zone)
    transactions = with_columns(
        silver.selectExpr(*ALERT_INPUT_COLUMNS), local_hour=hour
    )
    return with_distance(
        with_zscore(_with_hour_share(apply_per_user(transactions, compute))), cities
    )


def fraud_features(
    silver: DataFrame, cities: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build the per-transaction feature table: velocity, sources, amount, hour and distance."""
    return with_features(silver, cities, settings).selectExpr(
        *IDENTITY_COLUMNS,
        "amount",
        "count_10m",
        "sources_1h",
        "zscore",
        "hour_share",
        "distance_km",
    )


def _with_hour_share(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        prior_count="coalesce(prior_count, 0)",
        same_hour_count="coalesce(same_hour_count, 0)",
        hour_share="coalesce(same_hour_count, 0) / prior_count",
    )
