"""High-amount and impossible-travel rules, and the union of all alerts in the Gold schema."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tillwatch.functions.money import checked_cast_to_money
from tillwatch.functions.sql import with_columns, literal, alias_columns
from tillwatch.functions.time import HOUR, elapsed_time
from tillwatch.operators.features import (
    TIEBREAK_COLUMNS,
    apply_per_user,
    with_distance,
    with_previous_row,
)
from tillwatch.operators.velocity import (
    ALERT_INPUT_COLUMNS,
    HAS_USER_AND_TIMESTAMP,
    VelocityRule,
    velocity_alerts,
)
from tillwatch.schemas import EVIDENCE_COLUMNS

ALERT_TYPES = ("velocity", "high_amount", "geo_anomaly")
HIGH_AMOUNT = Decimal(10_000_000)
# About the cruising speed of an airliner.
MAX_SPEED_KMH = 900

# Origin (the ``previous`` row) and destination (the current row) of a trip.
TRAVEL_COLUMNS = {
    "window_start": "previous.transaction_timestamp",
    "window_end": "transaction_timestamp",
    "from_id": "previous.transaction_id",
    "to_id": "transaction_id",
    "from_city": "previous.location_city",
    "to_city": "location_city",
}


def high_amount_alerts(
    silver: DataFrame, threshold: Decimal = HIGH_AMOUNT
) -> DataFrame:
    """Return one alert, with a zero-length window, per transaction strictly above ``threshold``."""
    return silver.filter(
        f"{HAS_USER_AND_TIMESTAMP} AND amount > {literal(threshold)}"
    ).select(
        "user_id",
        *alias_columns(
            window_start="transaction_timestamp",
            window_end="transaction_timestamp",
            txn_count="1",
            total_amount="amount",
            transaction_ids="array_compact(array(transaction_id))",
            sources="array_compact(array(source))",
            cities="array_compact(array(location_city))",
            alert_type="'high_amount'",
        ),
    )


def impossible_travel_alerts(
    transaction_pairs: DataFrame, cities: DataFrame, max_speed_kmh: float
) -> DataFrame:
    """Return an alert for each row whose implied speed from ``previous`` exceeds ``max_speed_kmh``.

    The result includes ``TRAVEL_COLUMNS`` and ``distance_km`` in addition to the Gold columns.
    """
    evidence_fields = ("transaction_id", "source", "location_city")
    endpoint_structs = (
        f"struct({', '.join(prefix + name for name in ('transaction_timestamp', *evidence_fields))})"
        for prefix in ("previous.", "")
    )
    trips = with_columns(with_distance(transaction_pairs, cities), **TRAVEL_COLUMNS)
    elapsed_hours = elapsed_time("window_start", "window_end", HOUR)
    impossible_trips = trips.filter(
        f"from_city <> to_city AND distance_km > {max_speed_kmh} * {elapsed_hours}"
    )
    total_amount = checked_cast_to_money(
        "coalesce(previous.amount + amount, previous.amount, amount)"
    )
    return with_columns(
        impossible_trips, seen=f"sort_array(array({', '.join(endpoint_structs)}))"
    ).selectExpr(
        "user_id",
        *TRAVEL_COLUMNS,
        "distance_km",
        "2 AS txn_count",
        f"{total_amount} AS total_amount",
        *(
            f"array_compact(seen.{column}) AS {name}"
            for name, column in zip(EVIDENCE_COLUMNS, evidence_fields)
        ),
        "'geo_anomaly' AS alert_type",
    )


def geo_alerts(
    silver: DataFrame, cities: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return an alert per pair of a user's consecutive transactions that implies impossible travel.

    A transaction in an unknown city is not skipped, so those on either side of it are not compared.
    """
    transaction_pairs = apply_per_user(
        silver.selectExpr(*ALERT_INPUT_COLUMNS),
        lambda timeline: with_previous_row(timeline, (*TIEBREAK_COLUMNS, "source")),
    )
    return impossible_travel_alerts(transaction_pairs, cities, max_speed_kmh)


def all_alerts(
    silver: DataFrame,
    rule: VelocityRule = VelocityRule(),
    amount_threshold: Decimal | None = None,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Return the union of alerts from all enabled rules.

    The velocity rule always runs. Pass ``amount_threshold`` to enable the high-amount rule and
    ``cities`` to enable the impossible-travel rule.
    """
    alerts = velocity_alerts(silver, rule)
    if amount_threshold is not None:
        alerts = alerts.unionByName(high_amount_alerts(silver, amount_threshold))
    if cities is not None:
        alerts = alerts.unionByName(
            geo_alerts(silver, cities).selectExpr(*alerts.columns)
        )
    return alerts


def with_detected_at(alerts: DataFrame) -> DataFrame:
    """Add ``detected_at``, set to the current processing time."""
    return with_columns(alerts, detected_at="current_timestamp()")
