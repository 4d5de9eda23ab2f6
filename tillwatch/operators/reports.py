"""Dashboard queries. Every limit is applied after a total ordering, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tillwatch.functions.keys import filter_by_keys
from tillwatch.functions.money import mean
from tillwatch.functions.sql import alias_columns
from tillwatch.functions.time import utc_day
from tillwatch.operators.marts import user_summary


def descending_order(column: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``column`` descending, then ``tiebreakers`` ascending, all nulls last."""
    return [desc_nulls_last(column), *map(asc_nulls_last, tiebreakers)]


def overview_stats(staging: DataFrame) -> DataFrame:
    """The headline totals over all transactions."""
    return staging.agg(
        *alias_columns(
            total_transactions="count(*)",
            unique_users="count(DISTINCT user_id)",
            total_volume="sum(amount)",
            active_sources="count(DISTINCT source)",
        )
    )


def cashflow_trend(cashflow: DataFrame, limit: int = 60) -> DataFrame:
    """Return the latest monthly cashflow rows, dropping ``transaction_type`` without regrouping."""
    return (
        cashflow.orderBy(*descending_order("month", "source", "transaction_type"))
        .limit(limit)
        .select("month", "source", "transaction_count", "total_amount", "avg_amount")
    )


def top_users(summary: DataFrame, limit: int = 100) -> DataFrame:
    """Return the user mart rows with the highest volume."""
    return summary.orderBy(*descending_order("total_amount", "user_id")).limit(limit)


def top_users_without_mart(staging: DataFrame, limit: int = 100) -> DataFrame:
    """Compute :func:`top_users` from transactions, running distinct counts only for those users."""
    user_totals = staging.groupBy("user_id").agg(
        *alias_columns(total_amount="sum(amount)")
    )
    top_users_df = top_users(user_totals, limit).hint("broadcast")
    return top_users(
        user_summary(filter_by_keys(staging, top_users_df, ["user_id"], "semi")), limit
    )


def users_by_source_count(summary: DataFrame) -> DataFrame:
    """How many users use each number of sources, and their mean number of transactions."""
    return (
        summary.groupBy(*alias_columns(sources_used="source_count"))
        .agg(
            *alias_columns(
                user_count="count(*)", avg_transactions=mean("total_transactions")
            )
        )
        .orderBy("sources_used")
    )


def daily_alert_summary(alerts: DataFrame, num_days: int = 30) -> DataFrame:
    """Compute alert counts and means for the most recent days with alerts.

    Each window of a burst counts as a separate alert.
    """
    return (
        alerts.groupBy(*alias_columns(alert_date=utc_day("detected_at")))
        .agg(
            *alias_columns(
                alert_count="count(*)",
                avg_txn_per_alert=mean("txn_count"),
                avg_amount_per_alert=mean("total_amount"),
            )
        )
        .orderBy(*descending_order("alert_date"))
        .limit(num_days)
    )


def recent_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently detected alerts from the alert mart."""
    display_columns = (
        "user_id",
        "alert_type",
        "txn_count",
        "total_amount",
        "window_duration_minutes",
    )
    tiebreakers = (
        "user_id",
        "window_start",
        "alert_type",
        "txn_count",
        "total_amount",
        "window_end",
    )
    latest_alerts = alerts.orderBy(
        *descending_order("detected_at", *tiebreakers)
    ).limit(limit)
    return latest_alerts.select(*display_columns, "detected_at")
