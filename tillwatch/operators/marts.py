"""Reporting models: a staging view, three dimensions and the marts.

No data cleaning happens here. Nulls form their own groups, strings are compared exactly,
duplicate rows are all counted, and amounts are unsigned, so refunds increase volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tillwatch.contracts import SOURCE_CATEGORIES
from tillwatch.functions.money import TOTAL_TYPE, mean, coalesce_to_zero
from tillwatch.functions.sql import with_columns, lookup, alias_columns
from tillwatch.functions.time import (
    DAY,
    is_weekend,
    to_micros,
    count_minute_boundaries,
    utc_day,
    utc_month,
)
from tillwatch.schemas import EVIDENCE_COLUMNS, STAGING

EVENT_DAY = utc_day("transaction_timestamp")
EVENT_MONTH = utc_month("transaction_timestamp")
SOURCE_CATEGORY = f"coalesce({lookup('source', SOURCE_CATEGORIES)}, 'Unknown')"
CASHFLOW_GRAIN = {
    "month": EVENT_MONTH,
    "source": "source",
    "transaction_type": "transaction_type",
}
FACT_KEY = ("user_id", "trait", "value")
# Time of day (UTC) of the daily refresh.
REFRESH_TIME = timedelta(hours=2)


def stage_transactions(silver: DataFrame) -> DataFrame:
    """Select the 19 columns shared by all transaction models, cast to the staging schema."""
    columns = (
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in STAGING.items()
    )
    return silver.selectExpr(*columns)


def monthly_cashflow(staging: DataFrame) -> DataFrame:
    """Aggregate transaction counts and amounts by month, source and transaction type."""
    return staging.groupBy(*alias_columns(**CASHFLOW_GRAIN)).agg(
        *alias_columns(
            transaction_count="count(*)",
            total_amount="sum(amount)",
            avg_amount=mean("amount"),
            min_amount="min(amount)",
            max_amount="max(amount)",
        )
    )


def user_summary(staging: DataFrame) -> DataFrame:
    """Summarize each user's volume, activity range and distinct source, city and day counts."""
    return summarize_facts(merge_facts(user_facts(staging)))


def user_facts(staging: DataFrame) -> DataFrame:
    """Unpivot each transaction into three user facts: source, city and day.

    Facts are fixed-size and can be merged in any order, so hot keys are partially aggregated
    before the shuffle. The source fact holds the measures. Each day is one bit in a 64-day bitmap.
    """
    epoch_day = f"unix_date({EVENT_DAY})"
    measures = "1L, bigint(amount IS NOT NULL), amount, transaction_timestamp, transaction_timestamp"
    null_measures = "NULL, NULL, NULL, NULL, NULL"
    return staging.selectExpr(
        "user_id",
        f"""stack(3,
            'source', source, 0L, {measures},
            'city', location_city, 0L, {null_measures},
            'stretch', string(shiftright({epoch_day}, 6)), shiftleft(1L, {epoch_day} & 63), {null_measures}
        ) AS (trait, value, days, transactions, amounts, volume, first, last)""",
    )


def merge_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per ``FACT_KEY``."""
    return facts.groupBy(*FACT_KEY).agg(
        *alias_columns(
            days="bit_or(days)",
            transactions="sum(transactions)",
            amounts="sum(amounts)",
            volume=f"CAST(sum(volume) AS {TOTAL_TYPE})",
            first="min(first)",
            last="max(last)",
        )
    )


def summarize_facts(merged_facts: DataFrame) -> DataFrame:
    """Build one user mart row per user from all of that user's merged facts."""
    return merged_facts.groupBy("user_id").agg(
        *alias_columns(
            total_transactions="sum(transactions)",
            source_count="count(value) FILTER (WHERE trait = 'source')",
            total_amount=f"CAST(sum(volume) AS {TOTAL_TYPE})",
            avg_amount="try_divide(double(sum(volume)), sum(amounts))",
            first_transaction_at="min(first)",
            last_transaction_at="max(last)",
            unique_cities="count(value) FILTER (WHERE trait = 'city')",
            active_days="sum(bit_count(days))",
        )
    )


def user_source_counts(staging: DataFrame) -> DataFrame:
    """Count transactions and sources per user, much more cheaply than :func:`user_summary`."""
    return staging.groupBy("user_id").agg(
        *alias_columns(
            total_transactions="count(*)", source_count="count(DISTINCT source)"
        )
    )


def user_dimension(summary: DataFrame) -> DataFrame:
    """Build the user dimension as a projection of :func:`user_summary`."""
    return summary.selectExpr(
        "user_id",
        "first_transaction_at AS first_seen_at",
        "last_transaction_at AS last_seen_at",
        "source_count",
        "unique_cities AS city_count",
    )


def source_dimension(staging: DataFrame) -> DataFrame:
    """Build the source dimension with each observed source's category and activity range."""
    return staging.groupBy(
        *alias_columns(
            source_id="source", source_name="source", source_category=SOURCE_CATEGORY
        )
    ).agg(
        *alias_columns(
            first_transaction_at="min(transaction_timestamp)",
            last_transaction_at="max(transaction_timestamp)",
            total_transactions="count(*)",
        )
    )


def date_dimension(staging: DataFrame) -> DataFrame:
    """Calendar attributes of each day that has transactions. Sunday is 0; weeks are ISO weeks."""
    days = staging.select(*alias_columns(date_day=EVENT_DAY)).distinct()
    return with_columns(
        days,
        year="bigint(year(date_day))",
        month="bigint(month(date_day))",
        day_of_month="bigint(day(date_day))",
        day_of_week="bigint(dayofweek(date_day) - 1)",
        week_of_year="bigint(weekofyear(date_day))",
        quarter="bigint(quarter(date_day))",
        is_weekend=is_weekend("date_day"),
        month_name="date_format(date_day, 'MMMM')",
        day_name="date_format(date_day, 'EEEE')",
    )


def alert_mart(gold: DataFrame) -> DataFrame:
    """Drop the evidence columns from Gold and add the window duration in minutes."""
    duration = count_minute_boundaries("window_start", "window_end")
    return with_columns(gold.drop(*EVIDENCE_COLUMNS), window_duration_minutes=duration)


def daily_cashflow(staging: DataFrame) -> DataFrame:
    """Aggregate volume and active users by day and source category, with month-to-date totals."""
    daily_totals = (
        staging.filter("transaction_timestamp IS NOT NULL")
        .select(
            "user_id",
            "amount",
            *alias_columns(date_day=EVENT_DAY, source_category=SOURCE_CATEGORY),
        )
        .groupBy("date_day", "source_category")
        .agg(
            *alias_columns(
                is_weekend=is_weekend("date_day"),
                transaction_count="count(*)",
                active_users="count(DISTINCT user_id)",
                total_amount=coalesce_to_zero("sum(amount)"),
            )
        )
    )
    month_window = (
        "PARTITION BY source_category, trunc(date_day, 'month') ORDER BY date_day"
    )
    return with_columns(
        daily_totals,
        month_to_date_amount=coalesce_to_zero(
            f"sum(total_amount) OVER ({month_window})"
        ),
    )


def user_monthly_cashflow(staging: DataFrame) -> DataFrame:
    """Aggregate cashflow by user and month across all sources, with month-over-month change."""

    def sum_for_category(category: str) -> str:
        return coalesce_to_zero(f"sum(amount) FILTER (WHERE category = '{category}')")

    valid_df = staging.filter(
        "user_id IS NOT NULL AND transaction_timestamp IS NOT NULL"
    )
    monthly_totals = (
        with_columns(valid_df, month=EVENT_MONTH, category=SOURCE_CATEGORY)
        .groupBy("user_id", "month")
        .agg(
            *alias_columns(
                transaction_count="count(*)",
                bank_amount=sum_for_category("Bank Transfer"),
                wallet_amount=sum_for_category("E-Wallet"),
                card_amount=sum_for_category("Credit Card"),
                total_amount=coalesce_to_zero("sum(amount)"),
                cashback_total=coalesce_to_zero("sum(cashback_amount)"),
            )
        )
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY month)"
    change = f"CAST(total_amount - lag(total_amount) {user_window} AS {TOTAL_TYPE})"
    is_consecutive_month = f"lag(month) {user_window} = add_months(month, -1)"
    return with_columns(
        monthly_totals, change_amount=f"IF({is_consecutive_month}, {change}, NULL)"
    )


def cashflow_restatement(
    staging: DataFrame, refresh_time: timedelta = REFRESH_TIME
) -> DataFrame:
    """Compare monthly volume per source as of the month-end close with its current value."""
    cutoff_micros = f"unix_date(add_months(month, 1)) * {to_micros(DAY)} + {to_micros(refresh_time)}"
    dated_df = with_columns(
        staging.filter("transaction_timestamp IS NOT NULL"), month=EVENT_MONTH
    )
    return (
        with_columns(dated_df, late=f"unix_micros(ingested_at) > {cutoff_micros}")
        .groupBy("month", "source")
        .agg(
            *alias_columns(
                closing_count="count_if(NOT late)",
                closing_amount=coalesce_to_zero("sum(amount) FILTER (WHERE NOT late)"),
                current_count="count(*)",
                current_amount=coalesce_to_zero("sum(amount)"),
                restated_amount=coalesce_to_zero("sum(amount) FILTER (WHERE late)"),
                last_change_at="max(ingested_at) FILTER (WHERE late)",
            )
        )
    )
