"""Data quality checks and the two suites that validate the reporting tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillwatch.contracts import SOURCES
from tillwatch.functions.sql import (
    failed_rule_codes,
    with_columns,
    is_in,
    literal,
    alias_columns,
)
from tillwatch.operators.duplicates import find_duplicate_ids
from tillwatch.operators.fraud_rules import ALERT_TYPES


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column.

    ``offends`` is a SQL predicate that matches failing rows. If omitted, this checks uniqueness.
    """

    table: str
    column: str
    name: str
    offends: str | None = None


Suites = Mapping[str, Sequence[Check]]


def not_null(table: str, *columns: str) -> list[Check]:
    """Build one check per column that counts its null rows."""
    return [Check(table, column, "not_null", f"{column} IS NULL") for column in columns]


def unique(table: str, column: str) -> Check:
    """Build a check that counts the non-null values occurring more than once."""
    return Check(table, column, "unique")


def in_set(table: str, column: str, allowed_values: Iterable[str | int]) -> Check:
    """Build a check that counts rows with a non-null value outside the allowed set."""
    return Check(table, column, "in_set", f"NOT {is_in(column, allowed_values)}")


def between(
    table: str, column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Build a check that counts rows with a non-null value outside the inclusive bounds."""
    out_of_range_conditions = [
        f"{column} {operator} {literal(bound)}"
        for operator, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return Check(
        table, column, "between", " OR ".join(out_of_range_conditions) or "false"
    )


TABLE_CHECKS = (
    *not_null("silver", "transaction_id", "user_id", "amount", "source"),
    unique("silver", "transaction_id"),
    in_set("silver", "source", SOURCES),
    *not_null("gold", "user_id", "alert_type"),
    *not_null("staging", "transaction_id"),
    unique("staging", "transaction_id"),
    *not_null("monthly_cashflow", "month", "transaction_count"),
    *not_null("user_summary", "user_id", "total_transactions"),
    unique("user_summary", "user_id"),
    *not_null("alert_mart", "user_id", "alert_type", "detected_at"),
)
ALERT_CHECKS = (
    *not_null("alert_mart", "user_id", "detected_at"),
    in_set("alert_mart", "alert_type", ALERT_TYPES),
    between("alert_mart", "txn_count", low=1),
)
SUITES = {"tables": TABLE_CHECKS, "alerts": ALERT_CHECKS}


def run_checks(tables: Mapping[str, DataFrame], suites: Suites) -> DataFrame:
    """Return one row per check with its failure count.

    All row-level checks on a DataFrame share one scan, even if it is listed under several names.
    """
    exprs_by_scan: dict[tuple[DataFrame, str | None], list[str]] = {}
    for suite, checks in suites.items():
        for check in checks:
            if check.offends:
                check_exprs = (
                    "count(*)",
                    f"count_if({check.column} IS NULL)",
                    check.offends,
                )
            else:
                null_count_expr = f"sum(_n) FILTER (WHERE {check.column} IS NULL)"
                check_exprs = (
                    "sum(_n)",
                    null_count_expr,
                    f"_n > 1 AND {check.column} IS NOT NULL",
                )
            scan_key = (tables[check.table], None if check.offends else check.column)
            exprs_by_scan.setdefault(scan_key, []).append(
                _check_result_expr(suite, check, *check_exprs)
            )
    results = (
        _aggregate_check_results(
            df.groupBy(column).agg(*alias_columns(_n="count(*)")) if column else df,
            result_exprs,
        )
        for (df, column), result_exprs in exprs_by_scan.items()
    )
    return with_columns(reduce(DataFrame.union, results), passed="failures = 0")


def with_failed_checks(silver: DataFrame) -> DataFrame:
    """Add ``reasons``, listing which of the six Silver checks each row fails.

    All rows that share a duplicate ID are flagged.
    """
    rules = {
        "null_transaction_id": "transaction_id IS NOT NULL",
        "null_user_id": "user_id IS NOT NULL",
        "null_amount": "amount IS NOT NULL",
        "null_source": "source IS NOT NULL",
        "unknown_source": f"source IS NULL OR {is_in('source', SOURCES)}",
        "duplicate_id": "copies IS NULL",
    }
    joined_df = silver.join(find_duplicate_ids(silver), "transaction_id", "left")
    return joined_df.selectExpr(
        *silver.columns, f"{failed_rule_codes(rules)} AS reasons"
    )


def _check_result_expr(
    suite: str, check: Check, row_count_expr: str, null_count_expr: str, is_failure: str
) -> str:
    return f"""struct(
        {literal(suite)} AS suite, {literal(check.table)} AS table_name,
        {literal(check.column)} AS column_name, {literal(check.name)} AS check_name,
        coalesce({row_count_expr}, 0) AS row_count, coalesce({null_count_expr}, 0) AS null_count,
        count_if({is_failure}) AS failures)"""


def _aggregate_check_results(df: DataFrame, result_exprs: Sequence[str]) -> DataFrame:
    return df.agg(
        *alias_columns(outcomes=f"array({', '.join(result_exprs)})")
    ).selectExpr("inline(outcomes)")
