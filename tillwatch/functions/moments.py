"""Compute the mean and z-score of amounts from four sums that can be merged in any order.

The sums are exact integers in cents, so they can be accumulated across time slices and
micro-batches without drift, and a history of equal amounts has a variance of exactly zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.money import to_cents
from tillwatch.functions.sql import with_columns

MOMENT_COLUMNS = ("amount_count", "cents_sum", "squares_high", "squares_low")

# A squared amount has up to 36 digits. Sum its high and low parts separately to avoid overflow.
_SQUARE_SPLIT_BASE = 10**18
_VALUE_SPLIT_BASE = 10**9


def _split_square(value: str) -> tuple[str, str]:
    """Return SQL for two bigints such that ``high * _SQUARE_SPLIT_BASE + low == value ** 2``."""
    high = f"({value} div {_VALUE_SPLIT_BASE})"
    low = f"({value} % {_VALUE_SPLIT_BASE})"
    cross_term = f"(2 * {high} * {low})"
    return (
        f"({high} * {high} + {cross_term} div {_VALUE_SPLIT_BASE})",
        f"({cross_term} % {_VALUE_SPLIT_BASE} * {_VALUE_SPLIT_BASE} + {low} * {low})",
    )


def _cast_to_decimal(value: str) -> str:
    return f"CAST({value} AS decimal(19,0))"


def build_moment_terms() -> dict[str, str]:
    """Return SQL for a row's contribution to ``MOMENT_COLUMNS``; a null ``amount`` adds nothing."""
    cents = to_cents("amount")
    return dict(
        zip(
            MOMENT_COLUMNS,
            [
                "bigint(amount IS NOT NULL)",
                *map(_cast_to_decimal, (cents, *_split_square(cents))),
            ],
        )
    )


def with_zscore(df: DataFrame) -> DataFrame:
    """Add ``prior_mean`` and the ``zscore`` of ``amount`` from the sums in ``MOMENT_COLUMNS``.

    The z-score is null if the amount is null, or if the history has fewer than two amounts or zero
    variance. Squares are centered on the mean, truncated to whole cents, before casting to double.
    """
    count = _cast_to_decimal("amount_count")
    with_center_df = with_columns(
        with_columns(
            df, _centre="IF(amount_count > 0, cents_sum div amount_count, NULL)"
        ),
        _excess=f"bigint(cents_sum - {count} * _centre)",
    )
    high, low = _split_square("_centre")
    centered_df = with_columns(
        with_center_df,
        _high=f"squares_high - {count} * {high}",
        _low=f"squares_low - {count} * {low} - {_cast_to_decimal('2 * _excess')} * _centre",
        _fraction="try_divide(_excess, amount_count)",
    )
    exact_sum = f"double(try_add(try_multiply(_high, {_SQUARE_SPLIT_BASE}), _low))"
    sum_of_squares = f"coalesce({exact_sum}, double(_high) * {_SQUARE_SPLIT_BASE} + double(_low)) - _excess * _fraction"
    stddev = f"sqrt(try_divide({sum_of_squares}, amount_count - 1))"
    return with_columns(
        centered_df,
        prior_mean="try_divide(double(cents_sum), amount_count * 100)",
        zscore=f"try_divide({to_cents('amount')} - _centre - _fraction, {stddev})",
    ).drop("_centre", "_excess", "_high", "_low", "_fraction")
