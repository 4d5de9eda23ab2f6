"""SQL expressions for exact arithmetic on monetary amounts."""

from __future__ import annotations

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents."""
    return f"bigint({amount} * 100)"


def from_cents(cents: str) -> str:
    """Convert integer cents to an amount; the inverse of :func:`to_cents`."""
    return f"CAST({cents} * 0.01 AS {MONEY_TYPE})"


def coalesce_to_zero(total: str) -> str:
    """Cast a total to ``TOTAL_TYPE``, replacing the null from an empty sum with 0."""
    return f"CAST(coalesce({total}, 0) AS {TOTAL_TYPE})"


def mean(value: str) -> str:
    """Compute the mean as exact sum / count; ``avg`` would limit it to six decimal places."""
    return f"try_divide(double(sum({value})), count({value}))"


def checked_cast_to_money(total: str) -> str:
    """Cast a total to ``MONEY_TYPE``, failing the job on overflow regardless of ANSI mode."""
    overflow_error = (
        f"raise_error('The total_amount of an alert does not fit {MONEY_TYPE}')"
    )
    return (
        f"IF(abs({total}) >= {10**16}, {overflow_error}, CAST({total} AS {MONEY_TYPE}))"
    )
