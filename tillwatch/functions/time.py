"""SQL date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from tillwatch.functions.sql import literal

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def ensure_timezone(value: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive values as UTC."""
    return value.replace(tzinfo=value.tzinfo or timezone.utc)


def timestamp_literal(value: datetime | date) -> str:
    """Build a SQL timestamp literal, treating dates and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return f"timestamp_micros({to_micros(ensure_timezone(value) - EPOCH)})"


def floor_div(value: str, divisor: int) -> str:
    """Return the exact integer quotient, rounded toward negative infinity, as a bigint."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def period_index(timestamp: str, duration: timedelta) -> str:
    """Return the index of the epoch-aligned period of ``duration`` containing ``timestamp``."""
    return floor_div(f"unix_micros({timestamp})", to_micros(duration))


def period_start(index: str, duration: timedelta) -> str:
    """Return the start timestamp of a period, given its :func:`period_index`."""
    return f"timestamp_micros(({index}) * {to_micros(duration)}L)"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def elapsed_time(start: str, end: str, unit: timedelta = SECOND) -> str:
    """Return the time from ``start`` to ``end`` as a fractional number of the given unit."""
    return f"({micros_between(start, end)} / {to_micros(unit)})"


def count_minute_boundaries(start: str, end: str) -> str:
    """Count the minute boundaries crossed: 00:00:59 to 00:01:01 gives 1."""
    return f"({period_index(end, MINUTE)} - {period_index(start, MINUTE)})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp, DAY)}))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def local_hour(timestamp: str, tz: str) -> str:
    """Return the hour of day, 0 to 23, in a time zone such as ``+07:00`` or ``Asia/Jakarta``."""
    local_time = f"from_utc_timestamp({timestamp}, {literal(tz)})"
    return f"int(pmod({period_index(local_time, HOUR)}, 24))"


def is_weekend(day: str) -> str:
    """Return true for Saturday and Sunday, and false for other days and null dates."""
    return f"coalesce(weekday({day}) >= 5, false)"
