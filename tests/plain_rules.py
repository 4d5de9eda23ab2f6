"""Row-by-row Python reference implementations of the payload rules and cipher for Spark tests."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache

import numpy as np

from tillwatch.contracts import (
    COMMON_FIELDS,
    CONTRACTS,
    PAYLOAD_FIELDS,
    SHARED_FIELDS,
    SOURCES,
)
from tillwatch.functions.time import EPOCH

# Exclude the four separator characters that Python treats as whitespace but Unicode does not.
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


class JsonNumber(str):
    """A JSON number preserved as its original text."""


def is_string(value: object) -> bool:
    return type(value) is str


def parse_json_object(text: str | None) -> dict | None:
    """Parse top-level fields. Nested objects stay tuples of pairs and may have duplicate keys."""
    try:
        hooks = {
            "parse_int": JsonNumber,
            "parse_float": JsonNumber,
            "parse_constant": int,
        }
        pairs = json.loads(text, object_pairs_hook=tuple, **hooks)
    except (TypeError, ValueError):
        return None
    return (
        dict(pairs)
        if isinstance(pairs, tuple) and len(dict(pairs)) == len(pairs)
        else None
    )


def parse_amount(value: object) -> Decimal | None:
    pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        return None
    amount = Decimal(value)
    if amount == 0:
        return Decimal(0)
    is_valid = (
        Decimal("0.01") <= amount < 10**16 and (Fraction(amount) * 100).denominator == 1
    )
    return amount if is_valid else None


def parse_timestamp(value: object) -> datetime | None:
    if isinstance(value, JsonNumber):
        if not re.fullmatch(r"\d{1,13}", value):
            return None
        return EPOCH + timedelta(
            milliseconds=int(value) * (1 if int(value) > 2e10 else 1000)
        )
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    )
    if not is_string(value) or not re.fullmatch(pattern, value, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(value)
        return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    except (ValueError, OverflowError):
        return None


def parse_optional_field(name: str, value: object) -> object:
    """Return the value to store for an optional field, or ``...`` if its type or range is invalid."""
    if value is None:
        return None
    if name != "cashback_amount":
        return value if is_string(value) else ...
    if not isinstance(value, JsonNumber) or not abs(float(value)) < 1e17:
        return ...
    rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**16 else ...


def is_tokenizable(value: object) -> bool:
    return not is_string(value) or bool(re.fullmatch("([0-9a-z]{4,36})?", value))


def validate_request(route: str, body: str | None) -> tuple[list[str], dict]:
    """Return a request's validation error codes and its normalized payload."""
    if route not in SOURCES:
        return ["unknown_route"], {}
    payload = parse_json_object(body)
    if payload is None:
        return ["malformed_body"], {}
    version = payload.get("schema_version")
    contracts = [
        contract
        for contract in CONTRACTS
        if (contract.source, contract.version) == (route, version)
    ]
    if not contracts or not is_string(version):
        return ["unknown_version"], {}

    optional_fields = {
        name: parse_optional_field(name, payload.get(name))
        for name in contracts[0].own_fields
    }
    row = (
        dict.fromkeys(PAYLOAD_FIELDS)
        | {name: payload.get(name) for name in COMMON_FIELDS}
        | optional_fields
    )
    row = {
        name: value.strip(WHITESPACE) if is_string(value) else value
        for name, value in row.items()
    }
    row |= {
        "source": route,
        "amount": parse_amount(payload.get("amount")),
        "transaction_timestamp": parse_timestamp(payload.get("transaction_timestamp")),
    }
    required = ("transaction_id", "user_id", "location_city", "transaction_type")
    violations = {
        "source_mismatch": payload.get("source", route) != route,
        "bad_field": ... in optional_fields.values()
        or not all(is_string(row[name]) for name in required),
        "bad_amount": row["amount"] is None,
        "bad_timestamp": row["transaction_timestamp"] is None,
        "bad_identifier": not (
            is_tokenizable(row["user_id"]) and is_tokenizable(row["no_rekening"])
        ),
    }
    return [code for code, failed in violations.items() if failed], row


def decode(value: bytes | None) -> dict | None:
    """Decode a transaction message into a row, or return None if it is invalid."""
    try:
        payload = parse_json_object(value.decode()) or {}
    except (AttributeError, UnicodeDecodeError):
        return None
    if not all(is_string(payload.get(name)) for name in SHARED_FIELDS):
        return None
    row = {
        name: parse_optional_field(name, payload.get(name)) for name in PAYLOAD_FIELDS
    }
    row["amount"] = parse_amount(payload["amount"])
    row["transaction_timestamp"] = parse_timestamp(payload["transaction_timestamp"])
    is_invalid = (
        None in (row["amount"], row["transaction_timestamp"]) or ... in row.values()
    )
    return None if is_invalid else row


def reference_velocity_alerts(rows: list[dict]) -> list[dict]:
    """Compute the expected velocity alerts for rows that arrive in a single batch."""
    minute, windows = timedelta(minutes=1), {}
    for row in rows:
        latest_start = row["transaction_timestamp"].replace(second=0, microsecond=0)
        for offset in range(10):
            windows.setdefault(
                (row["user_id"], latest_start - offset * minute), []
            ).append(row["amount"])
    watermark = max(row["transaction_timestamp"] for row in rows) - 15 * minute
    return [
        {
            "user_id": user,
            "window_start": start,
            "txn_count": len(amounts),
            "total_amount": sum(amounts),
        }
        for (user, start), amounts in windows.items()
        if len(amounts) > 5 and start + 10 * minute <= watermark
    ]
