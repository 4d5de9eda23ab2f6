"""Serialize transactions and alerts to topic messages, and deserialize messages to rows.

Decoding keeps every record and sets ``reason`` on invalid ones, so that a job can quarantine them
instead of storing partially parsed rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillwatch.contracts import ALERT_TOPIC, PAYLOAD_FIELDS, SHARED_FIELDS, TOPIC_PREFIX
from tillwatch.functions.sql import all_of, with_columns
from tillwatch.functions.strict_json import (
    JsonField,
    parse_iso_timestamp,
    json_options_sql,
    with_json_fields,
)
from tillwatch.operators.validation import is_well_typed, with_payload
from tillwatch.schemas import EVIDENCE_COLUMNS, GOLD, to_ddl

INVALID_REASONS = (
    "not_text",
    "malformed_body",
    "bad_field",
    "bad_amount",
    "bad_timestamp",
)

_ALERT_STRING_FIELDS = ("user_id", "alert_type")
_ALERT_TIMESTAMP_FIELDS = ("window_start", "window_end", "detected_at")


def encode_transactions(
    transactions: DataFrame, headers: Sequence[str] = ()
) -> DataFrame:
    """Encode each transaction as a JSON message keyed by transaction ID.

    Uses the ``topic`` column if present, otherwise derives the topic from the source.
    """
    topic = (
        "topic" if "topic" in transactions.columns else f"'{TOPIC_PREFIX}' || source"
    )
    # Serialize the amount as a string so that consumers don't parse it as a float.
    fields = (
        "string(amount) AS amount" if name == "amount" else name
        for name in PAYLOAD_FIELDS
    )
    return transactions.selectExpr(
        f"{topic} AS topic",
        "binary(transaction_id) AS msg_key",
        f"{_to_json(fields)} AS msg_value",
        *headers,
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode each alert as a JSON message with a null key for the alert topic."""
    return alerts.selectExpr(
        f"'{ALERT_TOPIC}' AS topic",
        "binary(NULL) AS msg_key",
        f"{_to_json(GOLD)} AS msg_value",
    )


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Replace key and value with ``reason`` and the payload fields, without normalizing strings."""
    parsed_df = with_payload(_with_json_text(messages), "_json")
    optional_fields = [name for name in PAYLOAD_FIELDS if name not in SHARED_FIELDS]
    rules = {
        "bad_field": all_of(
            [JsonField(name).is_string for name in SHARED_FIELDS]
            + [*map(is_well_typed, optional_fields)]
        ),
        "bad_amount": "amount >= 0",
        "bad_timestamp": "transaction_timestamp IS NOT NULL",
    }
    return parsed_df.selectExpr(
        *_envelope_columns(messages), _reason_expr(rules), *PAYLOAD_FIELDS
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Replace key and value with ``reason`` and the Gold columns. Only the schema is validated."""
    numeric_fields = ("txn_count", "total_amount")
    parsed_df = with_columns(
        with_json_fields(
            _with_json_text(messages),
            "_json",
            GOLD,
            numeric_fields,
            lists=EVIDENCE_COLUMNS,
        ),
        **{name: JsonField(name).string for name in _ALERT_STRING_FIELDS},
        **{
            name: parse_iso_timestamp(JsonField(name).text)
            for name in _ALERT_TIMESTAMP_FIELDS
        },
        **{name: JsonField(name).strings for name in EVIDENCE_COLUMNS},
        txn_count=f"try_cast({JsonField('txn_count').exact_number(10, 0)} AS int)",
        total_amount=JsonField("total_amount").exact_number(18, 2),
    )
    rules = {
        "bad_field": all_of(
            [f"{name} IS NOT NULL" for name in (*_ALERT_STRING_FIELDS, "txn_count")]
            + [*map(is_well_typed, EVIDENCE_COLUMNS)]
        ),
        "bad_amount": "total_amount IS NOT NULL",
        "bad_timestamp": all_of(
            f"{name} IS NOT NULL" for name in _ALERT_TIMESTAMP_FIELDS
        ),
    }
    return parsed_df.selectExpr(
        *_envelope_columns(messages), _reason_expr(rules), *GOLD
    )


def decode_trusted_alerts(messages: DataFrame) -> DataFrame:
    """Decode alerts published by this library. This is the exact inverse of :func:`encode_alerts`."""
    alert_struct = (
        f"from_json(string(msg_value), '{to_ddl(GOLD)}', {json_options_sql()})"
    )
    return messages.selectExpr(f"inline(array({alert_struct}))")


def select_valid_rows(decoded_df: DataFrame, *columns: str) -> DataFrame:
    """Select columns from the valid rows of a decoded DataFrame that is not materialized.

    Spark would push a filter on ``reason`` below the JSON parsing and reparse for every field
    the filter reads. A generator that yields zero or one row avoids this predicate pushdown.
    """
    row_struct = f"struct({', '.join(columns)})"
    return decoded_df.selectExpr(
        f"inline(IF(reason IS NULL, array({row_struct}), NULL))"
    )


def _to_json(fields: Iterable[str]) -> str:
    return f"binary(to_json(struct({', '.join(fields)}), {json_options_sql()}))"


def _with_json_text(messages: DataFrame) -> DataFrame:
    return with_columns(messages, _json="try_validate_utf8(string(msg_value))")


def _envelope_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name not in ("msg_key", "msg_value")]


def _reason_expr(rules: Mapping[str, str]) -> str:
    rules = {"not_text": "_json IS NOT NULL", "malformed_body": "_is_object", **rules}
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{code}'"
        for code, condition in rules.items()
    )
    return f"CASE {cases} END AS reason"
