"""Validate gateway requests against the payload contracts in one pass, without a shuffle.

Rules are evaluated in the order below. Failing any of the first three skips the remaining rules.

``unknown_route``    the route is not exactly one of the sources
``malformed_body``   the body is not one strict JSON object with unique top-level keys
``unknown_version``  the route has no contract for that ``schema_version``
``source_mismatch``  ``source`` is present and differs from the route
``bad_field``        a required string is missing, or a field has the wrong type
``bad_amount``       ``amount`` is not a whole number of cents from 0 up to 10^16
``bad_timestamp``    the event time is neither ISO 8601 nor epoch seconds or milliseconds
``bad_identifier``   a user or account number cannot be tokenized
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.contracts import (
    COMMON_FIELDS,
    CONTRACTS,
    FIELD_TYPES,
    IDENTIFIER_FIELDS,
    SOURCE_SPECIFIC_FIELDS,
    PAYLOAD_FIELDS,
    SOURCES,
    get_contracts_with_field,
)
from tillwatch.functions.cipher import can_tokenize
from tillwatch.functions.money import MONEY_TYPE
from tillwatch.functions.sql import (
    all_of,
    failed_rule_codes,
    with_columns,
    is_in,
    alias_columns,
)
from tillwatch.functions.strict_json import (
    JsonField,
    parse_epoch_timestamp,
    parse_exact_decimal,
    parse_iso_timestamp,
    strip_whitespace,
    with_json_fields,
    with_json_object,
)
from tillwatch.functions.time import utc_day

REQUIRED_STRING_FIELDS = (
    "transaction_id",
    "user_id",
    "location_city",
    "transaction_type",
)


def with_payload(df: DataFrame, json_column: str, strip: bool = False) -> DataFrame:
    """Parse a transaction payload into typed columns, with null for fields that fail to parse."""
    money_fields = [
        name for name, data_type in FIELD_TYPES.items() if data_type == MONEY_TYPE
    ]
    timestamp_field = JsonField("transaction_timestamp")
    parsed_df = with_json_fields(
        df, json_column, PAYLOAD_FIELDS, numbers=[*money_fields, timestamp_field.name]
    )
    string_exprs = {name: JsonField(name).string for name in PAYLOAD_FIELDS}
    field_exprs = {
        **{
            name: strip_whitespace(expr) if strip else expr
            for name, expr in string_exprs.items()
        },
        **{name: _round_to_cents(JsonField(name)) for name in money_fields},
        "amount": parse_exact_decimal(JsonField("amount").text, precision=18, scale=2),
        "transaction_timestamp": f"""CASE {timestamp_field.kind}
            WHEN 'STRING' THEN {parse_iso_timestamp(timestamp_field.text)}
            WHEN 'BIGINT' THEN {parse_epoch_timestamp(timestamp_field.text)} END""",
    }
    return with_columns(parsed_df, **field_exprs)


def _round_to_cents(field: JsonField) -> str:
    # Detect near-zero values as doubles; rescaling 1e-999999999 as a decimal would hang.
    return f"""CASE WHEN {field.is_number} THEN
        IF(abs(double({field.text})) < 0.001, 0BD, try_cast({field.text} AS {MONEY_TYPE})) END"""


def is_well_typed(name: str) -> str:
    """Build a check that a field is missing, null or parseable. Use after :func:`with_payload`."""
    return f"({JsonField(name).is_missing_or_null} OR {name} IS NOT NULL)"


def _in_contract(field: str) -> str:
    return is_in(
        "payload_contract",
        (contract.name for contract in get_contracts_with_field(field)),
    )


def _contract_name(version: str) -> str:
    """Build SQL for the contract name matching the route and version, or null if none matches."""
    name_expr = f"route || '/' || {version}"
    return f"IF({is_in(name_expr, (contract.name for contract in CONTRACTS))}, {name_expr}, NULL)"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, replacing ``body`` with ``payload_contract``, ``errors`` and payload fields.

    The fields are only meaningful where ``errors`` is empty: strings are stripped, fields outside
    the contract are null, and identifiers are still in plaintext.
    """
    source_field = JsonField("source")
    parsed_df = with_columns(
        with_payload(requests, "body", strip=True),
        payload_contract=_contract_name(JsonField("schema_version").string),
    )
    well_formed = all_of(
        [f"{name} IS NOT NULL" for name in REQUIRED_STRING_FIELDS]
        + [
            f"{is_well_typed(name)} OR NOT {_in_contract(name)}"
            for name in SOURCE_SPECIFIC_FIELDS
        ]
    )
    contract_exprs = {
        name: f"IF({_in_contract(name)}, {name}, NULL)"
        for name in SOURCE_SPECIFIC_FIELDS
    }
    normalized_df = with_columns(
        parsed_df, _well_formed=well_formed, source="route", **contract_exprs
    )

    content_rules = {
        "source_mismatch": f"{source_field.is_missing} OR {source_field.string} = route",
        "bad_field": "_well_formed",
        "bad_amount": "amount >= 0",
        "bad_timestamp": "transaction_timestamp IS NOT NULL",
        "bad_identifier": all_of(map(can_tokenize, IDENTIFIER_FIELDS)),
    }
    errors_expr = f"""CASE
        WHEN ({is_in("route", SOURCES)}) IS NOT TRUE THEN array('unknown_route')
        WHEN NOT _is_object THEN array('malformed_body')
        WHEN payload_contract IS NULL THEN array('unknown_version')
        ELSE {failed_rule_codes(content_rules)}
    END"""
    passthrough_columns = [name for name in requests.columns if name != "body"]
    return normalized_df.selectExpr(
        *passthrough_columns,
        "payload_contract",
        f"{errors_expr} AS errors",
        *PAYLOAD_FIELDS,
    )


def rejection_summary(requests: DataFrame) -> DataFrame:
    """Count requests by day, route and outcome (``accepted`` or the first failed rule)."""
    outcomes_df = (
        validate_requests(requests)
        .groupBy(
            *alias_columns(
                received_date=utc_day("received_at"),
                route="route",
                outcome="coalesce(get(errors, 0), 'accepted')",
            )
        )
        .agg(
            *alias_columns(request_count="count(*)", first_request_id="min(request_id)")
        )
    )
    return outcomes_df.selectExpr(
        "* EXCEPT (first_request_id)",
        "request_count / sum(request_count) OVER (PARTITION BY received_date, route) AS share",
        "first_request_id",
    )


def detect_schema_drift(requests: DataFrame) -> DataFrame:
    """Report top-level payload fields that are not in the contract, without their values."""
    version_expr = "_object['schema_version']"
    parsed_df = with_columns(
        with_json_object(requests, "body", "map<string, variant>"),
        schema_version=f"IF(schema_of_variant({version_expr}) = 'STRING', string({version_expr}), NULL)",
    )
    known_field_cases = " ".join(
        f"WHEN '{contract.name}' THEN {is_in('name', COMMON_FIELDS + contract.own_fields)}"
        for contract in CONTRACTS
    )
    unknown_fields = f"filter(map_keys(_object), name -> NOT CASE payload_contract {known_field_cases} END)"
    return (
        with_columns(parsed_df, payload_contract=_contract_name("schema_version"))
        .selectExpr(
            "route",
            "schema_version",
            f"explode({unknown_fields}) AS field_name",
            "received_at",
        )
        .groupBy("route", "schema_version", "field_name")
        .agg(
            *alias_columns(
                request_count="count(*)",
                first_seen_at="min(received_at)",
                last_seen_at="max(received_at)",
            )
        )
    )
