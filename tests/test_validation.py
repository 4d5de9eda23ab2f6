"""Test payload validation against a Python reference. Bodies are synthetic, and most are deliberately invalid."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from tests import plain_rules
from tests.odd_tables import make_message, payload, make_request
from tests.support import at, frame, collect_dicts, collect_tuples, write_tables
from tillwatch.contracts import PAYLOAD_FIELDS
from tillwatch.operators import messages, validation
from tillwatch.queries.topics import invalid_message_audit
from tillwatch.schemas import GOLD, MESSAGES, REQUESTS, SILVER

NUMBER_CASES = """
    0 -0 -0.00 12 12.5 12.50 12.500 12.505 0.01 0.001 -0.01 007 +1 1. .5 1,000 1e2 1E+2 1e-2
    1e-3 100e-4 1200e-4 1.5e 0e999999 1e999999 1e-999999999 9999999999999999.99 9999999999999999.995
    10000000000000000 1e16 1e15 1234567890123456.78e0 1.0000000000000000000000000000000000000001
    1.0000000000000000000000000000000000000000 0.005 -0.005 2.675 NaN Infinity 0x10 ١٢ 1d""".split()
TIMESTAMP_CASES = """2024-01-01T07:00:00+07:00 2024-02-29T23:59:59.999999-23:59 2023-02-29T00:00:00Z 2024
    2024-01-01 2024-01-01T00:00 2024-01-01T24:00:00 2024-01-01T00:00:60 2024-01-01T00:00:00.1234567
    2024-01-01T00:00:00. 2024-01-01T00:00:00.5 2024-01-01t00:00:00 2024-01-01T00:00:00z 1704067200
    2024-01-01T00:00:00+0700 2024-01-01T00:00:00+07:60 2024-13-01T00:00:00 0000-01-01T00:00:00
    0001-01-01T00:00:00 0001-01-01T00:00:00+01:00 9999-12-31T23:59:59 9999-12-31T23:59:59-01:00
    1582-10-10T00:00:00 1969-12-31T23:59:59.5Z 2024-03-10T02:30:00""".split()
EPOCH_CASES = """
    0 1704067200 20000000000 20000000001 9999999999999 10000000000000 -1 -0 1704067200.0
    1e9""".split()
JSON_VALUE_CASES = [
    "null",
    "true",
    "7",
    '""',
    '"x"',
    "[]",
    "{}",
    '" abcd\\u00a0"',
    '"\\u001fabcd"',
    '"ABCD"',
]

# Valid JSON members that Spark's built-in parser rejects, and nested fields named like the top-level amount.
UNKNOWN_FIELD_CASES = [
    f'"x":{"9" * 1200}',
    f'"x":{"[" * 1100}{"]" * 1100}',
    f'"{"n" * 60_000}":1',
    '"x":{"a":1,"a":[2,{"b":"}"}]}',
    '"x":{"amount":1,"total_amount":1}',
    '"x":{"amount":100.000000000000000001}',
]


def prepend_json_member(member: str, body: str | None) -> str | None:
    return body and body.replace("{", "{" + member + ",", 1)


def make_body_with_raw_field(
    field_name: str, raw_json: str, **overrides: object
) -> str:
    """Build a valid request body, then replace one field's value with raw JSON text."""
    return json.dumps(payload(**{**overrides, field_name: "@"})).replace(
        '"@"', raw_json
    )


def make_request_cases() -> list[tuple[str, str | None]]:
    valid_body = json.dumps(payload())
    bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{valid_body}]",
        f" {valid_body}\n",
        f"\ufeff{valid_body}",
        "{}",
    ]
    bodies += [
        valid_body + suffix for suffix in (" x", valid_body, ",1", "]", ",1]", "\x00")
    ]
    bodies += [
        valid_body[:-1] + suffix
        for suffix in (",}", ',"amount":"1"}', ',"\\u0061mount":"1"}')
    ]
    bodies += [
        valid_body[:-1] + ',"Amount":1,"a.b":{"amount":2.5e0}}',
        valid_body.replace('"', "'"),
    ]
    bodies += [
        valid_body.replace("user_id", "\\u0075ser_id"),
        valid_body.replace("Jak", "J\tak"),
    ]
    bodies += [
        json.dumps(payload(**{f"extra{n}": n for n in range(50)}, note="x" * 200_000))
    ]
    bodies += [
        make_body_with_raw_field("amount", template.format(n))
        for n in NUMBER_CASES
        for template in ("{}", '"{}"')
    ]
    bodies += [
        make_body_with_raw_field("amount", raw_json) for raw_json in ('" 1"', '"1\\n"')
    ]
    bodies += [
        make_body_with_raw_field("transaction_timestamp", f'"{timestamp}"')
        for timestamp in TIMESTAMP_CASES
    ]
    bodies += [
        make_body_with_raw_field("transaction_timestamp", epoch)
        for epoch in EPOCH_CASES
    ]
    bodies += [
        make_body_with_raw_field("schema_version", version)
        for version in ("1.0", '"1.0 "', '"3.0"')
    ]
    bodies += [json.dumps(payload(**{name: ...})) for name in payload()]
    bodies += [
        make_body_with_raw_field(name, value)
        for name in PAYLOAD_FIELDS
        for value in JSON_VALUE_CASES
    ]
    bodies += [
        make_body_with_raw_field("merchant_category", value, schema_version="2.0")
        for value in JSON_VALUE_CASES
    ]
    bodies += [
        json.dumps(payload(location_city=f"{pad}A B{pad}"))
        for pad in plain_rules.WHITESPACE
    ]
    bodies += [
        json.dumps(
            payload(source="ovo", amount="x", user_id="X", transaction_timestamp="")
        )
    ]
    precision_cases = (
        "1234567890123456.78e0",
        "1.00000000000000001e0",
        "1e2",
        "1." + "0" * 1200,
        '"5"',
    )
    bodies += [
        prepend_json_member(member, make_body_with_raw_field("amount", n))
        for member in UNKNOWN_FIELD_CASES
        for n in precision_cases
    ]
    bodies += [
        make_body_with_raw_field("amount", n).replace('"amount"', '"\\u0061mount"')
        for n in precision_cases
    ]
    bodies += [
        make_body_with_raw_field(name, '{"a":1,"a":2}') for name in PAYLOAD_FIELDS
    ]
    rng = random.Random(3)
    for _ in range(300):
        index = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:index] + rng.choice(' "\\,:{}[]0e.-') + valid_body[index + 1 :]
        )

    cases = [("bca", body) for body in bodies]
    cases += [
        ("ovo", make_body_with_raw_field("cashback_amount", n, source="ovo"))
        for n in NUMBER_CASES + JSON_VALUE_CASES
    ]
    cases += [("gopay", json.dumps(payload(source="gopay", schema_version="2.0")))]
    # Repeat every case with a prepended member that forces the fallback to the exact parser.
    cases += [
        (route, prepend_json_member('"y":{"a":0,"a":0}', body)) for route, body in cases
    ]
    return cases + [(route, valid_body) for route in ("BCA", "", "bca/1.0", "visa")]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        make_request(request_id, body, route)
        for request_id, (route, body) in enumerate(make_request_cases())
    ]
    return validation.validate_requests(
        frame(spark, REQUESTS, rows).repartition(1)
    ).cache()


def test_request_validation_matches_python_reference(judged):
    cases, error_codes = make_request_cases(), set()
    for row in collect_dicts(judged):
        route, body = cases[row["request_id"]]
        errors, fields = plain_rules.validate_request(route, body)
        assert row["errors"] == errors, body
        if not errors:
            assert {name: row[name] for name in PAYLOAD_FIELDS} == fields, body
        error_codes.update(errors)
    assert len(error_codes) == 8


def test_message_decoding_matches_python_reference(spark):
    values = [body and body.encode() for _, body in make_request_cases()]
    values.append(json.dumps(payload()).encode().replace(b"Jak", b"\xff"))
    messages_df = frame(
        spark,
        MESSAGES,
        (make_message(offset, value) for offset, value in enumerate(values)),
    )
    for row in collect_dicts(messages.decode_transactions(messages_df.repartition(1))):
        actual = (
            {name: row[name] for name in PAYLOAD_FIELDS}
            if row["reason"] is None
            else None
        )
        assert actual == plain_rules.decode(values[row["offset_no"]]), values[
            row["offset_no"]
        ]


def test_valid_requests_round_trip_through_message_encoding(judged):
    valid_df = judged.filter("size(errors) = 0")
    decoded_df = messages.decode_transactions(
        messages.encode_transactions(valid_df, ["request_id"])
    )
    assert collect_tuples(
        decoded_df, "request_id", *PAYLOAD_FIELDS, "reason"
    ) == collect_tuples(valid_df, "request_id", *PAYLOAD_FIELDS, "NULL")


def test_alert_validation_checks_schema_only(spark):
    alert = {
        "user_id": "u",
        "alert_type": "unheard of",
        **dict.fromkeys(
            ("window_start", "window_end", "detected_at"), "2026-01-15T10:00:00Z"
        ),
        "txn_count": 0,
        "total_amount": -1.5,
    }
    cases = [
        ({}, None),
        (
            {
                "txn_count": 6.0,
                "cities": [],
                "sources": None,
                "transaction_ids": ["a", "a"],
            },
            None,
        ),
        ({"txn_count": 2**31 - 1, "total_amount": 1e15, "extra": {}}, None),
        *(
            ({"txn_count": count}, "bad_field")
            for count in (6.5, "6", 2**31, None, True)
        ),
        *(
            ({"cities": items}, "bad_field")
            for items in (["a", None], [None], [1], "a", [["a"]])
        ),
        *(
            ({"total_amount": total}, "bad_amount")
            for total in ("1.00", 1.005, 1e16, None)
        ),
        *(
            ({"window_end": timestamp}, "bad_timestamp")
            for timestamp in (1768471200, "soon", None)
        ),
        ({"user_id": 5}, "bad_field"),
    ]
    rows = (
        make_message(offset, alert | overrides)
        for offset, (overrides, _) in enumerate(cases)
    )
    decoded_df = messages.decode_alerts(frame(spark, MESSAGES, rows).repartition(1))
    assert collect_tuples(decoded_df, "offset_no", "reason") == list(
        enumerate(reason for _, reason in cases)
    )


def test_unknown_fields_are_ignored_in_alerts_and_reported_as_schema_drift(spark):
    timestamps = dict.fromkeys(
        ("window_start", "window_end", "detected_at"), "2026-01-15T10:00:00Z"
    )
    alert = json.dumps(
        {"user_id": "u", "alert_type": "t", "cities": ["é"], **timestamps}
    )
    alert = prepend_json_member(
        '"txn_count":6e0,"total_amount":1234567890123456.78e0', alert
    )
    messages_df = frame(
        spark,
        MESSAGES,
        (
            make_message(0, prepend_json_member(member, alert))
            for member in UNKNOWN_FIELD_CASES
        ),
    )
    decoded = collect_tuples(
        messages.decode_alerts(messages_df),
        "reason",
        "txn_count",
        "total_amount",
        "cities",
    )
    assert decoded == [(None, 6, Decimal("1234567890123456.78"), ["é"])] * len(
        UNKNOWN_FIELD_CASES
    )

    requests = (
        make_request(0, prepend_json_member(member, json.dumps(payload())))
        for member in UNKNOWN_FIELD_CASES
    )
    drift_df = validation.detect_schema_drift(frame(spark, REQUESTS, requests))
    assert collect_tuples(drift_df, "field_name", "request_count") == [
        ("n" * 60_000, 1),
        ("x", 5),
    ]


def test_alerts_round_trip_with_microsecond_precision(spark):
    timestamps = dict.fromkeys(
        ("window_start", "window_end", "detected_at"), at(microseconds=1)
    )
    alert = {
        "user_id": "",
        "txn_count": 6,
        "cities": [],
        "sources": ["é"],
        "alert_type": "any",
    }
    alerts_df = frame(
        spark,
        GOLD,
        [alert | timestamps | {"total_amount": Decimal("9999999999999999.99")}],
    )
    encoded_df = messages.encode_alerts(alerts_df)
    assert collect_dicts(
        messages.decode_alerts(encoded_df).select(*GOLD)
    ) == collect_dicts(alerts_df)
    assert collect_dicts(messages.decode_trusted_alerts(encoded_df)) == collect_dicts(
        alerts_df
    )


def test_invalid_messages_are_counted_by_reason(spark, tmp_path):
    values = [payload(), None, b"\xff", "{", payload(amount=1), payload(amount="-1")]
    transactions = [make_message(offset, value) for offset, value in enumerate(values)]
    data_dir = write_tables(
        tmp_path,
        transaction_messages=[
            *transactions,
            make_message(0, None, "transactions.stray"),
        ],
        alert_messages=[make_message(0, "{}", "fraud.alerts")],
    )
    assert collect_tuples(
        invalid_message_audit(spark, data_dir).drop("arrival_date")
    ) == [
        ("fraud.alerts", 1, 1, 0, 0, 1, 0, 0),
        ("transactions.bca", 6, 5, 2, 1, 1, 1, 0),
    ]


def test_silver_has_every_contract_field():
    assert set(SILVER) == {*PAYLOAD_FIELDS, "ingested_at"}
    assert list(SILVER)[-2:] == ["ingested_at", "merchant_category"]
