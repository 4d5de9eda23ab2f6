"""Small synthetic tables covering ties, boundary values, duplicates, nulls and malformed text."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import at
from tillwatch.schemas import METRIC_SAMPLES

CITIES = [
    {"city": "Jakarta", "lat": -6.2, "lon": 106.85},
    {"city": "Batavia", "lat": -6.2, "lon": 106.85},
    {"city": "Bandung", "lat": -6.92, "lon": 107.62},
    {"city": "Eastedge", "lat": -17.0, "lon": 179.9},
    {"city": "Westedge", "lat": -17.0, "lon": -179.9},
    {"city": "Nowhere", "lat": 1.0, "lon": None},
]
SOURCES = ["bca", "mandiri", "gopay", "ovo", "visa"]
USERS = ["pool"] * 6 + ["ann1", "bob2", "cy33", "", "ANN1", "é", "😀", "ｚ"]
MIB = 1 << 20


def payload(**overrides: object) -> dict:
    """Build a valid payload and apply overrides. Set a field to ``...`` to omit it."""
    fields = {
        "transaction_id": "t-1",
        "user_id": "0042001700",
        "amount": "1500.00",
        "transaction_timestamp": "2026-01-15T10:00:00Z",
        "location_city": "Jakarta",
        "source": "bca",
        "schema_version": "1.0",
        "transaction_type": "PAYMENT",
        **overrides,
    }
    return {name: value for name, value in fields.items() if value is not ...}


def make_request(request_id: int, body: dict | str | None, route: str = "bca") -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_id": request_id,
        "route": route,
        "received_at": at(request_id * 20),
        "body": text,
    }


def make_message(
    offset: int, value: dict | str | bytes | None, topic: str = "transactions.bca"
) -> dict:
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": topic,
        "partition_no": 0,
        "offset_no": offset,
        "broker_ts": at(offset % 1000 * 20),
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def make_transaction(user: str | None, minutes: float, **overrides: object) -> dict:
    """Build a valid Silver transaction row and apply overrides."""
    return {
        "transaction_id": f"{user}-{minutes}",
        "user_id": user,
        "amount": Decimal(100),
        "transaction_timestamp": at(minutes),
        "location_city": "Jakarta",
        "source": "bca",
        "ingested_at": at(minutes + 5),
        **overrides,
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    return {
        "gateway_requests": _generate_requests(rng),
        "transaction_messages": _generate_transaction_messages(rng),
        "silver_transactions": _generate_silver_rows(rng),
        "gold_alerts": _add_duplicates(
            rng, [_generate_alert(rng) for _ in range(160)] + [{}]
        ),
        "alert_messages": _generate_alert_messages(rng),
        "fraud_labels": _generate_labels(rng),
        "city_locations": CITIES,
        "metric_samples": _add_duplicates(rng, _samples(rng)),
        "table_snapshots": snapshots,
        "table_files": _generate_file_metadata(rng, snapshots),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _drop_random_fields(rng: random.Random, row: dict) -> dict:
    return {name: value for name, value in row.items() if rng.random() > 0.06}


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp on or near a minute, window, hour, day or month boundary."""
    base = rng.choice([at(), at(), at(days=1), at(days=16, hours=14), at(days=-45)])
    minutes = rng.choice([-10, -1, 0, 0, 1, 2, 9, 10, 11, 20, 50, 59, 60, 61, 120])
    return base + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, -1, 1, 30_500_000])
    )


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        event_time = _generate_timestamp(rng)
        row = {
            "transaction_id": rng.choice([f"t-{rng.randrange(450)}"] * 20 + [""]),
            "user_id": rng.choice(USERS),
            "amount": Decimal(
                rng.choice(["0", "-5.25", "0.10", "70", "10000000", "10000000.01"])
            ),
            "transaction_timestamp": event_time,
            "location_city": rng.choice(
                [city["city"] for city in CITIES] + ["jakarta", ""]
            ),
            "source": rng.choice(SOURCES * 2 + ["BCA", ""]),
            "schema_version": rng.choice(["1.0", "2.0"]),
            "transaction_type": rng.choice(["PAYMENT", "REFUND", "payment", ""]),
            "no_rekening": rng.choice([None] * 20 + ["", "0011", "not a token"]),
            "cashback_amount": rng.choice([None, Decimal("1.05")]),
            "merchant_name": rng.choice([None, "", ' "quoted"\n\\ ']),
            "merchant_category": rng.choice([None, "Fuel", "Dining"]),
        }
        delay = timedelta(
            minutes=rng.choice([-90, -5, 0, 5, 5, 5, 15, 120, 60 * 24 * 20])
        )
        rows.append(
            {
                **_drop_random_fields(rng, row),
                "ingested_at": event_time.replace(microsecond=0) + delay,
            }
        )
    rows += [make_transaction("pool", 3)] * 30
    rows += [
        make_transaction("same", minutes, amount=Decimal("0.10"))
        for minutes in range(7)
    ]
    rows += [
        make_transaction("free", minutes / 10, amount=None) for minutes in range(7)
    ]
    rows += [
        make_transaction("1969", -29_474_521 + step / 4, ingested_at=at())
        for step in range(8)
    ]
    rows.append({"ingested_at": at()})
    # Build a chain of users, each sharing an account with the next.
    user_chain = rng.sample(range(100, 140), 40)
    for i, user_pair in enumerate(zip(user_chain, user_chain[1:])):
        rows += [
            make_transaction(f"u{user}", i, no_rekening=f"acc{i}") for user in user_pair
        ]
    rows.append(make_transaction(f"u{user_chain[0]}", 0, transaction_id="confirmed"))
    rows.append(make_transaction(f"u{user_chain[30]}", 0, transaction_id="confirmed"))
    return _add_duplicates(rng, rows)


def _generate_labels(rng: random.Random) -> list[dict]:
    labels = [(f"t-{rng.randrange(500)}", rng.random() < 0.3) for _ in range(300)]
    return [
        {
            "transaction_id": transaction_id,
            "is_fraud": is_fraud,
            "labeled_at": at(days=rng.choice([2, 40])),
        }
        for transaction_id, is_fraud in [*labels, ("confirmed", True)]
    ]


def _generate_alert(rng: random.Random) -> dict:
    window_start = rng.choice([_generate_timestamp(rng), at(rng.randrange(0, 200, 5))])
    array_size = rng.randrange(4)
    row = {
        "user_id": rng.choice(["pool", "pool", "ann1", "", "stranger", "ANN1"]),
        "window_start": window_start,
        "window_end": window_start
        + timedelta(seconds=rng.choice([600, 600, 600, 0, 2, -90, 3000])),
        "txn_count": rng.choice([0, 1, 6, 7]),
        "total_amount": Decimal(rng.choice(["10.01", "-3", "700"])),
        "transaction_ids": rng.choices(
            [None, *(f"t-{n}" for n in range(25))], k=array_size
        ),
        "sources": rng.choices(
            [None, *SOURCES], k=rng.choice([array_size, array_size, 2])
        ),
        "cities": rng.choices(
            ["Jakarta", "Éden", ""], k=rng.choice([array_size, array_size, 1])
        ),
        "alert_type": rng.choice(
            ["velocity"] * 4 + ["high_amount", "geo_anomaly", "Velocity"]
        ),
        "detected_at": _generate_timestamp(rng),
    }
    return _drop_random_fields(rng, row)


def _generate_payload(rng: random.Random, source: str) -> dict | str | None:
    """Return a random payload that is either valid or deliberately invalid."""
    tz = timezone(timedelta(hours=rng.choice([0, 7, -3])))
    event_time = at(
        rng.choice([0, 1, 2, 3, 9, 10, 40]), microseconds=rng.choice([0, 1])
    )
    fields = payload(
        transaction_id=f"t-{rng.randrange(420, 480)}",
        user_id=rng.choice(["0042001700"] * 3 + [" 0042001700\t", "", "abcd"]),
        amount=rng.choice(["10.50", "0", "2.5e4", "7.100"]),
        transaction_timestamp=event_time.astimezone(tz).isoformat(rng.choice("T ")),
        source=source,
    )
    overrides = rng.choice(
        [{}] * 12
        + [{"no_rekening": value} for value in ("0987654321", "", None, "12-34", 5)]
        + [{"cashback_amount": value} for value in (2.5, -0.125, "2.5")]
        + [{"amount": value} for value in (12, "1.005", "-1", "1,000", None)]
        + [
            {"transaction_timestamp": value}
            for value in (1768471200, "2026-02-30T00:00:00", ...)
        ]
        + [
            {"schema_version": "2.0", "merchant_category": " Fuel "},
            {"merchant_category": "Fuel"},
        ]
        + [
            {"source": ...},
            {"source": "other"},
            {"user_id": 7},
            {"Amount": None, "x": {"y": 1}},
        ]
    )
    body = payload(**{**fields, **overrides})
    text = json.dumps(body)
    return rng.choice([body] * 30 + [None, "", "[]", text[:40], text + "}"])


def _generate_requests(rng: random.Random) -> list[dict]:
    routes = rng.choices(SOURCES * 6 + ["BCA", "bca "], k=200)
    return [
        make_request(i, _generate_payload(rng, route), route)
        for i, route in enumerate(routes)
    ]


def _generate_offsets(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(MIB - count // 2, MIB + count * 2 // 3), count - 1) + [
        5 * MIB
    ]


def _generate_transaction_messages(rng: random.Random) -> list[dict]:
    rows = [make_message(0, b"\xff\xfe")]
    for offset in _generate_offsets(rng, 200):
        source = rng.choice(SOURCES * 4 + ["stray"])
        row = make_message(
            offset, _generate_payload(rng, source), f"transactions.{source}"
        )
        rows.append(
            {
                **row,
                "partition_no": offset % 2,
                "msg_key": rng.choice([None, b"", b"k"]),
            }
        )
    return rows


def _generate_alert_messages(rng: random.Random) -> list[dict]:
    def to_json_value(value: object) -> object:
        return value.isoformat() if isinstance(value, datetime) else float(value)

    rows = [make_message(0, "{", "fraud.alerts"), make_message(1, None, "fraud.alerts")]
    for offset in _generate_offsets(rng, 120):
        alert = {
            name: [item for item in value if item] if isinstance(value, list) else value
            for name, value in _generate_alert(rng).items()
        }
        topic = rng.choice(["fraud.alerts"] * 15 + ["other"])
        rows.append(
            make_message(offset, json.dumps(alert, default=to_json_value), topic)
        )
    return rows


def _samples(rng: random.Random) -> list[dict]:
    rows = []
    bucket_metric = "ingestion_duration_seconds_bucket"
    for instance in ("a", "b"):
        sample_time, is_unhealthy, counters = at(), True, {}
        for _ in range(260):
            sample_time += timedelta(
                seconds=rng.choice([60] * 30 + [120] * 20 + [300, 300, 300.000001])
            )
            is_unhealthy ^= rng.random() < 0.02
            if rng.random() < 0.03:
                counters.clear()
            n_requests = rng.choice([0, 20, 20, 20, 40])
            increments = {
                ("ingestion_requests_total", "job=gateway,source=bca"): n_requests,
                ("ingestion_errors_total", "job=gateway,source=bca"): n_requests
                / (5 if is_unhealthy else 20),
                **{
                    (bucket_metric, f"job=gateway,le={upper_bound}"): n_requests
                    * fraction
                    for upper_bound, fraction in (
                        ("0.5", 0.5),
                        ("2.5", 0.75 if is_unhealthy else 1),
                        ("10", rng.choice([0.75, 1]) if is_unhealthy else 1),
                        ("+Inf", 1),
                        ("many", 1),
                    )
                },
            }
            counters = {
                series: counters.get(series, 0) + delta
                for series, delta in increments.items()
            }
            broker_labels = "job=broker,mountpoint=/var/lib/broker" + (
                "-logs" if instance == "b" else ""
            )
            last_success_ts = math.floor(sample_time.timestamp()) - (
                172_801 if is_unhealthy else 172_799
            )
            gauges = {
                ("silver_writer_lag_seconds", "job=silver-writer"): 600 + is_unhealthy,
                ("up", "job=fraud-detection"): not is_unhealthy,
                ("up", "job=fraud-detection-canary"): 0,
                ("node_filesystem_size_bytes", broker_labels): rng.choice(
                    [100] * 80 + [0]
                ),
                ("node_filesystem_free_bytes", broker_labels): 15 - is_unhealthy,
                ("disk_storage_total_bytes", "job=object-store"): 100,
                ("disk_storage_used_bytes", "job=object-store"): 85 + is_unhealthy,
                (
                    "maintenance_last_success_timestamp",
                    "job=maintenance",
                ): last_success_ts,
            }
            for (metric, labels), value in {**counters, **gauges}.items():
                value = rng.choice(
                    [float(value)] * 150 + [math.nan, math.inf, -math.inf, None]
                )
                if value is not None:
                    series = f"instance={instance},{labels}"
                    rows.append(
                        dict(zip(METRIC_SAMPLES, (metric, series, sample_time, value)))
                    )
    return rows


def _generate_snapshots(rng: random.Random) -> list[dict]:
    cutoff = datetime(2026, 3, 25, 3, tzinfo=timezone.utc)
    max_offset_hours = {
        "a.silver.transactions": 4,
        "a.gold.fraud_alerts": 2,
        "idle.silver.transactions": -2,
    }
    table_names = rng.choices(list(max_offset_hours), k=45)
    return [
        {
            "snapshot_id": snapshot_id,
            "table_name": table_name,
            "committed_at": cutoff
            + timedelta(hours=rng.randint(-6, max_offset_hours[table_name])),
            "commit_kind": "append",
        }
        for snapshot_id, table_name in zip(
            rng.sample(range(1000), len(table_names)), table_names
        )
    ]


def _generate_file_metadata(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    snapshot_ids = [snapshot["snapshot_id"] for snapshot in snapshots] + [-1]
    sizes = [0, 5, 256 * MIB - 1, 256 * MIB, 1024 * MIB, 1024 * MIB + 1]
    return [
        {
            "file_path": f"file-{i}",
            "table_name": rng.choice(snapshots)["table_name"],
            "partition_day": rng.choice(
                [None, *(date(2026, 3, day) for day in range(1, 9))]
            ),
            "size_bytes": rng.choice(sizes),
            "record_count": rng.randrange(100),
            "added_snapshot_id": rng.choice(snapshot_ids),
            "removed_snapshot_id": rng.choice([None, rng.choice(snapshot_ids)]),
        }
        for i in range(160)
    ]
