"""Schemas for every table the library reads. Schemas are declared, never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.contracts import (
    SOURCE_SPECIFIC_FIELDS,
    PAYLOAD_FIELDS,
    get_contracts_with_field,
    get_field_type,
)
from tillwatch.functions.money import MONEY_TYPE
from tillwatch.functions.sql import literal

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

PAYLOAD = {name: get_field_type(name) for name in PAYLOAD_FIELDS}

_POST_V1_FIELDS = [
    name
    for name in SOURCE_SPECIFIC_FIELDS
    if all(contract.version != "1.0" for contract in get_contracts_with_field(name))
]
STAGING = {
    **{
        name: data_type
        for name, data_type in PAYLOAD.items()
        if name not in _POST_V1_FIELDS
    },
    "ingested_at": "timestamp",
}
SILVER = {**STAGING, **{name: PAYLOAD[name] for name in _POST_V1_FIELDS}}

EVIDENCE_COLUMNS = ("transaction_ids", "sources", "cities")
ALERT_KEY = ("user_id", "alert_type", "window_start", "window_end")
GOLD = {
    "user_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "txn_count": "int",
    "total_amount": MONEY_TYPE,
    **dict.fromkeys(EVIDENCE_COLUMNS, "array<string>"),
    "alert_type": "string",
    "detected_at": "timestamp",
}

REQUESTS = {
    "request_id": "bigint",
    "route": "string",
    "received_at": "timestamp",
    "body": "string",
}
MESSAGE_METADATA = {
    "topic": "string",
    "partition_no": "bigint",
    "offset_no": "bigint",
    "broker_ts": "timestamp",
}
MESSAGES = {**MESSAGE_METADATA, "msg_key": "binary", "msg_value": "binary"}
BRONZE = {**MESSAGES, "arrival_date": "date"}
QUARANTINED_MESSAGES = {**MESSAGE_METADATA, "reason": "string"}
QUARANTINED_REQUESTS = {
    "request_id": "bigint",
    "route": "string",
    "received_at": "timestamp",
    "errors": "array<string>",
}

LABELS = {"transaction_id": "string", "is_fraud": "boolean", "labeled_at": "timestamp"}
CITIES = {"city": "string", "lat": "double", "lon": "double"}
METRIC_SAMPLES = {
    "metric": "string",
    "labels": "string",
    "ts": "timestamp",
    "sample_value": "double",
}
SNAPSHOTS = {
    "snapshot_id": "bigint",
    "table_name": "string",
    "parent_id": "bigint",
    "committed_at": "timestamp",
    "commit_kind": "string",
}
DATA_FILES = {
    "file_path": "string",
    "table_name": "string",
    "partition_day": "date",
    "size_bytes": "bigint",
    "record_count": "bigint",
    "added_snapshot_id": "bigint",
    "removed_snapshot_id": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    columns = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from literals inlined in the query plan."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    if not values:
        return empty(spark, schema)
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS report({', '.join(schema)})"
    )
