"""Queries for raw request validation, tokenization and ingestion into Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.contracts import PAYLOAD_FIELDS
from tillwatch.functions.cipher import TokenKey
from tillwatch.functions.sql import alias_columns
from tillwatch.functions.strict_json import json_options_sql
from tillwatch.operators import marts, tokenization, validation
from tillwatch.plans import ingestion, rotation
from tillwatch.schemas import (
    GOLD,
    MESSAGES,
    PAYLOAD,
    QUARANTINED_REQUESTS,
    SILVER,
    to_ddl,
)
from tillwatch.sources.datasets import load, load_stream
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.streaming.chain import StreamingPipeline

# Keys for running the queries on sample data. They are not secret; the jobs have no default key.
SAMPLE_KEY = TokenKey("11112222333344445555666677778888", "a1b2c3d4e5f607")
NEXT_SAMPLE_KEY = TokenKey("9999aaaabbbbccccddddeeeeffff0000", "1a2b3c4d5e6f70")


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's payload contract and validation errors."""
    return validation.validate_requests(
        load(spark, data_dir, "gateway_requests")
    ).selectExpr(
        "request_id", "payload_contract", "size(errors) = 0 AS is_valid", "errors"
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests by day, route and rejection reason."""
    return validation.rejection_summary(load(spark, data_dir, "gateway_requests"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields that their contracts drop, to inform the next schema version."""
    return validation.detect_schema_drift(load(spark, data_dir, "gateway_requests"))


def tokenize_identifiers(
    spark: SparkSession, data_dir: str, key: TokenKey = SAMPLE_KEY
) -> DataFrame:
    """Return the user and account tokens for each request that has a user ID."""
    return tokenization.tokenize_requests(
        load(spark, data_dir, "gateway_requests"), key
    )


def ingest_requests(
    spark: SparkSession, data_dir: str, key: TokenKey = SAMPLE_KEY
) -> DataFrame:
    """Ingest all requests and return the published message or rejection reason for each."""
    lake = Lake(create_scratch_folder(spark, "ingest"))
    quarantine = lake.quarantine("gateway")
    requests_df = load(spark, data_dir, "gateway_requests")
    ingestion.ingest_requests(requests_df, key, lake.topics, quarantine)

    payload_columns = ("user_id", "no_rekening", "amount", "transaction_timestamp")
    payload_ddl = to_ddl({name: PAYLOAD[name] for name in payload_columns})
    accepted_df = lake.topics.folder.read(
        spark, {**MESSAGES, "request_id": "bigint"}
    ).selectExpr(
        "request_id",
        "'accepted' AS status",
        "string(NULL) AS reason",
        "topic",
        "string(msg_key) AS msg_key",
        f"inline(array(from_json(string(msg_value), '{payload_ddl}', {json_options_sql()})))",
    )
    rejected_df = quarantine.read(spark, QUARANTINED_REQUESTS).selectExpr(
        "request_id", "'rejected' AS status", "errors[0] AS reason"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def requests_to_silver_stream(
    spark: SparkSession, data_dir: str, key: TokenKey = SAMPLE_KEY
) -> DataFrame:
    """Stream the requests through the gateway and topics, and return the Silver table."""
    pipeline = StreamingPipeline(
        spark, Lake(create_scratch_folder(spark, "chain")), drain=True
    )
    pipeline.gateway(
        load_stream(spark, data_dir, "gateway_requests"), key
    ).awaitTermination()
    pipeline.silver_writer().awaitTermination()
    return pipeline.lake.silver.read(spark, SILVER).selectExpr(*PAYLOAD_FIELDS)


def requests_to_gold_stream(
    spark: SparkSession, data_dir: str, key: TokenKey = SAMPLE_KEY
) -> DataFrame:
    """Run the streaming pipeline end to end and return the alert mart built from Gold."""
    pipeline = StreamingPipeline(
        spark, Lake(create_scratch_folder(spark, "chain")), drain=True
    )
    pipeline.run(load_stream(spark, data_dir, "gateway_requests"), key)
    return marts.alert_mart(pipeline.lake.gold.read(spark, GOLD)).drop("detected_at")


def rotate_tokens(
    spark: SparkSession,
    data_dir: str,
    old_key: TokenKey = SAMPLE_KEY,
    new_key: TokenKey = NEXT_SAMPLE_KEY,
) -> DataFrame:
    """Re-tokenize Silver and Gold, and return row counts and total amounts per new token."""
    lake = Lake(create_scratch_folder(spark, "rotation"))
    source_dfs = (
        load(spark, data_dir, name) for name in ("silver_transactions", "gold_alerts")
    )
    rotation.rotate_tables(*source_dfs, old_key, new_key, lake)

    silver_df = lake.silver.read(spark, SILVER).selectExpr(
        "'silver' AS table_name", "user_id", "no_rekening", "amount"
    )
    gold_df = lake.gold.read(spark, GOLD).selectExpr(
        "'gold'", "user_id", "NULL", "total_amount"
    )
    grouped_by_token = silver_df.union(gold_df).groupBy(
        "table_name", "user_id", "no_rekening"
    )
    return grouped_by_token.agg(
        *alias_columns(row_count="count(*)", total_amount="sum(amount)")
    )


# SQL templates that parse the string {0} as an exact decimal or a timestamp; null if invalid.
PARSE_AMOUNT_SQL = r"""
CASE WHEN regexp_full_match({0}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
      AND try_cast({0} AS DECIMAL(38, 18)) = try_cast({0} AS DECIMAL(18, 2))
     THEN try_cast({0} AS DECIMAL(18, 2)) END"""
PARSE_TIMESTAMP_SQL = r"""
CASE WHEN regexp_full_match(
         {0}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')
     THEN try_cast({0} || if(regexp_matches({0}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
END"""

PARSED_REQUESTS_SQL = """
WITH valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS text FROM gateway_requests),
objects AS (
    SELECT *, CASE WHEN json_type(text) = 'OBJECT'
                    AND len(json_keys(text)) = list_unique(json_keys(text)) THEN text END AS doc
    FROM valid
),
contracts(route, version, own) AS (VALUES
    ('bca', '1.0', ['no_rekening', 'bca_terminal_id']),
    ('bca', '2.0', ['no_rekening', 'bca_terminal_id', 'merchant_category']),
    ('mandiri', '1.0', ['no_rekening', 'mandiri_channel']),
    ('gopay', '1.0', ['gopay_merchant_id', 'payment_method']),
    ('ovo', '1.0', ['ovo_merchant_name', 'cashback_amount']),
    ('visa', '1.0', ['card_last_four', 'merchant_category_code', 'merchant_name'])
)
SELECT request_id, o.route, received_at, doc, version, own
FROM objects o LEFT JOIN contracts c
    ON c.route = o.route AND '"' || c.version || '"' = CAST(doc -> 'schema_version' AS VARCHAR)
"""

VALIDATE_PAYLOADS_SQL = rf"""
WITH judged AS (
    SELECT request_id, route || '/' || version AS payload_contract, CASE
        WHEN route NOT IN ('bca', 'mandiri', 'gopay', 'ovo', 'visa') THEN ['unknown_route']
        WHEN doc IS NULL THEN ['malformed_body']
        WHEN version IS NULL THEN ['unknown_version']
        ELSE list_filter([
            CASE WHEN json_exists(doc, '$.source') AND (doc ->> 'source') IS DISTINCT FROM route
                THEN 'source_mismatch' END,
            CASE WHEN len(list_filter(
                    ['transaction_id', 'user_id', 'location_city', 'transaction_type'],
                    lambda f: json_type(doc, f) IS DISTINCT FROM 'VARCHAR'))
                + len(list_filter(own, lambda f: json_type(doc, f) <> 'NULL' AND if(
                    f = 'cashback_amount',
                    json_type(doc, f) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        OR try_cast(doc ->> f AS DECIMAL(18, 2)) IS NULL,
                    json_type(doc, f) <> 'VARCHAR'))) > 0
                THEN 'bad_field' END,
            CASE WHEN coalesce({PARSE_AMOUNT_SQL.format("(doc ->> 'amount')")}, -1) < 0
                THEN 'bad_amount' END,
            CASE WHEN {PARSE_TIMESTAMP_SQL.format("(doc ->> 'transaction_timestamp')")} IS NULL
                AND NOT regexp_full_match(
                    coalesce(CAST(doc -> 'transaction_timestamp' AS VARCHAR), ''), '\d{{1,13}}')
                THEN 'bad_timestamp' END,
            CASE WHEN len(list_filter(['user_id'] || list_intersect(own, ['no_rekening']),
                lambda f: json_type(doc, f) = 'VARCHAR' AND NOT regexp_full_match(
                    doc ->> f, '[\pZ\t-\r\x85]*([0-9a-z]{{4,36}})?[\pZ\t-\r\x85]*'))) > 0
                THEN 'bad_identifier' END
        ], lambda code: code IS NOT NULL) END AS errors
    FROM ({PARSED_REQUESTS_SQL})
)
SELECT request_id, payload_contract, len(errors) = 0 AS is_valid, errors FROM judged
"""

REJECTION_SUMMARY_SQL = f"""
WITH outcomes AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, route, request_id,
           coalesce(errors[1], 'accepted') AS outcome
    FROM gateway_requests JOIN ({VALIDATE_PAYLOADS_SQL}) USING (request_id)
)
SELECT received_date, route, outcome, count(*) AS request_count,
       count(*) / sum(count(*)) OVER (PARTITION BY received_date, route) AS share,
       min(request_id) AS first_request_id
FROM outcomes GROUP BY received_date, route, outcome
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
SELECT route, version AS schema_version, field_name, count(*) AS request_count,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM ({PARSED_REQUESTS_SQL}))
WHERE NOT list_contains(own, field_name) AND field_name NOT IN (
    'transaction_id', 'user_id', 'amount', 'transaction_timestamp', 'location_city', 'source',
    'schema_version', 'transaction_type')
GROUP BY ALL
"""
