"""Queries that read the topics: the table writers, replays, merges and the offset audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.contracts import ALERT_TOPIC, PAYLOAD_FIELDS, TRANSACTION_TOPICS
from tillwatch.functions.sql import with_columns, is_in
from tillwatch.operators.audits import find_offset_gaps, count_invalid_messages
from tillwatch.operators.messages import decode_alerts, decode_transactions
from tillwatch.plans import gold, silver
from tillwatch.queries.ingestion import PARSE_AMOUNT_SQL, PARSE_TIMESTAMP_SQL
from tillwatch.schemas import (
    ALERT_KEY,
    BRONZE,
    EVIDENCE_COLUMNS,
    GOLD,
    MESSAGE_METADATA,
    SILVER,
)
from tillwatch.sources.datasets import load, load_stream
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.versions import PartitionedTable
from tillwatch.streaming import ingestion
from tillwatch.streaming.runner import Schedule
from tillwatch.streaming.velocity import (
    start_velocity_detector,
    decode_valid_transactions,
)

_TRANSACTION_TOPIC_FILTER = is_in("topic", TRANSACTION_TOPICS)
_ALERT_TOPIC_FILTER = is_in("topic", [ALERT_TOPIC])

# Select the records of table {0}. ``doc`` is null unless the value is a JSON object with unique keys.
PARSED_RECORDS_SQL = """
SELECT *, CASE WHEN json_type(valid) = 'OBJECT'
                AND len(json_keys(valid)) = list_unique(json_keys(valid)) THEN valid END AS doc
FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS valid
      FROM (SELECT *, try(decode(msg_value)) AS text FROM {0}))
"""

DECODED_TRANSACTIONS_SQL = f"""
SELECT topic, broker_ts,
    doc ->> 'transaction_id' AS transaction_id, doc ->> 'user_id' AS user_id,
    {PARSE_AMOUNT_SQL.format("(doc ->> 'amount')")} AS amount,
    {PARSE_TIMESTAMP_SQL.format("(doc ->> 'transaction_timestamp')")} AS transaction_timestamp,
    doc ->> 'location_city' AS location_city, doc ->> 'source' AS source,
    doc ->> 'schema_version' AS schema_version, doc ->> 'transaction_type' AS transaction_type,
    doc ->> 'no_rekening' AS no_rekening, doc ->> 'bca_terminal_id' AS bca_terminal_id,
    doc ->> 'mandiri_channel' AS mandiri_channel, doc ->> 'gopay_merchant_id' AS gopay_merchant_id,
    doc ->> 'payment_method' AS payment_method, doc ->> 'ovo_merchant_name' AS ovo_merchant_name,
    CASE WHEN json_type(doc, 'cashback_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> 'cashback_amount' AS DECIMAL(18, 2)) END AS cashback_amount,
    doc ->> 'card_last_four' AS card_last_four,
    doc ->> 'merchant_category_code' AS merchant_category_code,
    doc ->> 'merchant_name' AS merchant_name, doc ->> 'merchant_category' AS merchant_category,
    (amount >= 0 AND transaction_timestamp IS NOT NULL
        AND (cashback_amount IS NOT NULL OR (doc ->> 'cashback_amount') IS NULL)
        AND len(list_filter(
            ['transaction_id', 'user_id', 'amount', 'location_city', 'source', 'schema_version'],
            lambda f: json_type(doc, f) IS DISTINCT FROM 'VARCHAR')) = 0
        AND len(list_filter(
            ['transaction_type', 'no_rekening', 'bca_terminal_id', 'mandiri_channel',
             'gopay_merchant_id', 'payment_method', 'ovo_merchant_name', 'card_last_four',
             'merchant_category_code', 'merchant_name', 'merchant_category'],
            lambda f: json_type(doc, f) NOT IN ('VARCHAR', 'NULL'))) = 0) IS TRUE AS sound
FROM ({PARSED_RECORDS_SQL.format("transaction_messages")})
WHERE topic IN ('transactions.bca', 'transactions.mandiri', 'transactions.gopay',
                'transactions.ovo', 'transactions.visa')
"""


def land_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topics into Bronze and return each stored record's fingerprint."""
    lake = Lake(create_scratch_folder(spark, "bronze"))
    messages = load_stream(spark, data_dir, "transaction_messages")
    stream_config = Schedule(lake.checkpoint("bronze_writer"), drain=True)
    ingestion.start_bronze_writer(
        messages, lake.bronze, stream_config
    ).awaitTermination()
    return lake.bronze.read(spark, BRONZE).selectExpr(
        *MESSAGE_METADATA,
        "arrival_date",
        "length(msg_key) AS key_bytes",
        "length(msg_value) AS value_bytes",
        "sha2(msg_value, 256) AS value_sha256",
    )


BRONZE_FINGERPRINTS_SQL = """
SELECT topic, partition_no, offset_no, broker_ts,
       CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       CAST(octet_length(msg_key) AS INT) AS key_bytes,
       CAST(octet_length(msg_value) AS INT) AS value_bytes, sha256(msg_value) AS value_sha256
FROM transaction_messages
WHERE topic IN ('transactions.bca', 'transactions.mandiri', 'transactions.gopay',
                'transactions.ovo', 'transactions.visa')
"""


def silver_writer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topics into a new Silver table and return it."""
    lake = Lake(create_scratch_folder(spark, "silver"))
    ingestion.start_silver_writer(
        load_stream(spark, data_dir, "transaction_messages").filter(
            _TRANSACTION_TOPIC_FILTER
        ),
        lake.silver,
        lake.quarantine("silver_writer"),
        Schedule(lake.checkpoint("silver_writer"), drain=True),
    ).awaitTermination()
    return lake.silver.read(spark, SILVER).selectExpr(*PAYLOAD_FIELDS)


VALID_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (topic, broker_ts, sound) FROM ({DECODED_TRANSACTIONS_SQL}) WHERE sound
"""


def alerts_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topic into a new Gold table and return it."""
    lake = Lake(create_scratch_folder(spark, "gold"))
    ingestion.start_gold_writer(
        load_stream(spark, data_dir, "alert_messages").filter(_ALERT_TOPIC_FILTER),
        lake.gold,
        lake.quarantine("gold_writer"),
        Schedule(lake.checkpoint("gold_writer"), drain=True),
    ).awaitTermination()
    return lake.gold.read(spark, GOLD)


VALID_ALERTS_SQL = f"""
SELECT * FROM (
    SELECT doc ->> 'user_id' AS user_id,
        {PARSE_TIMESTAMP_SQL.format("(doc ->> 'window_start')")} AS window_start,
        {PARSE_TIMESTAMP_SQL.format("(doc ->> 'window_end')")} AS window_end,
        try_cast(doc ->> 'txn_count' AS INT) AS txn_count,
        {PARSE_AMOUNT_SQL.format("CAST(doc -> 'total_amount' AS VARCHAR)")} AS total_amount,
        try_cast(doc -> 'transaction_ids' AS VARCHAR[]) AS transaction_ids,
        try_cast(doc -> 'sources' AS VARCHAR[]) AS sources,
        try_cast(doc -> 'cities' AS VARCHAR[]) AS cities,
        doc ->> 'alert_type' AS alert_type,
        {PARSE_TIMESTAMP_SQL.format("(doc ->> 'detected_at')")} AS detected_at
    FROM ({PARSED_RECORDS_SQL.format("alert_messages")})
    WHERE topic = 'fraud.alerts'
      AND json_type(doc, 'user_id') = 'VARCHAR' AND json_type(doc, 'alert_type') = 'VARCHAR'
      AND try_cast(CAST(doc -> 'txn_count' AS VARCHAR) AS DOUBLE) % 1 = 0
      AND len(list_filter(['transaction_ids', 'sources', 'cities'], lambda f:
          CAST(json_structure(json_extract(doc, f)) AS VARCHAR) NOT IN ('"NULL"', '["VARCHAR"]')
          AND (doc ->> f) <> '[]')) = 0
)
WHERE COLUMNS(* EXCLUDE (transaction_ids, sources, cities)) IS NOT NULL
"""


def deduped_velocity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the velocity rule on the deduplicated transaction stream and return the stored alerts."""
    lake = Lake(create_scratch_folder(spark, "deduped"))
    messages = load_stream(spark, data_dir, "transaction_messages").filter(
        _TRANSACTION_TOPIC_FILTER
    )
    # Duplicates may have different amounts, so these alerts omit the total.
    transactions = with_columns(
        decode_valid_transactions(messages), amount=f"CAST(NULL AS {SILVER['amount']})"
    )
    stream_config = Schedule(lake.checkpoint("detector"), drain=True)
    start_velocity_detector(
        transactions, lake.gold, stream_config, once_each=True
    ).awaitTermination()
    return lake.gold.read(spark, GOLD).drop(
        "total_amount", "sources", "cities", "detected_at"
    )


DEDUPED_VELOCITY_SQL = f"""
WITH once AS (
    SELECT DISTINCT transaction_id, user_id, transaction_timestamp AS ts
    FROM ({VALID_TRANSACTIONS_SQL})
)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(count(*) AS INT) AS txn_count,
       list(transaction_id ORDER BY ts, transaction_id) AS transaction_ids, 'velocity' AS alert_type
FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(10))) AS window_start FROM once)
WHERE window_start + INTERVAL 25 MINUTE <= (SELECT max(ts) FROM once)
GROUP BY user_id, window_start HAVING count(*) > 5
"""


def replay_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all arrival dates, replay the latest again, and summarize by date and topic."""
    root = create_scratch_folder(spark, "replay")
    schemas_by_path = {
        f"{root}/silver": silver.REPLAYED_SILVER_SCHEMA,
        f"{root}/quarantine": silver.REPLAYED_QUARANTINE_SCHEMA,
    }
    bronze = silver.to_bronze(load(spark, data_dir, "transaction_messages"))
    start_date, end_date = bronze.selectExpr(
        "min(arrival_date)", "max(arrival_date)"
    ).first()
    if start_date is not None:
        silver.replay_bronze(bronze, *schemas_by_path, start_date, end_date)
        silver.replay_bronze(bronze, *schemas_by_path, end_date, end_date)
    return silver.replay_summary(
        *(
            PartitionedTable(path, "arrival_date").read(spark, schemas_by_path[path])
            for path in schemas_by_path
        )
    )


REPLAY_SUMMARY_SQL = f"""
SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date, topic,
       count(*) FILTER (sound) AS silver_rows, count(*) FILTER (NOT sound) AS quarantined_rows,
       CAST(sum(amount) FILTER (sound) AS DECIMAL(28, 2)) AS total_amount,
       min(transaction_timestamp) FILTER (sound) AS first_event_at,
       max(transaction_timestamp) FILTER (sound) AS last_event_at
FROM ({DECODED_TRANSACTIONS_SQL}) GROUP BY ALL
"""


def merge_messages_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages into Silver by transaction ID and return each row with its merge action."""
    lake = Lake(create_scratch_folder(spark, "merge"))
    history = load(spark, data_dir, "silver_transactions")
    table = silver.get_or_create_keyed_silver(history, f"{lake.root}/current")
    messages = load(spark, data_dir, "transaction_messages").filter(
        _TRANSACTION_TOPIC_FILTER
    )
    changes = silver.upsert_messages(messages, table, lake.quarantine("merge"))
    actions = changes.select("transaction_id", "action")
    return (
        table.read(spark)
        .join(actions, "transaction_id", "left")
        .selectExpr(
            *PAYLOAD_FIELDS[:4], "ingested_at", "coalesce(action, 'kept') AS action"
        )
    )


MERGED_SILVER_SQL = f"""
WITH offered AS (
    SELECT transaction_id, user_id, amount, transaction_timestamp, ingested_at, false AS is_message
    FROM silver_transactions WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT transaction_id, user_id, amount, transaction_timestamp, broker_ts, true
    FROM ({DECODED_TRANSACTIONS_SQL}) WHERE sound
)
SELECT * EXCLUDE (is_message),
       CASE WHEN NOT is_message THEN 'kept'
            WHEN bool_and(is_message) OVER (PARTITION BY transaction_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM offered
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY
    ingested_at DESC, is_message, amount DESC, transaction_timestamp DESC, user_id DESC) = 1
"""


def merge_alerts_into_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the alert topic into deduplicated Gold and return each row with its merge action."""
    lake = Lake(create_scratch_folder(spark, "merge"))
    lake.gold.append(gold.dedupe_alerts(load(spark, data_dir, "gold_alerts")))
    messages = load(spark, data_dir, "alert_messages").filter(_ALERT_TOPIC_FILTER)
    inserted_alerts = gold.merge_alerts(messages, lake.gold, lake.quarantine("merge"))
    stored_alerts = lake.gold.read(spark, GOLD).drop(*EVIDENCE_COLUMNS)
    actions = inserted_alerts.selectExpr(*ALERT_KEY, "'inserted' AS action")
    return stored_alerts.join(actions, list(ALERT_KEY), "left").selectExpr(
        *stored_alerts.columns, "coalesce(action, 'kept') AS action"
    )


MERGED_GOLD_SQL = f"""
SELECT * EXCLUDE (transaction_ids, sources, cities)
FROM (SELECT *, 'kept' AS action FROM gold_alerts
      UNION ALL SELECT *, 'inserted' FROM ({VALID_ALERTS_SQL}))
WHERE user_id IS NOT NULL AND alert_type IS NOT NULL
  AND window_start IS NOT NULL AND window_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, alert_type, window_start, window_end
    ORDER BY action DESC, detected_at, txn_count DESC, total_amount DESC) = 1
"""


def invalid_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the table writers quarantine, by day, topic and reason."""
    transactions = decode_transactions(load(spark, data_dir, "transaction_messages"))
    alerts = decode_alerts(load(spark, data_dir, "alert_messages"))
    return count_invalid_messages(transactions.filter(_TRANSACTION_TOPIC_FILTER)).union(
        count_invalid_messages(alerts.filter(_ALERT_TOPIC_FILTER))
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of broker offsets missing from either message table."""
    transaction_gaps, alert_gaps = (
        find_offset_gaps(load(spark, data_dir, table_name)).selectExpr(
            f"'{table_name}' AS table_name", "*"
        )
        for table_name in ("transaction_messages", "alert_messages")
    )
    return transaction_gaps.union(alert_gaps)


OFFSET_GAPS_SQL = """
SELECT table_name, topic, partition_no, lag(offset_no) OVER w + 1 AS first_missing,
       offset_no - 1 AS last_missing, offset_no - lag(offset_no) OVER w - 1 AS missing_count,
       lag(broker_ts) OVER w AS before_ts, broker_ts AS after_ts
FROM (SELECT 'transaction_messages' AS table_name, * FROM transaction_messages
      UNION ALL SELECT 'alert_messages', * FROM alert_messages)
WINDOW w AS (PARTITION BY table_name, topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
"""
