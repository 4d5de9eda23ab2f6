"""Ingestion jobs that publish requests to topics and load topics into Silver and Gold.

Each job parses its input once and writes two outputs. ``write_key`` is an idempotency key:
rerunning a job with the same key adds no rows. Streaming jobs pass their micro-batch's key.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.contracts import PAYLOAD_FIELDS
from tillwatch.functions.cipher import TokenKey
from tillwatch.functions.sql import with_columns
from tillwatch.operators.messages import (
    decode_alerts,
    decode_transactions,
    encode_transactions,
)
from tillwatch.operators.tokenization import tokenize_columns
from tillwatch.operators.validation import validate_requests
from tillwatch.schemas import (
    GOLD,
    QUARANTINED_MESSAGES,
    QUARANTINED_REQUESTS,
    SILVER,
    Schema,
)
from tillwatch.session import run_concurrently, ensure_parallelism
from tillwatch.sources.folders import Sink, Table
from tillwatch.sources.scratch import stored

logger = logging.getLogger(__name__)


def ingest_requests(
    requests: DataFrame,
    token_key: TokenKey,
    topics: Sink,
    quarantine: Sink,
    write_key: str | None = None,
) -> None:
    """Tokenize and publish valid requests to their topics; quarantine the rest without bodies.

    Payloads are tokenized, or nulled if rejected, in the task that reads them, before any write.
    """
    null_if_invalid = {
        name: f"IF(size(errors) = 0, {name}, NULL)" for name in PAYLOAD_FIELDS
    }
    with stored(
        tokenize_columns(
            with_columns(validate_requests(requests), **null_if_invalid), token_key
        )
    ) as validated_df:
        messages_df = encode_transactions(
            validated_df.filter("size(errors) = 0"), headers=["request_id"]
        )
        rejected_df = validated_df.filter("size(errors) > 0").selectExpr(
            *QUARANTINED_REQUESTS
        )
        append_all(write_key, (topics, messages_df), (quarantine, rejected_df))


def write_silver(
    messages: DataFrame, silver: Sink, quarantine: Sink, write_key: str | None = None
) -> None:
    """Append valid transaction messages to Silver. Messages must include ``ingested_at``."""
    _store(
        decode_transactions(ensure_parallelism(messages)),
        SILVER,
        silver,
        quarantine,
        write_key,
    )


def write_gold(
    messages: DataFrame, gold: Sink, quarantine: Sink, write_key: str | None = None
) -> None:
    """Append valid alert messages to Gold."""
    _store(
        decode_alerts(ensure_parallelism(messages)), GOLD, gold, quarantine, write_key
    )


def split_decoded(decoded_df: DataFrame, schema: Schema) -> tuple[DataFrame, DataFrame]:
    """Split materialized, decoded messages into valid rows and quarantine rows (offset and reason)."""
    invalid_df = decoded_df.filter("reason IS NOT NULL").selectExpr(
        *QUARANTINED_MESSAGES
    )
    return decoded_df.filter("reason IS NULL").selectExpr(*schema), invalid_df


def quarantine_new_messages(invalid_df: DataFrame, quarantine: Table) -> None:
    """Append invalid messages not already quarantined, matching on topic, partition and offset."""
    existing_df = quarantine.read(invalid_df.sparkSession, QUARANTINED_MESSAGES)
    quarantine.append(
        invalid_df.join(
            existing_df, ["topic", "partition_no", "offset_no"], "left_anti"
        )
    )


def append_all(write_key: str | None, *writes: tuple[Sink, DataFrame]) -> None:
    """Append to multiple sinks concurrently using the same write key."""
    spark = writes[0][1].sparkSession
    run_concurrently(
        spark, [partial(sink.append, df, write_key) for sink, df in writes]
    )


def _store(
    decoded_df: DataFrame,
    schema: Schema,
    table: Sink,
    quarantine: Sink,
    write_key: str | None,
) -> None:
    with stored(decoded_df) as materialized_df:
        valid_df, invalid_df = split_decoded(materialized_df, schema)
        write_outputs = partial(
            append_all, write_key, (table, valid_df), (quarantine, invalid_df)
        )
        _, quarantined_count = run_concurrently(
            decoded_df.sparkSession, [write_outputs, invalid_df.count]
        )
    logger.info("Write %s: %d messages quarantined", write_key, quarantined_count)
