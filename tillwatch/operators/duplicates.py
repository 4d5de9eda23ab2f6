"""Finding and removing resubmitted transactions.

Repeats are rare and Silver is wide, so the repeated ids are found first, from that one column. If
they are few enough to broadcast, only their rows are shuffled. Otherwise all rows are, once, after
each task has collapsed its own copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.keys import first_per_key
from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.session import is_broadcastable
from tillwatch.sources.scratch import materialize

FIRST_ARRIVAL_ORDER = ", ".join(
    f"{name} NULLS LAST"
    for name in ("ingested_at", "amount", "transaction_timestamp", "user_id", "source")
)


def find_duplicate_ids(silver: DataFrame) -> DataFrame:
    """Return duplicate ids with their ``copies`` count, materialized so the size is known."""
    counts = silver.groupBy("transaction_id").agg(*alias_columns(copies="count(*)"))
    return materialize(counts.filter("transaction_id IS NOT NULL AND copies > 1"))


def summarize_duplicate_ids(silver: DataFrame) -> DataFrame:
    """Summarize each duplicate id. A ``variant_count`` of 1 means an identical resubmission."""
    content_columns = [name for name in silver.columns if name != "ingested_at"]
    duplicate_ids = find_duplicate_ids(silver)
    if is_broadcastable(duplicate_ids):
        silver = silver.join(duplicate_ids, "transaction_id", "left_semi")
    return (
        silver.filter("transaction_id IS NOT NULL")
        .groupBy(*content_columns)
        .agg(
            *alias_columns(
                copies="count(*)", first="min(ingested_at)", last="max(ingested_at)"
            )
        )
        .groupBy("transaction_id")
        .agg(
            *alias_columns(
                row_count="sum(copies)",
                variant_count="count(*)",
                min_amount="min(amount)",
                max_amount="max(amount)",
                first_ingested_at="min(first)",
                last_ingested_at="max(last)",
            )
        )
        .filter("row_count > 1")
    )


def dedupe_transactions(
    silver: DataFrame, order_by: str = FIRST_ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row per non-null id by ``order_by``, with the id's row count as ``copies``."""
    key = ["transaction_id"]
    transactions = silver.filter("transaction_id IS NOT NULL")
    duplicate_ids = find_duplicate_ids(silver)
    if is_broadcastable(duplicate_ids):
        unique_rows = with_columns(
            transactions.join(duplicate_ids, key, "left_anti"), copies="1L"
        )
        return unique_rows.unionByName(
            first_per_key(transactions.join(duplicate_ids, key), key, order_by)
        )
    deduped = first_per_key(transactions, key, order_by).join(
        duplicate_ids, key, "left"
    )
    return with_columns(deduped, copies="coalesce(copies, 1)")
