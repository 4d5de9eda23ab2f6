"""Silver table jobs: Bronze replay, upserts, data quality checks and schema evolution."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.contracts import TRANSACTION_TOPICS
from tillwatch.functions.keys import first_per_key
from tillwatch.functions.sql import with_columns, is_in, alias_columns
from tillwatch.functions.time import utc_day, utc_month
from tillwatch.operators.duplicates import dedupe_transactions
from tillwatch.operators.messages import decode_transactions
from tillwatch.operators.quality import with_failed_checks
from tillwatch.plans.ingestion import quarantine_new_messages, split_decoded
from tillwatch.schemas import QUARANTINED_MESSAGES, SILVER
from tillwatch.session import run_concurrently, ensure_parallelism
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.folders import ParquetFolder, Table
from tillwatch.sources.scratch import materialize
from tillwatch.sources.versions import KeyedTable, PartitionedTable

REPLAYED_SILVER_SCHEMA = {**SILVER, "topic": "string", "arrival_date": "date"}
REPLAYED_QUARANTINE_SCHEMA = {**QUARANTINED_MESSAGES, "arrival_date": "date"}
CHECKED_SILVER_SCHEMA = {**SILVER, "reasons": "array<string>", "verdict": "string"}
LATEST_VERSION_ORDER = (
    "ingested_at DESC, amount DESC, transaction_timestamp DESC, user_id DESC"
)


def to_bronze(messages: DataFrame) -> DataFrame:
    """Return the raw records from the transaction topics with their UTC arrival date."""
    records = messages.filter(is_in("topic", TRANSACTION_TOPICS))
    return with_columns(records, arrival_date=utc_day("broker_ts"))


def replay_bronze(
    bronze: DataFrame,
    silver_path: str,
    quarantine_path: str,
    start_date: date,
    end_date: date,
) -> None:
    """Overwrite only the partitions from ``start_date`` to ``end_date``, inclusive.

    Each output is a :class:`PartitionedTable` partitioned by ``arrival_date``. ``ingested_at`` is
    set to the broker timestamp, so replays are deterministic.
    """
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    records = bronze.filter(
        f"arrival_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    decoded = materialize(
        decode_transactions(
            with_columns(ensure_parallelism(records), ingested_at="broker_ts")
        )
    )
    outputs = {
        silver_path: decoded.filter("reason IS NULL").selectExpr(
            *REPLAYED_SILVER_SCHEMA
        ),
        quarantine_path: decoded.filter("reason IS NOT NULL").selectExpr(
            *REPLAYED_QUARANTINE_SCHEMA
        ),
    }
    writes = [
        partial(PartitionedTable(path, "arrival_date").replace, df, days)
        for path, df in outputs.items()
    ]
    run_concurrently(bronze.sparkSession, writes)


def replay_summary(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Summarize valid and quarantined rows from :func:`replay_bronze` by arrival date and topic."""
    records = silver.unionByName(quarantine, allowMissingColumns=True)
    return records.groupBy("arrival_date", "topic").agg(
        *alias_columns(
            silver_rows="count_if(reason IS NULL)",
            quarantined_rows="count(reason)",
            total_amount="sum(amount)",
            first_event_at="min(transaction_timestamp)",
            last_event_at="max(transaction_timestamp)",
        )
    )


def get_or_create_keyed_silver(silver: DataFrame, path: str) -> KeyedTable:
    """Return the keyed table at ``path``, creating it from the latest row per id if missing."""
    table = KeyedTable(path, ["transaction_id"])
    if not table.exists(silver.sparkSession):
        table.replace(
            dedupe_transactions(silver, LATEST_VERSION_ORDER).selectExpr(*SILVER)
        )
    return table


def upsert_messages(
    messages: DataFrame, table: KeyedTable, quarantine: Table
) -> DataFrame:
    """Insert new ids and update rows that have a strictly newer message. Never deletes rows.

    Returns the changed rows, with ``action`` set to ``inserted`` or ``updated``.
    """
    existing = table.read(messages.sparkSession).selectExpr(
        "transaction_id", "ingested_at AS known"
    )
    decoded = materialize(
        decode_transactions(
            with_columns(ensure_parallelism(messages), ingested_at="broker_ts")
        )
    )
    valid, invalid = split_decoded(decoded, SILVER)
    incoming = first_per_key(valid, ["transaction_id"], LATEST_VERSION_ORDER)
    upserts = incoming.join(existing, "transaction_id", "left").filter(
        "known IS NULL OR ingested_at > known"
    )
    action_expr = "IF(known IS NULL, 'inserted', 'updated') AS action"
    changes = materialize(upserts.selectExpr(*SILVER, action_expr))
    quarantine_new_messages(invalid, quarantine)
    table.upsert(changes.drop("action"))
    return changes


def split_by_quality(silver: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Run the Silver data quality checks and return the clean and quarantined rows.

    Both are written in one pass to the ``verdict=clean`` and ``verdict=quarantined`` partitions
    under ``path``.
    """
    table = PartitionedTable(path, "verdict")
    verdict_expr = "IF(size(reasons) = 0, 'clean', 'quarantined')"
    table.replace(
        with_columns(with_failed_checks(silver), verdict=verdict_expr),
        ("clean", "quarantined"),
    )
    checked = table.read(silver.sparkSession, CHECKED_SILVER_SCHEMA)
    clean = checked.filter("verdict = 'clean'").drop("reasons", "verdict")
    return clean, checked.filter("verdict = 'quarantined'").drop("verdict")


def append_with_schema_evolution(df: DataFrame, table: ParquetFolder) -> None:
    """Append ``df``, allowing new columns. Existing files are unchanged and read them as null.

    Raises ``ValueError`` before writing if ``df`` drops an existing column or changes its type.
    """
    spark = df.sparkSession
    if HadoopFileSystem(spark, table.path).has_match(f"{table.path}/[^_.]*"):
        reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        incompatible_fields = set(reader.parquet(table.path).dtypes) - set(df.dtypes)
        if incompatible_fields:
            columns = ", ".join(
                f"{name} {dtype}" for name, dtype in sorted(incompatible_fields)
            )
            raise ValueError(
                f"The change would drop or retype stored columns: {columns}"
            )
    table.append(df)


def summarize_version_adoption(silver: DataFrame) -> DataFrame:
    """Summarize ``merchant_category`` adoption by ingestion month, source and schema version."""
    return silver.groupBy(
        *alias_columns(month=utc_month("ingested_at")), "source", "schema_version"
    ).agg(
        *alias_columns(
            row_count="count(*)",
            categorized_rows="count(merchant_category)",
            category_count="count(DISTINCT merchant_category)",
        )
    )
