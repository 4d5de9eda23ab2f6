"""Migrate a running pipeline to a new token key without splitting any user's history."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.contracts import ALERT_TOPIC, IDENTIFIER_FIELDS, TRANSACTION_TOPICS
from tillwatch.functions.cipher import TokenKey
from tillwatch.operators import messages
from tillwatch.operators.tokenization import rotate_columns
from tillwatch.plans.ingestion import append_all
from tillwatch.plans.rotation import rotate_tables
from tillwatch.schemas import GOLD, MESSAGE_METADATA, QUARANTINED_MESSAGES, SILVER
from tillwatch.session import run_concurrently
from tillwatch.sources.files import HadoopFileSystem, new_staging_path
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import stored
from tillwatch.streaming.runner import MicroBatch, Schedule, start
from tillwatch.streaming.velocity import migrate_watermark

_STAGES = ("gateway", "silver_writer", "detector", "gold_writer")


def cut_over(
    spark: SparkSession,
    old_lake: Lake,
    new_lake: Lake,
    old_key: TokenKey,
    new_key: TokenKey,
    active_queries: Iterable[StreamingQuery] = (),
) -> None:
    """Stop ``active_queries`` and prepare ``new_lake`` so the pipeline can resume there.

    Silver, Gold and their writers' unconsumed messages are re-tokenized. The gateway keeps its
    source offsets, and the detector keeps its watermark and recomputes open windows with the new
    tokens. ``old_lake`` is not modified, and an interrupted cutover can be rerun. Bronze and
    streams outside the pipeline are not migrated.
    """
    if old_lake.topics == new_lake.topics or old_lake.silver == new_lake.silver:
        raise ValueError("The new lake needs topics and tables of its own")
    for query in active_queries:
        _stop_between_batches(query)
    for stage in _STAGES:
        _require_clean_stop(spark, old_lake.checkpoint(stage))

    def migrate_backlog(
        stage: str, topics: Sequence[str], decode: Callable, encode: Callable
    ) -> None:
        """Migrate exactly the unconsumed messages by resuming a copy of the stage's checkpoint."""

        def process_batch(batch: MicroBatch) -> None:
            with stored(decode(batch.rows)) as decoded_df:
                rotated_df, quarantined_df = _retokenize_messages(
                    decoded_df, old_key, new_key
                )
                writes = (
                    (new_lake.topics, encode(rotated_df)),
                    (new_lake.quarantine(stage), quarantined_df),
                )
                append_all(batch.key, *writes)

        checkpoint = new_lake.checkpoint(f"cutover_{stage}")
        _copy_checkpoint(spark, old_lake.checkpoint(stage), checkpoint, new_lake)
        backlog_df = old_lake.topics.read_stream(spark, topics)
        start(
            backlog_df, process_batch, Schedule(checkpoint, drain=True)
        ).awaitTermination()

    silver_df = old_lake.silver.read(spark, SILVER)
    gold_df = old_lake.gold.read(spark, GOLD)
    transaction_args = (
        TRANSACTION_TOPICS,
        messages.decode_transactions,
        messages.encode_transactions,
    )
    alert_args = ([ALERT_TOPIC], messages.decode_alerts, messages.encode_alerts)
    steps = [
        lambda: rotate_tables(silver_df, gold_df, old_key, new_key, new_lake),
        lambda: migrate_backlog("silver_writer", *transaction_args),
        lambda: migrate_backlog("gold_writer", *alert_args),
        lambda: migrate_watermark(
            spark, old_lake.checkpoint("detector"), new_lake.checkpoint("detector")
        ),
        lambda: _copy_checkpoint(
            spark,
            old_lake.checkpoint("gateway"),
            new_lake.checkpoint("gateway"),
            new_lake,
        ),
    ]
    run_concurrently(spark, steps)


def _retokenize_messages(
    decoded_df: DataFrame, old_key: TokenKey, new_key: TokenKey
) -> tuple[DataFrame, DataFrame]:
    identifier_columns = [
        name for name in IDENTIFIER_FIELDS if name in decoded_df.columns
    ]
    rotated_df, rejected_df = rotate_columns(
        decoded_df.filter("reason IS NULL"), old_key, new_key, identifier_columns
    )
    invalid_df = decoded_df.filter("reason IS NOT NULL").selectExpr(
        *QUARANTINED_MESSAGES
    )
    return rotated_df, invalid_df.union(
        rejected_df.selectExpr(*MESSAGE_METADATA, "reasons[0]")
    )


def _stop_between_batches(query: StreamingQuery) -> None:
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(0.05)
    query.stop()


def _require_clean_stop(spark: SparkSession, checkpoint: str) -> None:
    """Raise if a batch is uncommitted, since it may be partly written and would be reprocessed."""
    files = HadoopFileSystem(spark, checkpoint)
    last_started, last_committed = (
        max(
            (int(path.rpartition("/")[2]) for path in files.matching(log_glob)),
            default=-1,
        )
        for log_glob in (f"{checkpoint}/offsets/[0-9]*", f"{checkpoint}/commits/[0-9]*")
    )
    if last_started != last_committed:
        raise RuntimeError(
            f"Let the stream at {checkpoint} finish its batch before the cutover"
        )


def _copy_checkpoint(spark: SparkSession, source: str, target: str, lake: Lake) -> None:
    source_fs = HadoopFileSystem(spark, source)
    target_fs = HadoopFileSystem(spark, target)
    if source_fs.exists(source) and not target_fs.exists(target):
        staging = new_staging_path(lake.root)
        source_fs.copy(source, staging)
        target_fs.move(staging, target)
