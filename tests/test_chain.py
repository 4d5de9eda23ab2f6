"""End-to-end pipeline tests from requests to Gold: results, restarts, crashes and key rotation."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.odd_tables import make_message, payload, make_transaction
from tests.support import (
    CrashOnceSink,
    at,
    frame,
    read_table,
    collect_tuples,
)
from tillwatch.queries.ingestion import NEXT_SAMPLE_KEY, SAMPLE_KEY
from tillwatch.schemas import (
    GOLD,
    MESSAGES,
    QUARANTINED_MESSAGES,
    REQUESTS,
    SILVER,
)
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.lake import Lake
from tillwatch.streaming.chain import StreamingPipeline
from tillwatch.streaming.cutover import cut_over
from tillwatch.streaming.ingestion import start_silver_writer
from tillwatch.streaming.runner import Schedule

WINDOW_COLUMNS = ("user_id", "window_start", "txn_count", "total_amount")


def test_output_is_exactly_once_after_crash_between_write_and_commit(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake")
    source = ParquetFolder(f"{tmp_path}/inbox")
    silver_sink = CrashOnceSink(lake.silver)
    quarantine = lake.quarantine("silver_writer")
    config = Schedule(lake.checkpoint("silver_writer"), drain=True)

    def run_silver_writer():
        stream_df = source.read_stream(spark, MESSAGES)
        start_silver_writer(
            stream_df, silver_sink, quarantine, config
        ).awaitTermination()

    # The second message is deliberately truncated.
    source.append(
        frame(spark, MESSAGES, [make_message(0, payload()), make_message(1, "{")])
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_silver_writer()
    with pytest.raises(RuntimeError, match="finish its batch"):
        cut_over(spark, lake, Lake(f"{tmp_path}/new"), SAMPLE_KEY, NEXT_SAMPLE_KEY)
    source.append(
        frame(spark, MESSAGES, [make_message(2, payload(transaction_id="t-2"))])
    )
    run_silver_writer()

    silver_df = lake.silver.read(spark, SILVER)
    assert collect_tuples(silver_df, "transaction_id") == [("t-1",), ("t-2",)]
    assert silver_df.filter("ingested_at IS NULL").isEmpty()
    quarantined_df = quarantine.read(spark, QUARANTINED_MESSAGES)
    assert collect_tuples(quarantined_df, "offset_no", "reason") == [
        (1, "malformed_body")
    ]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    lake = Lake(str(tmp_path), batch_limits={"maxBytesPerTrigger": "1"})
    for transaction_id in "abc":
        messages_df = frame(
            spark, MESSAGES, [make_message(0, payload(transaction_id=transaction_id))]
        )
        lake.topics.folder.append(messages_df.coalesce(1))
    StreamingPipeline(spark, lake, drain=True).silver_writer().awaitTermination()
    assert len(list((tmp_path / "silver" / "transactions").glob("batch=*"))) == 3
    assert collect_tuples(lake.silver.read(spark, SILVER), "transaction_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_alerts_with_null_total_amount_are_quarantined_and_counted(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "tillwatch")
    pipeline = StreamingPipeline(spark, Lake(str(tmp_path)), drain=True)
    rows = [make_transaction("a", 0, amount=None)] * 6 + [make_transaction("b", 60)]
    pipeline.lake.silver.append(frame(spark, SILVER, rows))
    pipeline.detector().awaitTermination()
    pipeline.gold_writer().awaitTermination()
    quarantined_df = pipeline.lake.quarantine("gold_writer").read(
        spark, QUARANTINED_MESSAGES
    )
    assert collect_tuples(quarantined_df, "reason") == [("bad_amount",)] * 10
    assert "10 messages quarantined" in caplog.text
