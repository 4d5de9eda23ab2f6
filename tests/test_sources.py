from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.odd_tables import make_message
from tests.support import frame, collect_dicts, collect_tuples
from tillwatch.contracts import TRANSACTION_TOPICS
from tillwatch.operators.audits import find_offset_gaps
from tillwatch.schemas import MESSAGES, create_literal_df
from tillwatch.sources.catalog import IcebergTable
from tillwatch.sources.feeds import get_feed_schema, merge_feeds
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import create_scratch_folder, scratch_scope
from tillwatch.sources.topics import FolderTopics, KafkaTopics, from_kafka, to_kafka
from tillwatch.sources.versions import KeyedTable, VersionedTable
from tillwatch.streaming.runner import Schedule, start_appending

PAIRS_SCHEMA = {"name": "string", "n": "int"}


def test_append_skips_duplicate_idempotency_key(spark, tmp_path):
    for table in (
        ParquetFolder(f"{tmp_path}/plain"),
        ParquetFolder(f"{tmp_path}/split", partition_by="name"),
    ):
        for key in ("first", "first", "second"):
            table.append(
                create_literal_df(spark, PAIRS_SCHEMA, [("a=b", 1), (None, 2)]), key
            )
        assert (
            collect_tuples(table.read(spark, PAIRS_SCHEMA))
            == [(None, 2)] * 2 + [("a=b", 1)] * 2
        )


def test_append_to_plain_parquet_folder_preserves_existing_rows(spark, tmp_path):
    table = ParquetFolder(f"{tmp_path}/table")
    create_literal_df(spark, PAIRS_SCHEMA, [("old", 1)]).write.parquet(table.path)
    table.append(create_literal_df(spark, PAIRS_SCHEMA, [("new", 2)]))
    assert collect_tuples(table.read(spark, PAIRS_SCHEMA)) == [("new", 2), ("old", 1)]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("IF(id < 3, id, raise_error('lost')) AS id")
        )
    assert collect_tuples(table.read(spark)) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_tuples(table.read(spark)) == [(0,)]
    assert collect_tuples(table.read(spark, before=1)) == [(0,), (1,)]


def test_upserts_replace_rows_by_key(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["name"])
    for changes in (
        [("a", 0), ("b", 0), (None, 0)],
        [("a", 1), (None, 1)],
        [("a", 2)],
        [("c", 3)],
    ):
        table.upsert(create_literal_df(spark, PAIRS_SCHEMA, changes))
    assert collect_tuples(table.read(spark)) == [
        (None, 1),
        ("a", 2),
        ("b", 0),
        ("c", 3),
    ]
    assert collect_tuples(table.read(spark, before=2)) == [
        (None, 1),
        ("a", 1),
        ("b", 0),
    ]
    assert sorted(table.superseded(spark).values()) == [0, 1, 2]
    assert collect_tuples(
        ParquetFolder(table.path).read(spark, PAIRS_SCHEMA)
    ) == collect_tuples(table.read(spark))
    with pytest.raises(ValueError, match="no stream"):
        ParquetFolder(table.path).read_stream(spark, PAIRS_SCHEMA)


def test_latest_version_of_upserted_table_is_full_snapshot(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["name"])
    for changes in ([("a", 0), ("b", 0)], [("a", 1), ("c", 1)], []):
        table.upsert(create_literal_df(spark, PAIRS_SCHEMA, changes))
    _, latest_version_dir = sorted(tmp_path.glob("version=*"))
    assert collect_tuples(spark.read.parquet(str(latest_version_dir))) == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]

    (tmp_path / "changes=000000002").mkdir()
    with pytest.raises(ValueError, match="no version includes"):
        table.read(spark)


@pytest.fixture
def namespace(spark, tmp_path):
    yield Lake(
        str(tmp_path), catalog="spark_catalog", table_format="parquet"
    ).namespace("trial")
    spark.sql("DROP NAMESPACE IF EXISTS trial CASCADE")


def test_catalog_table_append_is_idempotent(spark, tmp_path, namespace):
    table = namespace.table("pairs")
    sink = ParquetFolder(f"{tmp_path}/copy")
    assert table.read(spark, PAIRS_SCHEMA).isEmpty()
    # Simulate a writer that crashed before registering its files in the catalog.
    create_literal_df(spark, PAIRS_SCHEMA, [("b", 1)]).write.parquet(
        f"{table.location}/batch=b/lost"
    )
    assert table.append(create_literal_df(spark, PAIRS_SCHEMA, [("a", 1)]), "a")
    assert collect_tuples(spark.sql("SELECT name FROM trial.pairs")) == [("a",)]
    assert not any(
        table.append(create_literal_df(spark, PAIRS_SCHEMA, [(key, 2)]), key)
        for key in "ab"
    )
    config = Schedule(f"{tmp_path}/stream", drain=True)
    start_appending(
        table.read_stream(spark, PAIRS_SCHEMA), sink, config
    ).awaitTermination()
    for target in (table, sink):
        assert collect_tuples(target.read(spark, PAIRS_SCHEMA)) == [("a", 1), ("b", 1)]


def test_catalog_table_replace_is_atomic(spark, namespace):
    table = namespace.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("IF(id < 3, id, raise_error('lost')) AS id")
        )
    with pytest.raises(ValueError, match="columns"):
        table.replace(spark.range(4).toDF("other"))
    assert collect_tuples(spark.table("trial.numbers")) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_tuples(spark.table("trial.numbers")) == [(0,)]


def test_folder_topics_assign_contiguous_offsets(spark, tmp_path):
    topics = FolderTopics(str(tmp_path))
    sent_df = spark.range(100, numPartitions=4).selectExpr(
        "'t' || id % 3 AS topic",
        "binary(NULL) AS msg_key",
        "binary(string(id)) AS msg_value",
    )
    for _ in range(2):
        topics.append(sent_df)
    received_df = topics.read(spark, ["t0", "t1", "t2"])
    assert (
        len(set(collect_tuples(received_df, "topic", "partition_no", "offset_no")))
        == 200
    )
    assert find_offset_gaps(received_df).isEmpty()


def test_stream_can_start_before_topics_exist(spark, tmp_path):
    topics = FolderTopics(f"{tmp_path}/topics")
    sink = ParquetFolder(f"{tmp_path}/copy")
    config = Schedule(f"{tmp_path}/stream", interval="100 milliseconds")
    query = start_appending(topics.read_stream(spark, ["wanted"]), sink, config)
    try:
        sent_df = frame(
            spark,
            MESSAGES,
            [make_message(0, "x", "wanted")] * 2 + [make_message(0, "y", "other")],
        )
        for _ in range(2):
            topics.append(sent_df.select("topic", "msg_key", "msg_value"))
        query.processAllAvailable()
    finally:
        query.stop()
    received_df = sink.read(spark, MESSAGES)
    assert collect_tuples(received_df, "topic", "msg_value") == [("wanted", b"x")] * 4
    assert len(set(collect_tuples(received_df, "partition_no", "offset_no"))) == 4


def test_kafka_options_and_columns(spark):
    options = KafkaTopics("broker.invalid:9092").subscription(TRANSACTION_TOPICS)
    assert options["subscribe"].split(",") == list(TRANSACTION_TOPICS)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )

    sent_df = frame(spark, MESSAGES, [make_message(0, "x")])
    produced_df = to_kafka(sent_df.selectExpr("*", "7 AS request_id"))
    assert collect_dicts(produced_df)[0]["headers"] == [
        {"key": "request_id", "value": b"7"}
    ]
    consumed_df = produced_df.selectExpr(
        "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert dict(from_kafka(consumed_df).dtypes) == MESSAGES


def test_lake_supports_storage_overrides():
    lake = Lake(
        "/lake", brokers="broker.invalid:9092", catalog="main", gold_path="/gold"
    )
    assert lake.topics == KafkaTopics("broker.invalid:9092")
    assert lake.silver == IcebergTable("main.silver.transactions")
    assert lake.gold == ParquetFolder("/gold")


def test_feeds_merge_by_column_name_using_declared_schemas(spark, tmp_path):
    lines = {
        "visa": '{"card_last_four": "0042", "no_rekening": "ignored", "amount": "1.50",'
        ' "transaction_timestamp": "1970-01-01T00:00:00.000001"}',
        "bca": '{"no_rekening": "007", "transaction_timestamp": "1970-01-01T07:00:00+07:00"}',
    }
    for source, line in lines.items():
        (tmp_path / source).write_text(line)
    merged_df = merge_feeds(spark, {source: f"{tmp_path}/{source}" for source in lines})
    micros_expr = "unix_micros(transaction_timestamp)"
    columns = ("no_rekening", "card_last_four", "double(amount)", micros_expr)
    assert collect_tuples(merged_df, *columns) == [
        (None, "0042", 1.5, 1),
        ("007", None, None, 0),
    ]
    with pytest.raises(ValueError, match="Unknown source"):
        get_feed_schema("BCA")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark, "test")
    unscoped_dir = create_scratch_folder(spark, "test")
    fs = HadoopFileSystem(spark, checkpoint_dir)
    assert (
        unscoped_dir.startswith(checkpoint_dir)
        and fs.exists(unscoped_dir)
        and not fs.exists(scoped_dir)
    )
