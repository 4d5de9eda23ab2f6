"""Message topics backed by Kafka or Parquet folders.

Both backends read into ``schemas.MESSAGES`` and write rows with ``topic``, ``msg_key`` and
``msg_value`` columns. Any additional column is sent as a message header.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import with_columns, is_in, literal
from tillwatch.schemas import MESSAGES
from tillwatch.sources.folders import ParquetFolder, Sink


class Topics(Sink, Protocol):
    """A set of topics that can be published to and read from the earliest offset."""

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the topics' current records as a batch."""

    def read_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream the topics' existing records, followed by new ones as they arrive."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as ``topic=<name>`` Parquet partitions, with exactly-once writes."""

    path: str
    stream_options: Mapping[str, object] = field(default_factory=dict)

    @property
    def folder(self) -> ParquetFolder:
        return ParquetFolder(self.path, "topic", self.stream_options)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return self.folder.read(spark, MESSAGES).filter(is_in("topic", topics))

    def read_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return self.folder.read_stream(spark, MESSAGES).filter(is_in("topic", topics))

    def append(self, rows: DataFrame, key: str | None = None) -> bool:
        # Each task of an append gets its own topic partition, so (partition, offset) pairs are
        # unique without coordination. Sorting by topic keeps each topic's offsets contiguous.
        key = key or str(uuid.uuid4())
        records_df = with_columns(
            rows.sortWithinPartitions("topic"),
            partition_no=f"shiftrightunsigned(xxhash64({literal(key)}, spark_partition_id()), 1)",
            offset_no="monotonically_increasing_id()",
            broker_ts="current_timestamp()",
        )
        return self.folder.append(records_df, key)


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-compatible topics with at-least-once writes. Requires Spark's Kafka connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.subscription(topics)).load()
        )

    def read_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.subscription(topics))
        return from_kafka(reader.load())

    def append(self, rows: DataFrame, key: str | None = None) -> bool:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        to_kafka(rows).write.format("kafka").options(**options).save()
        return True

    def subscription(self, topics: Sequence[str]) -> dict[str, str]:
        """Return reader options that start at the earliest offset and tolerate data loss."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to ``schemas.MESSAGES``."""
    return records_df.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_no",
        "`offset` AS offset_no",
        "`timestamp` AS broker_ts",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema, encoding extra columns as headers."""
    headers = [
        f"struct({literal(name)} AS key, binary(string({name})) AS value)"
        for name in messages_df.columns
        if name not in MESSAGES
    ]
    header_exprs = [f"array({', '.join(headers)}) AS headers"] if headers else []
    return messages_df.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", *header_exprs
    )
