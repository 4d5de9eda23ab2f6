"""Standard data lake layout under a single root folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillwatch.sources.catalog import ICEBERG, Namespace
from tillwatch.sources.folders import ParquetFolder, Table
from tillwatch.sources.topics import FolderTopics, KafkaTopics, Topics

SILVER_NAME = "silver.transactions"
GOLD_NAME = "gold.fraud_alerts"


@dataclass(frozen=True)
class Lake:
    """Storage locations for a deployment, all under ``root`` by default.

    ``brokers`` switches the topics to Kafka, and ``catalog`` stores Silver, Gold and the reporting
    models as catalog tables in ``table_format``. The ``*_path`` overrides point to existing
    external Parquet data. ``batch_limits`` are topic reader options that limit micro-batch size,
    such as ``maxBytesPerTrigger`` for folders and ``maxOffsetsPerTrigger`` for Kafka.
    """

    root: str
    brokers: str | None = None
    catalog: str | None = None
    topics_path: str | None = None
    silver_path: str | None = None
    gold_path: str | None = None
    table_format: str = ICEBERG
    batch_limits: Mapping[str, str] = field(default_factory=dict)

    @property
    def topics(self) -> Topics:
        if self.brokers:
            return KafkaTopics(self.brokers, self.batch_limits)
        return FolderTopics(self.topics_path or self.path("topics"), self.batch_limits)

    @property
    def bronze(self) -> ParquetFolder:
        return ParquetFolder(self.path("bronze"), partition_by="arrival_date")

    @property
    def silver(self) -> Table:
        return self._table(SILVER_NAME, self.silver_path)

    @property
    def gold(self) -> Table:
        return self._table(GOLD_NAME, self.gold_path)

    def namespace(self, name: str) -> Namespace:
        return Namespace(
            f"{self.catalog}.{name}", self.table_format, self.path(f"catalog/{name}")
        )

    def quarantine(self, job_name: str) -> ParquetFolder:
        return ParquetFolder(self.path(f"quarantine/{job_name}"))

    def checkpoint(self, job_name: str) -> str:
        return self.path(f"checkpoints/{job_name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _table(self, name: str, path: str | None) -> Table:
        if self.catalog and not path:
            namespace, table = name.split(".")
            return self.namespace(namespace).table(table)
        return ParquetFolder(path or self.path(name.replace(".", "/")))
