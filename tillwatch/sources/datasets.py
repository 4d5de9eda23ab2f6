"""Loaders for a data directory with one ``<table>.parquet`` file or folder per platform table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.folders import ParquetFolder

TABLES = {
    "gateway_requests": schemas.REQUESTS,
    "transaction_messages": schemas.MESSAGES,
    "silver_transactions": schemas.SILVER,
    "alert_messages": schemas.MESSAGES,
    "gold_alerts": schemas.GOLD,
    "fraud_labels": schemas.LABELS,
    "city_locations": schemas.CITIES,
    "metric_samples": schemas.METRIC_SAMPLES,
    "table_snapshots": schemas.SNAPSHOTS,
    "table_files": schemas.DATA_FILES,
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the ``TABLES`` with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_transactions")


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "gold_alerts")


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the ``TABLES`` as a stream, with all existing rows in the first micro-batch."""
    path = f"{data_dir}/{table}.parquet"
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    return ParquetFolder(path).read_stream(spark, TABLES[table])
