"""File feeds: one folder of JSON Lines files per source, each with a source-specific schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwatch.contracts import COMMON_FIELDS, CONTRACTS, SOURCES
from tillwatch.functions.strict_json import JSON_OPTIONS
from tillwatch.schemas import PAYLOAD, Schema, to_ddl, empty


def get_feed_schema(source: str) -> Schema:
    """Return the common fields plus the source-specific fields from all contract versions."""
    if source not in SOURCES:
        raise ValueError(
            f"Unknown source {source!r}; expected one of {', '.join(SOURCES)}"
        )
    source_fields = [
        name
        for contract in CONTRACTS
        if contract.source == source
        for name in contract.own_fields
    ]
    return {name: PAYLOAD[name] for name in (*COMMON_FIELDS, *source_fields)}


def read_feed(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read one source's feed. A record that doesn't match the declared schema fails the job."""
    reader = spark.read.schema(to_ddl(get_feed_schema(source)))
    return reader.options(mode="FAILFAST", timeZone=JSON_OPTIONS["timeZone"]).json(path)


def merge_feeds(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the feeds in ``paths``, keyed by source, filling missing columns with nulls."""
    merged_df = empty(spark, PAYLOAD)
    for source, path in paths.items():
        merged_df = merged_df.unionByName(
            read_feed(spark, source, path), allowMissingColumns=True
        )
    return merged_df
