"""Queries that summarize traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import traffic
from tillwatch.sources.datasets import load_silver
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.versions import VersionedTable


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate daily and trailing 30-day active users from them."""
    table = VersionedTable(create_scratch_folder(spark, "sketches"))
    sketches = table.replace(traffic.daily_user_sketches(load_silver(spark, data_dir)))
    return traffic.active_users(sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per month and source."""
    return traffic.estimate_amount_quantiles(load_silver(spark, data_dir))


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who account for more than 0.2% of a source's rows."""
    return traffic.find_heavy_hitters(load_silver(spark, data_dir))


HEAVY_HITTERS_SQL = """
SELECT source, user_id, count(*) AS estimated_rows,
       CAST(sum(count(*)) OVER (PARTITION BY source) AS BIGINT) AS source_rows
FROM silver_transactions WHERE user_id IS NOT NULL AND source IS NOT NULL
GROUP BY source, user_id QUALIFY estimated_rows > 0.002 * source_rows
"""
