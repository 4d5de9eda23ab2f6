"""Queries for the per-transaction fraud features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import features
from tillwatch.sources.datasets import load, load_silver
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.versions import VersionedTable
from tillwatch.streaming.fraud import AMOUNT_SCORES_SCHEMA, start_amount_scorer
from tillwatch.streaming.replay import build_time_bucket_expr, replay
from tillwatch.streaming.runner import Schedule

# Transactions with a non-null user and event time, plus that time in epoch microseconds.
USER_TRANSACTIONS_SQL = """(
SELECT *, epoch_us(transaction_timestamp) AS us,
       CAST(hour(transaction_timestamp AT TIME ZONE 'UTC' + INTERVAL 7 HOUR) AS INT) AS local_hour
FROM silver_transactions WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL)"""

# Great-circle distance in km between cities a and b, computed from the chord length.
DISTANCE_SQL = """2 * 6371 * asin(sqrt(
    pow(cos(radians(a.lat)) * cos(radians(a.lon)) - cos(radians(b.lat)) * cos(radians(b.lon)), 2)
  + pow(cos(radians(a.lat)) * sin(radians(a.lon)) - cos(radians(b.lat)) * sin(radians(b.lon)), 2)
  + pow(sin(radians(a.lat)) - sin(radians(b.lat)), 2)) / 2)"""

# Each transaction paired with the same user's previous transaction.
CONSECUTIVE_TRANSACTIONS_SQL = f"""(
SELECT s.*, {DISTANCE_SQL} AS distance_km
FROM (SELECT *, lag(transaction_timestamp) OVER w AS previous_at,
             lag(transaction_id) OVER w AS previous_id, lag(amount) OVER w AS previous_amount,
             lag(location_city) OVER w AS previous_city
      FROM {USER_TRANSACTIONS_SQL}
      WINDOW w AS (PARTITION BY user_id ORDER BY
          us, transaction_id NULLS FIRST, location_city NULLS FIRST, amount NULLS FIRST)) s
LEFT JOIN city_locations a ON a.city = previous_city
LEFT JOIN city_locations b ON b.city = location_city)"""

FEATURE_WINDOWS_SQL = """WINDOW
    earlier AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    same_hour AS (PARTITION BY user_id, local_hour ORDER BY us
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    ten_minutes AS (PARTITION BY user_id ORDER BY us RANGE 600000000 PRECEDING),
    one_hour AS (PARTITION BY user_id ORDER BY us RANGE 3600000000 PRECEDING)"""

# Use exact integer sums because ``stddev_samp`` loses precision on large, nearly equal amounts.
ZSCORE_SQL = """
({x} * {n} - sum({x}) OVER earlier) / nullif(sqrt(
    ({n} * sum({x} * {x}) OVER earlier - sum({x}) OVER earlier * sum({x}) OVER earlier)
    * {n} / nullif({n} - 1, 0)), 0)
""".format(x="CAST(amount * 100.0 AS HUGEINT)", n="count(amount) OVER earlier")


def rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the user's rolling ten-minute count and total amount."""
    return features.rolling_velocity(load_silver(spark, data_dir))


ROLLING_VELOCITY_SQL = f"""
SELECT transaction_id, user_id, transaction_timestamp, count(*) OVER ten_minutes AS count_10m,
       CAST(sum(amount) OVER ten_minutes AS DECIMAL(28, 2)) AS amount_10m
FROM {USER_TRANSACTIONS_SQL} {FEATURE_WINDOWS_SQL}
"""


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against the user's prior amounts, ordered by event time."""
    return features.amount_zscore(load_silver(spark, data_dir))


AMOUNT_ZSCORE_SQL = f"""
SELECT transaction_id, user_id, transaction_timestamp, amount,
       count(amount) OVER earlier AS prior_count, avg(amount) OVER earlier AS prior_mean,
       {ZSCORE_SQL} AS zscore
FROM {USER_TRANSACTIONS_SQL} {FEATURE_WINDOWS_SQL}
"""


def amount_zscore_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score amounts in ingestion order over three micro-batches; return the stored z-scores."""
    root = create_scratch_folder(spark, "amounts")
    sink = ParquetFolder(f"{root}/scores")
    config = Schedule(f"{root}/stream", drain=True)
    input_columns = ("transaction_id", "user_id", "ingested_at", "amount")
    silver = load_silver(spark, data_dir).selectExpr(*input_columns)
    batch_expr = build_time_bucket_expr(silver, "ingested_at")
    replay(silver, batch_expr, lambda stream: start_amount_scorer(stream, sink, config))
    return sink.read(spark, AMOUNT_SCORES_SCHEMA)


ARRIVAL_ZSCORE_SQL = f"""
SELECT transaction_id, user_id, ingested_at, amount, count(amount) OVER earlier AS prior_count,
       {ZSCORE_SQL} AS zscore
FROM silver_transactions WHERE user_id IS NOT NULL AND amount IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY epoch_us(ingested_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def geo_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and implied speed between each user's consecutive transactions."""
    cities = load(spark, data_dir, "city_locations")
    return features.geo_displacement(load_silver(spark, data_dir), cities)


GEO_DISPLACEMENT_SQL = f"""
SELECT transaction_id, user_id, transaction_timestamp, location_city, previous_city,
       (us - epoch_us(previous_at)) / 1e6 AS elapsed_seconds, distance_km,
       distance_km * 3600 / nullif(elapsed_seconds, 0) AS speed_kmh
FROM {CONSECUTIVE_TRANSACTIONS_SQL}
"""


def hour_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the user's prior transactions made in the same local hour of day."""
    return features.hour_rarity(load_silver(spark, data_dir))


HOUR_RARITY_SQL = f"""
SELECT transaction_id, user_id, transaction_timestamp, local_hour,
       count(*) OVER earlier AS prior_count, count(*) OVER same_hour AS same_hour_count,
       same_hour_count / nullif(prior_count, 0) AS hour_share
FROM {USER_TRANSACTIONS_SQL} {FEATURE_WINDOWS_SQL}
"""


def cross_source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct sources in the one-hour window ending at each transaction."""
    return features.cross_source_activity(load_silver(spark, data_dir))


CROSS_SOURCE_ACTIVITY_SQL = f"""
SELECT transaction_id, user_id, transaction_timestamp, source,
       count(DISTINCT source) OVER one_hour AS sources_1h
FROM {USER_TRANSACTIONS_SQL} {FEATURE_WINDOWS_SQL}
"""


def fraud_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five features for every transaction and return the feature table."""
    cities = load(spark, data_dir, "city_locations")
    table = VersionedTable(create_scratch_folder(spark, "features"))
    return table.replace(features.fraud_features(load_silver(spark, data_dir), cities))


FRAUD_FEATURES_SQL = f"""
SELECT transaction_id, user_id, transaction_timestamp, amount,
       count(*) OVER ten_minutes AS count_10m, count(DISTINCT source) OVER one_hour AS sources_1h,
       {ZSCORE_SQL} AS zscore,
       count(*) OVER same_hour / nullif(count(*) OVER earlier, 0) AS hour_share, distance_km
FROM {CONSECUTIVE_TRANSACTIONS_SQL} {FEATURE_WINDOWS_SQL}
"""
