"""Batch and streaming queries that apply the fraud rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.contracts import ALERT_TOPIC
from tillwatch.functions.time import utc_month
from tillwatch.operators import fraud_rules, marts, velocity
from tillwatch.operators.casework import get_latest_labels
from tillwatch.operators.messages import decode_trusted_alerts
from tillwatch.plans.gold import backfill
from tillwatch.queries.casework import LATEST_LABELS_SQL
from tillwatch.queries.features import (
    USER_TRANSACTIONS_SQL,
    DISTANCE_SQL,
    CONSECUTIVE_TRANSACTIONS_SQL,
)
from tillwatch.schemas import EVIDENCE_COLUMNS, GOLD
from tillwatch.sources.datasets import load, load_silver, load_stream
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.versions import VersionedTable
from tillwatch.streaming import fraud
from tillwatch.streaming.chain import StreamingPipeline
from tillwatch.streaming.replay import replay_batches, build_time_bucket_expr, replay
from tillwatch.streaming.runner import Schedule
from tillwatch.streaming.velocity import start_velocity_detector

# Explode each transaction into the ten sliding windows that contain it.
WINDOWED_SQL = f"""(
SELECT *, window_start + INTERVAL 10 MINUTE AS window_end
FROM (SELECT *, date_trunc('minute', transaction_timestamp) - to_minutes(unnest(range(10)))
          AS window_start
      FROM {USER_TRANSACTIONS_SQL}))"""


def _read_published_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    return decode_trusted_alerts(lake.topics.read(spark, [ALERT_TOPIC])).drop(
        "detected_at"
    )


def _load_alert_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_silver(spark, data_dir).selectExpr(
        *velocity.ALERT_INPUT_COLUMNS, "ingested_at"
    )


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's transactions over sliding ten-minute windows."""
    return velocity.window_activity(load_silver(spark, data_dir))


WINDOW_ACTIVITY_SQL = f"""
SELECT user_id, window_start, window_end, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       count(DISTINCT source) AS source_count, count(DISTINCT location_city) AS city_count
FROM {WINDOWED_SQL} GROUP BY ALL
"""


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the velocity rule to the full history; return alerts with evidence arrays."""
    return velocity.velocity_alerts(load_silver(spark, data_dir))


_EVIDENCE_SQL = """coalesce(list({0} ORDER BY transaction_timestamp, transaction_id NULLS FIRST,
    source NULLS FIRST, location_city NULLS FIRST) FILTER ({0} IS NOT NULL), [])"""
_ALERT_SQL = f"""user_id, window_start, window_end, CAST(count(*) AS INT) AS txn_count,
    CAST(sum(amount) AS DECIMAL(18, 2)) AS total_amount,
    {_EVIDENCE_SQL.format("transaction_id")} AS transaction_ids,
    {_EVIDENCE_SQL.format("source")} AS sources,
    {_EVIDENCE_SQL.format("location_city")} AS cities"""
VELOCITY_ALERTS_SQL = f"""
SELECT {_ALERT_SQL}, 'velocity' AS alert_type
FROM {WINDOWED_SQL} GROUP BY user_id, window_start, window_end HAVING count(*) > 5
"""


def fraud_detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver through the velocity detector; return the published alerts."""
    lake = Lake(create_scratch_folder(spark, "detector"))
    start_velocity_detector(
        load_stream(spark, data_dir, "silver_transactions"),
        fraud.AlertPublisher(lake.topics),
        Schedule(lake.checkpoint("detector"), drain=True),
    ).awaitTermination()
    return _read_published_alerts(spark, lake)


CLOSED_VELOCITY_ALERTS_SQL = f"""
SELECT * FROM ({VELOCITY_ALERTS_SQL})
WHERE window_end + INTERVAL 15 MINUTE <= (SELECT max(transaction_timestamp) FROM {USER_TRANSACTIONS_SQL})
"""


def velocity_late_data_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector once per ingestion month, so late rows arrive after their windows close."""
    lake = Lake(create_scratch_folder(spark, "detector"))
    config = Schedule(lake.checkpoint("detector"), drain=True)
    late_sink = ParquetFolder(f"{lake.root}/late")
    rule = velocity.VelocityRule(evidence=False)
    replay(
        _load_alert_inputs(spark, data_dir),
        utc_month("ingested_at"),
        lambda stream: start_velocity_detector(
            stream, lake.gold, config, rule, late_sink
        ),
    )
    return lake.gold.read(spark, GOLD).drop(*EVIDENCE_COLUMNS, "detected_at")


_MONTHLY_BATCH_EVIDENCE_SQL = f"""
WITH batched AS (
    SELECT *, date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS batch FROM {WINDOWED_SQL}
),
marks AS (
    SELECT batch, max(max(transaction_timestamp)) OVER () - INTERVAL 15 MINUTE AS at_end,
           max(max(transaction_timestamp)) OVER (ORDER BY batch
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS at_start
    FROM batched GROUP BY batch
)
SELECT {_ALERT_SQL}, 'velocity' AS alert_type
FROM batched JOIN marks USING (batch)
WHERE (at_start IS NULL OR window_end > at_start) AND window_end <= at_end
GROUP BY user_id, window_start, window_end HAVING count(*) > 5
"""
MONTHLY_BATCH_ALERTS_SQL = f"""
SELECT * EXCLUDE (transaction_ids, sources, cities) FROM ({_MONTHLY_BATCH_EVIDENCE_SQL})
"""


def velocity_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity rule precision and recall against fraud labels for thresholds 1 to 10."""
    labels = get_latest_labels(load(spark, data_dir, "fraud_labels"))
    return velocity.backtest_thresholds(load_silver(spark, data_dir), labels)


THRESHOLD_BACKTEST_SQL = f"""
WITH counted AS (
    SELECT transaction_id, count(*) OVER (PARTITION BY user_id, window_start) AS n
    FROM {WINDOWED_SQL}
),
judged AS (
    SELECT transaction_id, is_fraud, max(n) AS peak
    FROM counted JOIN {LATEST_LABELS_SQL} USING (transaction_id) GROUP BY ALL
)
SELECT CAST(t AS INT) AS threshold,
       count(*) FILTER (peak > t AND is_fraud) AS true_positives,
       count(*) FILTER (peak > t AND NOT is_fraud) AS false_positives,
       count(*) FILTER (peak <= t AND is_fraud) AS false_negatives,
       count(*) FILTER (peak <= t AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_share,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_share
FROM range(1, 11) limits(t) LEFT JOIN judged ON true GROUP BY t
"""


def high_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per Silver transaction with an amount above ten million."""
    return fraud_rules.high_amount_alerts(load_silver(spark, data_dir))


def high_amount_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver through the high-amount rule; return the published alerts."""
    lake = Lake(create_scratch_folder(spark, "detector"))
    fraud.start_high_amount_detector(
        load_stream(spark, data_dir, "silver_transactions"),
        fraud.AlertPublisher(lake.topics),
        Schedule(lake.checkpoint("high_amount"), drain=True),
    ).awaitTermination()
    return _read_published_alerts(spark, lake)


HIGH_AMOUNT_ALERTS_SQL = f"""
SELECT user_id, transaction_timestamp AS window_start, transaction_timestamp AS window_end,
       1 AS txn_count, amount AS total_amount,
       if(transaction_id IS NULL, [], [transaction_id]) AS transaction_ids,
       if(source IS NULL, [], [source]) AS sources,
       if(location_city IS NULL, [], [location_city]) AS cities, 'high_amount' AS alert_type
FROM {USER_TRANSACTIONS_SQL} WHERE amount > 10000000
"""


def geo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel between each user's consecutive transactions."""
    cities = load(spark, data_dir, "city_locations")
    alert_columns = (
        "user_id",
        "window_start",
        "window_end",
        "txn_count",
        "total_amount",
    )
    travel_columns = (
        "from_id",
        "to_id",
        "from_city",
        "to_city",
        "distance_km",
        "alert_type",
    )
    return fraud_rules.geo_alerts(load_silver(spark, data_dir), cities).selectExpr(
        *alert_columns, *travel_columns
    )


GEO_ALERTS_SQL = f"""
SELECT user_id, previous_at AS window_start, transaction_timestamp AS window_end, 2 AS txn_count,
       CAST(list_sum([previous_amount, amount]) AS DECIMAL(18, 2)) AS total_amount,
       previous_id AS from_id, transaction_id AS to_id, previous_city AS from_city,
       location_city AS to_city, distance_km, 'geo_anomaly' AS alert_type
FROM {CONSECUTIVE_TRANSACTIONS_SQL} WHERE distance_km > 900 * (us - epoch_us(previous_at)) / 3.6e9
"""


def geo_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's location over three micro-batches; return the stored travel alerts."""
    root = create_scratch_folder(spark, "travel")
    sink = ParquetFolder(f"{root}/alerts")
    config = Schedule(f"{root}/stream", drain=True)
    silver = _load_alert_inputs(spark, data_dir)
    cities = load(spark, data_dir, "city_locations")
    replay(
        silver,
        build_time_bucket_expr(silver, "ingested_at"),
        lambda stream: fraud.start_travel_detector(
            stream, cities, sink, config, columns=fraud.TRAVEL_ALERTS_SCHEMA
        ),
    )
    return sink.read(spark, fraud.TRAVEL_ALERTS_SCHEMA)


_IMPOSSIBLE_TRAVEL_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ingested_at, transaction_timestamp,
               transaction_id NULLS FIRST, location_city, amount NULLS FIRST, source NULLS FIRST) n,
           struct_pack(transaction_timestamp, transaction_id, source, location_city, amount) AS own
    FROM {USER_TRANSACTIONS_SQL}
    WHERE location_city IN (SELECT city FROM city_locations WHERE lat + lon IS NOT NULL)
),
accepted AS (SELECT * FROM numbered QUALIFY us = max(us) OVER (PARTITION BY user_id ORDER BY n)),
journeys AS (
    SELECT user_id, lag(transaction_timestamp) OVER w AS window_start,
           transaction_timestamp AS window_end, lag(transaction_id) OVER w AS from_id,
           transaction_id AS to_id, lag(location_city) OVER w AS from_city,
           location_city AS to_city, [lag(own) OVER w, own] AS ends
    FROM accepted WINDOW w AS (PARTITION BY user_id ORDER BY n)
)
SELECT j.*, {DISTANCE_SQL} AS distance_km, 'geo_anomaly' AS alert_type
FROM journeys j
JOIN city_locations a ON a.city = from_city JOIN city_locations b ON b.city = to_city
WHERE distance_km > 900 * (epoch_us(window_end) - epoch_us(window_start)) / 3.6e9
"""
TRAVEL_ALERTS_SQL = f"SELECT * EXCLUDE (ends) FROM ({_IMPOSSIBLE_TRAVEL_SQL})"


def all_alerts_to_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver month by month through all three rules and the alert topic; return Gold."""
    lake = Lake(create_scratch_folder(spark, "alerts"))
    cities = load(spark, data_dir, "city_locations")
    for _ in replay_batches(
        _load_alert_inputs(spark, data_dir), utc_month("ingested_at"), lake.silver
    ):
        StreamingPipeline(spark, lake, drain=True).run_detectors(cities)
    gold = lake.gold.read(spark, GOLD)
    VersionedTable(lake.path("models/alert_mart")).replace(marts.alert_mart(gold))
    return gold.drop("detected_at")


STREAMED_GOLD_SQL = f"""
SELECT * FROM (
    ({_MONTHLY_BATCH_EVIDENCE_SQL}) UNION ALL ({HIGH_AMOUNT_ALERTS_SQL}) UNION ALL
    SELECT {_ALERT_SQL}, alert_type
    FROM (SELECT *, unnest(ends, recursive := true)
          FROM (SELECT *, row_number() OVER () AS journey FROM ({_IMPOSSIBLE_TRAVEL_SQL})))
    GROUP BY journey, user_id, window_start, window_end, alert_type
) WHERE total_amount IS NOT NULL
"""


def backfill_gold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold using all three rules; return it without evidence and detection time."""
    gold = backfill(
        load_silver(spark, data_dir),
        VersionedTable(create_scratch_folder(spark, "backfill")),
        high_amount=fraud_rules.HIGH_AMOUNT,
        cities=load(spark, data_dir, "city_locations"),
    )
    return gold.drop(*EVIDENCE_COLUMNS, "detected_at")


ALL_ALERTS_SQL = " UNION ALL ".join(
    f"SELECT user_id, window_start, window_end, txn_count, total_amount, alert_type FROM ({sql})"
    for sql in (VELOCITY_ALERTS_SQL, HIGH_AMOUNT_ALERTS_SQL, GEO_ALERTS_SQL)
)
