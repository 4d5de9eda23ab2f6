"""Fraud investigation queries: alert episodes, evidence, alerted users and linked users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import casework, links
from tillwatch.sources.datasets import load, load_gold, load_silver

# The latest fraud label for each labelled transaction.
LATEST_LABELS_SQL = """(
SELECT DISTINCT ON (transaction_id) transaction_id, is_fraud FROM fraud_labels
ORDER BY labeled_at DESC, is_fraud DESC)"""

# CTEs for the distinct user-account pairs and the pairs of users who share an account.
SHARED_ACCOUNTS_SQL = """
holdings AS (
    SELECT DISTINCT user_id, source, no_rekening FROM silver_transactions
    WHERE user_id <> '' AND source IS NOT NULL AND no_rekening <> ''
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM holdings a JOIN holdings b USING (source, no_rekening)
)"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping velocity alerts into episodes."""
    return casework.build_alert_episodes(load_gold(spark, data_dir))


ALERT_EPISODES_SQL = """
WITH alerts AS (
    SELECT * FROM gold_alerts
    WHERE alert_type = 'velocity' AND user_id IS NOT NULL AND window_start < window_end
),
starts AS (
    SELECT DISTINCT user_id, window_start AS episode_start FROM alerts a
    WHERE NOT EXISTS (FROM alerts b WHERE b.user_id = a.user_id
                      AND b.window_start < a.window_start AND a.window_start < b.window_end)
)
SELECT a.user_id, episode_start, max(window_end) AS episode_end,
       count(DISTINCT (window_start, window_end)) AS window_count, max(txn_count) AS peak_txn_count,
       CAST(list_unique(flatten(list(coalesce(transaction_ids, [])))) AS BIGINT)
           AS transaction_count,
       min(detected_at) AS first_detected_at
FROM alerts a ASOF JOIN starts s ON a.user_id = s.user_id AND a.window_start >= s.episode_start
GROUP BY ALL
"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction referenced by an alert."""
    return casework.build_alert_evidence(load_gold(spark, data_dir))


ALERT_EVIDENCE_SQL = """
SELECT transaction_ids[i] AS transaction_id,
       count(DISTINCT (user_id, alert_type, window_start, window_end)) AS alert_count,
       list_sort(list_distinct(list(alert_type))) AS alert_types,
       min(detected_at) AS first_detected_at,
       min(sources[i]) FILTER (len(sources) = len(transaction_ids)) AS source,
       min(cities[i]) FILTER (len(cities) = len(transaction_ids)) AS city
FROM (SELECT *, generate_subscripts(transaction_ids, 1) AS i FROM gold_alerts)
WHERE transaction_ids[i] IS NOT NULL GROUP BY 1
"""


def alerted_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerted users with their transaction totals, ranked by review priority."""
    return casework.build_alerted_user_profiles(
        load_gold(spark, data_dir), load_silver(spark, data_dir)
    )


ALERTED_USER_PROFILES_SQL = """
WITH alerted AS (
    SELECT user_id, count(DISTINCT (alert_type, window_start, window_end)) AS alert_count,
           count(DISTINCT CAST(detected_at AT TIME ZONE 'UTC' AS DATE)) AS alert_days,
           max(detected_at) AS last_detected_at
    FROM gold_alerts WHERE user_id IS NOT NULL GROUP BY user_id
),
profiles AS (
    SELECT a.*, count(s.user_id) AS total_transactions,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount,
           count(DISTINCT source) AS source_count
    FROM alerted a LEFT JOIN silver_transactions s ON s.user_id = a.user_id GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY alert_count DESC, total_amount DESC, user_id) AS review_rank
FROM profiles
"""


def post_alert_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's transactions in the 24 hours after an alert."""
    return casework.summarize_post_alert_activity(
        load_gold(spark, data_dir), load_silver(spark, data_dir)
    )


POST_ALERT_ACTIVITY_SQL = """
SELECT a.user_id, detected_at, count(s.user_id) AS txn_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount,
       min(transaction_timestamp) AS next_transaction_at
FROM (SELECT DISTINCT user_id, detected_at FROM gold_alerts
      WHERE user_id IS NOT NULL AND detected_at IS NOT NULL) a
LEFT JOIN silver_transactions s ON s.user_id = a.user_id AND transaction_timestamp > detected_at
    AND transaction_timestamp <= detected_at + INTERVAL 24 HOUR
GROUP BY ALL
"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by shared bank accounts."""
    return links.find_linked_user_groups(load_silver(spark, data_dir))


LINKED_USER_GROUPS_SQL = f"""
WITH RECURSIVE {SHARED_ACCOUNTS_SQL},
reach AS (
    SELECT user_id, user_id AS other FROM silver_transactions WHERE user_id <> ''
    UNION SELECT r.user_id, l.other FROM reach r JOIN links l ON l.user_id = r.other
)
SELECT r.user_id, min(other) AS group_id, count(DISTINCT other) AS group_users,
       count(DISTINCT (source, no_rekening)) FILTER (source IS NOT NULL) AS group_accounts
FROM reach r LEFT JOIN holdings h ON h.user_id = r.other GROUP BY r.user_id
"""


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-account hops from each user to the nearest user with confirmed fraud."""
    labels = casework.get_latest_labels(load(spark, data_dir, "fraud_labels"))
    return links.compute_fraud_proximity(load_silver(spark, data_dir), labels)


FRAUD_PROXIMITY_SQL = f"""
WITH RECURSIVE {SHARED_ACCOUNTS_SQL},
reach(user_id, hops, nearest_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM silver_transactions JOIN {LATEST_LABELS_SQL} USING (transaction_id)
    WHERE is_fraud AND user_id <> ''
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_user_id) FROM reach JOIN links USING (user_id)
    WHERE other NOT IN (SELECT user_id FROM recurring.reach) GROUP BY other
)
SELECT * FROM reach
"""
