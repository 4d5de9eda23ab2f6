"""Views of the Gold layer for fraud investigators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillwatch.functions.money import coalesce_to_zero
from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.functions.time import HOUR, to_micros, utc_day
from tillwatch.operators.ranking import with_rank
from tillwatch.operators.timelines import Timeline, apply_over_timelines
from tillwatch.operators.velocity import HAS_USER_AND_TIMESTAMP
from tillwatch.schemas import ALERT_KEY
from tillwatch.session import sized_shuffles
from tillwatch.sources.scratch import prepare_for_skew_join


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest ``is_fraud`` label for each transaction id. Ties resolve to fraud."""
    # Pack timestamp and label into one bigint to allow hash aggregation; a struct forces a sort.
    latest_packed = "max(unix_micros(labeled_at) * 2 + int(is_fraud))"
    latest_labels = labels.groupBy("transaction_id").agg(
        *alias_columns(is_fraud=f"pmod({latest_packed}, 2) = 1")
    )
    return prepare_for_skew_join(latest_labels)


def build_alert_episodes(gold: DataFrame) -> DataFrame:
    """Merge each user's overlapping velocity windows into episodes.

    Windows that only share a boundary do not count as overlapping.
    """
    window_key = ["user_id", "window_start", "window_end"]
    alerts = gold.filter(
        "alert_type = 'velocity' AND user_id IS NOT NULL AND window_start < window_end"
    )
    new_episode_start = "IF(window_start < reach, NULL, window_start)"

    def find_episode_starts(timeline: Timeline) -> Timeline:
        with_max_end = timeline.greatest_before(
            ["window_end"], reach="window_end"
        ).settled()
        return with_max_end.greatest_before(["window_end"], opened=new_episode_start)

    windows = alerts.selectExpr(*window_key).distinct()
    with_starts = apply_over_timelines(
        windows,
        ["user_id"],
        "unix_micros(window_start)",
        find_episode_starts,
        to_micros(HOUR),
    )
    episodes = with_starts.selectExpr(
        *window_key, f"coalesce({new_episode_start}, opened) AS episode_start"
    )
    return (
        alerts.join(episodes, window_key)
        .selectExpr(
            "* EXCEPT (transaction_ids)", "explode_outer(transaction_ids) AS cited"
        )
        .groupBy("user_id", "episode_start")
        .agg(
            *alias_columns(
                episode_end="max(window_end)",
                window_count="count(DISTINCT window_start, window_end)",
                peak_txn_count="max(txn_count)",
                transaction_count="count(DISTINCT cited)",
                first_detected_at="min(detected_at)",
            )
        )
    )


def build_alert_evidence(gold: DataFrame) -> DataFrame:
    """Return one row per transaction referenced by an alert, with its alert count, source and city.

    The ``sources`` and ``cities`` arrays are used only if their length matches ``transaction_ids``.
    """
    aligned_arrays = {
        name: f"IF(size({name}) = size(transaction_ids), {name}, array())"
        for name in ("sources", "cities")
    }
    alert_transactions = with_columns(gold, **aligned_arrays).selectExpr(
        *ALERT_KEY,
        "detected_at",
        "inline(arrays_zip(transaction_ids, sources, cities)) AS (transaction_id, source, city)",
    )
    min_aggs = alias_columns(source="min(source)", city="min(city)")
    return (
        alert_transactions.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id", *ALERT_KEY)
        .agg(*alias_columns(detected_at="min(detected_at)"), *min_aggs)
        .groupBy("transaction_id")
        .agg(
            *alias_columns(
                alert_count="count(*)",
                alert_types="sort_array(collect_set(alert_type))",
                first_detected_at="min(detected_at)",
            ),
            *min_aggs,
        )
    )


def build_alerted_user_profiles(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Return alerted users with lifetime totals, ranked by distinct alerts, then total amount."""
    alerted_users = (
        gold.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                alert_count="count(DISTINCT struct(alert_type, window_start, window_end))",
                alert_days=f"count(DISTINCT {utc_day('detected_at')})",
                last_detected_at="max(detected_at)",
            )
        )
    )
    history = silver.groupBy("user_id").agg(
        *alias_columns(
            total_transactions="count(*)",
            total_amount="sum(amount)",
            source_count="count(DISTINCT source)",
        )
    )
    profiles = with_columns(
        alerted_users.join(history, "user_id", "left"),
        total_transactions="coalesce(total_transactions, 0)",
        total_amount=coalesce_to_zero("total_amount"),
        source_count="coalesce(source_count, 0)",
    )
    with sized_shuffles(gold.sparkSession, gold.count()):
        ranked = with_rank(
            profiles, [desc("alert_count"), desc("total_amount"), "user_id"]
        )
    return ranked.selectExpr(*profiles.columns, "rank AS review_rank")


def summarize_post_alert_activity(
    gold: DataFrame, silver: DataFrame, lookahead: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Summarize the user's transactions in ``(detected_at, detected_at + lookahead]``.

    Detections and transactions are unioned into one reverse-chronological timeline, which turns
    the forward-looking window into a trailing total and avoids a range join.
    """
    detections = (
        gold.filter("user_id IS NOT NULL AND detected_at IS NOT NULL")
        .selectExpr(
            "user_id", "detected_at", "-unix_micros(detected_at) - 1 AS backwards"
        )
        .distinct()
    )
    transactions = silver.filter(HAS_USER_AND_TIMESTAMP).selectExpr(
        "user_id", "amount", "-unix_micros(transaction_timestamp) AS backwards"
    )

    def compute_activity(timeline: Timeline) -> Timeline:
        totals = timeline.trailing_totals(
            to_micros(lookahead) - 1,
            txn_count="int(detected_at IS NULL)",
            moved="amount",
        )
        negated_txn_time = "IF(detected_at IS NULL, backwards, NULL)"
        return totals.greatest_before(
            ["detected_at NULLS FIRST"], nearest=negated_txn_time
        )

    events = detections.unionByName(transactions, allowMissingColumns=True)
    activity = apply_over_timelines(events, ["user_id"], "backwards", compute_activity)
    return activity.filter("detected_at IS NOT NULL").selectExpr(
        "user_id",
        "detected_at",
        "txn_count",
        f"{coalesce_to_zero('moved')} AS total_amount",
        "IF(txn_count > 0, timestamp_micros(-nearest), NULL) AS next_transaction_at",
    )
