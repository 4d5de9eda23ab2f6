"""Streaming notifications for when a health rule fires or resolves."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwatch.functions.sql import with_columns
from tillwatch.functions.time import to_micros
from tillwatch.operators.health import (
    CRITICAL_RULES,
    MAX_SCRAPE_GAP,
    HealthRule,
    evaluate_rules,
)
from tillwatch.schemas import to_ddl
from tillwatch.sources.folders import Sink
from tillwatch.streaming.runner import Schedule, start_appending

NOTIFICATIONS_SCHEMA = {
    "alert": "string",
    "series": "string",
    "pending_since": "timestamp",
    "state": "string",
    "changed_at": "timestamp",
}


def start_notifier(
    samples_df: DataFrame,
    notification_sink: Sink,
    schedule: Schedule,
    rules: Sequence[HealthRule] = CRITICAL_RULES,
) -> StreamingQuery:
    """Append ``firing`` once a breach lasts for ``hold``, and ``resolved`` at the sample ending it.

    Batches must arrive in ``ts`` order, and each rule must evaluate individual samples. Spark's
    state store keeps each series' last sample time and the start of its current breach. A task
    holds one entry per scrape of a single series in memory, regardless of duplicate samples.
    """
    hold_us_by_alert = {rule.alert: to_micros(rule.hold) for rule in rules}
    max_gap_us = to_micros(MAX_SCRAPE_GAP)

    def update_alert_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        breach_by_ts = {
            ts: breach for chunk in chunks for ts, breach in zip(chunk.us, chunk.breach)
        }
        (last_ts, pending_since), hold_us, transitions = (
            state.getOption or (None, None),
            hold_us_by_alert[key[0]],
            [],
        )
        for ts, breach in sorted(breach_by_ts.items()):
            was_firing = (
                pending_since is not None and last_ts - pending_since >= hold_us
            )
            if not (
                breach and pending_since is not None and ts - last_ts <= max_gap_us
            ):
                if was_firing:
                    transitions.append((*key, pending_since, "resolved", ts))
                pending_since = ts if breach else None
                was_firing = False
            if breach and not was_firing and ts - pending_since >= hold_us:
                transitions.append((*key, pending_since, "firing", ts))
            last_ts = ts
        state.update((last_ts, pending_since))
        if transitions:
            yield pd.DataFrame(transitions, columns=list(NOTIFICATIONS_SCHEMA))

    timestamp_columns = ("pending_since", "changed_at")
    transitions_df = (
        evaluate_rules(samples_df, rules)
        .selectExpr("alert", "series", "unix_micros(ts) AS us", "breach")
        .groupBy("alert", "series")
        .applyInPandasWithState(
            update_alert_state,
            to_ddl(
                {**NOTIFICATIONS_SCHEMA, **dict.fromkeys(timestamp_columns, "bigint")}
            ),
            "last bigint, since bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    notifications_df = with_columns(
        transitions_df,
        **{name: f"timestamp_micros({name})" for name in timestamp_columns},
    )
    return start_appending(notifications_df, notification_sink, schedule)
