"""Streaming fraud scoring for transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.classifier import with_score
from tillwatch.models.profiles import (
    HAS_REQUIRED_KEYS,
    load_scorer,
    with_profile_columns,
)
from tillwatch.sources.folders import Sink
from tillwatch.streaming.runner import MicroBatch, Schedule, start

FRAUD_SCORES_SCHEMA = {
    "transaction_id": "string",
    "user_id": "string",
    "ingested_at": "timestamp",
    "score": "double",
}


def start_fraud_scorer(
    silver_df: DataFrame, scorer_path: str, scores_sink: Sink, config: Schedule
) -> StreamingQuery:
    """Score transactions with a saved model and profiles in a stateless streaming query.

    Appends rows matching ``FRAUD_SCORES_SCHEMA`` to ``scores_sink``.
    """
    model, profiles = load_scorer(silver_df.sparkSession, scorer_path)

    def process_batch(batch: MicroBatch) -> None:
        scored_df = with_score(with_profile_columns(batch.rows, profiles), model)
        scores_sink.append(scored_df.selectExpr(*FRAUD_SCORES_SCHEMA), batch.key)

    feature_input_columns = (
        "transaction_timestamp",
        "amount",
        "location_city",
        "source",
    )
    input_df = silver_df.filter(HAS_REQUIRED_KEYS).selectExpr(
        "transaction_id", "user_id", "ingested_at", *feature_input_columns
    )
    return start(input_df, process_batch, config)
