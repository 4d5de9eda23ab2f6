"""End-to-end streaming pipeline: requests, topics, Silver, fraud rules, alert topic and Gold."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.contracts import ALERT_TOPIC, TRANSACTION_TOPICS
from tillwatch.functions.cipher import TokenKey
from tillwatch.operators.fraud_rules import HIGH_AMOUNT, MAX_SPEED_KMH
from tillwatch.operators.velocity import VelocityRule
from tillwatch.schemas import SILVER
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.lake import Lake
from tillwatch.streaming.fraud import (
    AlertPublisher,
    start_high_amount_detector,
    start_travel_detector,
)
from tillwatch.streaming.ingestion import (
    start_gateway,
    start_gold_writer,
    start_silver_writer,
)
from tillwatch.streaming.runner import Schedule
from tillwatch.streaming.velocity import start_velocity_detector


@dataclass(frozen=True)
class StreamingPipeline:
    """Streaming stages for a lake. Each has a checkpoint and can run or resume independently."""

    spark: SparkSession
    lake: Lake
    drain: bool = False
    interval: str = Schedule.interval

    def schedule(self, job_name: str) -> Schedule:
        return Schedule(self.lake.checkpoint(job_name), self.drain, self.interval)

    def gateway(self, requests_df: DataFrame, token_key: TokenKey) -> StreamingQuery:
        quarantine = self.lake.quarantine("gateway")
        schedule = self.schedule("gateway")
        return start_gateway(
            requests_df, token_key, self.lake.topics, quarantine, schedule
        )

    def silver_writer(self) -> StreamingQuery:
        messages_df = self.lake.topics.read_stream(self.spark, TRANSACTION_TOPICS)
        quarantine = self.lake.quarantine("silver_writer")
        schedule = self.schedule("silver_writer")
        return start_silver_writer(messages_df, self.lake.silver, quarantine, schedule)

    def detector(
        self,
        rule: VelocityRule = VelocityRule(),
        max_clock_skew: timedelta | None = None,
    ) -> StreamingQuery:
        late_rows_sink = ParquetFolder(self.lake.path("late_rows"))
        return start_velocity_detector(
            *self._detecting("detector"), rule, late_rows_sink, max_clock_skew
        )

    def high_amount_detector(
        self, amount_limit: Decimal = HIGH_AMOUNT
    ) -> StreamingQuery:
        return start_high_amount_detector(
            *self._detecting("high_amount_detector"), amount_limit
        )

    def travel_detector(
        self, cities_df: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
    ) -> StreamingQuery:
        silver_df, alert_sink, schedule = self._detecting("travel_detector")
        return start_travel_detector(
            silver_df, cities_df, alert_sink, schedule, max_speed_kmh
        )

    def gold_writer(self) -> StreamingQuery:
        messages_df = self.lake.topics.read_stream(self.spark, [ALERT_TOPIC])
        quarantine = self.lake.quarantine("gold_writer")
        schedule = self.schedule("gold_writer")
        return start_gold_writer(messages_df, self.lake.gold, quarantine, schedule)

    def run(
        self,
        requests_df: DataFrame,
        token_key: TokenKey,
        rule: VelocityRule = VelocityRule(),
        max_clock_skew: timedelta | None = None,
    ) -> None:
        """Ingest requests into Silver, apply the velocity rule and write alerts to Gold."""
        self._run(
            [lambda: self.gateway(requests_df, token_key)],
            [self.silver_writer],
            [lambda: self.detector(rule, max_clock_skew)],
            [self.gold_writer],
        )

    def run_detectors(
        self,
        cities_df: DataFrame,
        rule: VelocityRule = VelocityRule(),
        max_clock_skew: timedelta | None = None,
        amount_limit: Decimal = HIGH_AMOUNT,
        max_speed_kmh: float = MAX_SPEED_KMH,
    ) -> None:
        """Apply all three rules to Silver appends and write alerts to Gold via the alert topic."""
        detectors = [
            lambda: self.detector(rule, max_clock_skew),
            lambda: self.high_amount_detector(amount_limit),
            lambda: self.travel_detector(cities_df, max_speed_kmh),
        ]
        self._run(detectors, [self.gold_writer])

    def _detecting(self, job_name: str) -> tuple[DataFrame, AlertPublisher, Schedule]:
        schedule = self.schedule(job_name)
        silver_df = self.lake.silver.read_stream(
            self.spark, SILVER, schedule.checkpoint
        )
        return silver_df, AlertPublisher(self.lake.topics), schedule

    def _run(self, *stage_groups: Iterable[Callable[[], StreamingQuery]]) -> None:
        """Run groups in sequence if draining, otherwise concurrently until a query ends or fails."""
        queries = []
        try:
            for stages in stage_groups:
                for start_stage in stages:
                    queries.append(start_stage())
                for query in queries if self.drain else ():
                    query.awaitTermination()
            _await_any(queries)
        finally:
            for query in queries:
                query.stop()


def _await_any(queries: Iterable[StreamingQuery]) -> None:
    while not any(query.awaitTermination(timeout=1) for query in queries):
        continue
