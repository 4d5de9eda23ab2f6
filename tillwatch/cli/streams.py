"""Subcommands for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cli.options import (
    RATE_LIMITED_STREAM_OPTIONS,
    RULE_OPTIONS,
    STREAM_OPTIONS,
    JobRegistry,
    Options,
    build_lake,
    read_input,
    build_velocity_rule,
    load_token_key,
)
from tillwatch.contracts import TRANSACTION_TOPICS
from tillwatch.schemas import CITIES, REQUESTS, METRIC_SAMPLES, SILVER
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.versions import KeyedTable
from tillwatch.streaming import fraud
from tillwatch.streaming.chain import StreamingPipeline
from tillwatch.streaming.health import start_notifier
from tillwatch.streaming.ingestion import start_bronze_writer
from tillwatch.streaming.runner import Schedule
from tillwatch.streaming.scoring import start_fraud_scorer
from tillwatch.streaming.summaries import start_user_summary
from tillwatch.streaming.velocity import (
    start_velocity_detector,
    decode_valid_transactions,
)

jobs = JobRegistry()


def _build_chain(spark: SparkSession, options: Options) -> StreamingPipeline:
    return StreamingPipeline(
        spark, build_lake(options), options.drain, options.interval
    )


def _build_schedule(options: Options) -> Schedule:
    checkpoint = build_lake(options).checkpoint(options.job.replace("-", "_"))
    return Schedule(checkpoint, options.drain, options.interval)


def _read_silver_stream(spark: SparkSession, options: Options) -> DataFrame:
    return build_lake(options).silver.read_stream(
        spark, SILVER, _build_schedule(options).checkpoint
    )


def _read_request_stream(spark: SparkSession, options: Options) -> DataFrame:
    lake = build_lake(options)
    request_source = ParquetFolder(options.requests, stream_options=lake.batch_limits)
    return request_source.read_stream(spark, REQUESTS, lake.checkpoint("gateway"))


def _read_message_stream(spark: SparkSession, options: Options) -> DataFrame:
    return build_lake(options).topics.read_stream(spark, TRANSACTION_TOPICS)


def _get_output_folder(options: Options, name: str) -> ParquetFolder:
    return ParquetFolder(build_lake(options).path(name))


@jobs.taking(
    *RATE_LIMITED_STREAM_OPTIONS, *RULE_OPTIONS, "--max-clock-skew", "--requests"
)
def chain(spark: SparkSession, options: Options) -> None:
    """Run the gateway, the Silver writer, the detector and the Gold writer together."""
    requests = _read_request_stream(spark, options)
    _build_chain(spark, options).run(
        requests, load_token_key(), build_velocity_rule(options), options.max_clock_skew
    )


@jobs.taking(*RATE_LIMITED_STREAM_OPTIONS, "--requests")
def gateway(spark: SparkSession, options: Options) -> None:
    """Validate and tokenize incoming requests, and publish them to their topics."""
    _build_chain(spark, options).gateway(
        _read_request_stream(spark, options), load_token_key()
    ).awaitTermination()


@jobs.taking(*RATE_LIMITED_STREAM_OPTIONS)
def bronze_writer(spark: SparkSession, options: Options) -> None:
    """Write raw records from the transaction topics to Bronze."""
    bronze = build_lake(options).bronze
    start_bronze_writer(
        _read_message_stream(spark, options), bronze, _build_schedule(options)
    ).awaitTermination()


@jobs.taking(*RATE_LIMITED_STREAM_OPTIONS)
def silver_writer(spark: SparkSession, options: Options) -> None:
    """Normalize the transaction topics into Silver."""
    _build_chain(spark, options).silver_writer().awaitTermination()


@jobs.taking(*STREAM_OPTIONS, *RULE_OPTIONS, "--max-clock-skew")
def detector(spark: SparkSession, options: Options) -> None:
    """Publish velocity alerts from rows appended to Silver."""
    _build_chain(spark, options).detector(
        build_velocity_rule(options), options.max_clock_skew
    ).awaitTermination()


@jobs.taking(*RATE_LIMITED_STREAM_OPTIONS)
def gold_writer(spark: SparkSession, options: Options) -> None:
    """Write alerts from the alert topic to Gold."""
    _build_chain(spark, options).gold_writer().awaitTermination()


@jobs.taking(*STREAM_OPTIONS, *RULE_OPTIONS, "--max-clock-skew")
def deduped_detector(spark: SparkSession, options: Options) -> None:
    """Run instead of the detector to read the topics directly and deduplicate resubmissions."""
    start_velocity_detector(
        decode_valid_transactions(_read_message_stream(spark, options)),
        fraud.AlertPublisher(build_lake(options).topics),
        _build_schedule(options),
        build_velocity_rule(options),
        max_clock_skew=options.max_clock_skew,
        once_each=True,
    ).awaitTermination()


@jobs.taking(*STREAM_OPTIONS, "--amount-limit")
def high_amount_detector(spark: SparkSession, options: Options) -> None:
    """Publish an alert for every transaction above the amount limit."""
    _build_chain(spark, options).high_amount_detector(
        options.amount_limit
    ).awaitTermination()


@jobs.taking(*STREAM_OPTIONS, "--cities", "--max-speed")
def travel_detector(spark: SparkSession, options: Options) -> None:
    """Publish an impossible-travel alert whenever a user's implied speed exceeds the limit."""
    cities = read_input(spark, options.cities, CITIES)
    _build_chain(spark, options).travel_detector(
        cities, options.max_speed
    ).awaitTermination()


@jobs.taking(
    *STREAM_OPTIONS,
    *RULE_OPTIONS,
    "--max-clock-skew",
    "--amount-limit",
    "--cities",
    "--max-speed",
)
def all_detectors(spark: SparkSession, options: Options) -> None:
    """Run the velocity, high-amount and travel detectors and the Gold writer together."""
    cities = read_input(spark, options.cities, CITIES)
    thresholds = (options.max_clock_skew, options.amount_limit, options.max_speed)
    _build_chain(spark, options).run_detectors(
        cities, build_velocity_rule(options), *thresholds
    )


@jobs.taking(*STREAM_OPTIONS)
def amount_scorer(spark: SparkSession, options: Options) -> None:
    """Score each incoming transaction amount against the user's history."""
    silver = _read_silver_stream(spark, options)
    score_sink = _get_output_folder(options, "amount_scores")
    fraud.start_amount_scorer(
        silver, score_sink, _build_schedule(options)
    ).awaitTermination()


@jobs.taking(*STREAM_OPTIONS, "--scorer")
def fraud_scorer(spark: SparkSession, options: Options) -> None:
    """Score each incoming transaction with a saved model."""
    silver = _read_silver_stream(spark, options)
    score_sink = _get_output_folder(options, "fraud_scores")
    start_fraud_scorer(
        silver, options.scorer, score_sink, _build_schedule(options)
    ).awaitTermination()


@jobs.taking(*STREAM_OPTIONS)
def user_summary(spark: SparkSession, options: Options) -> None:
    """Incrementally update the user mart from rows appended to Silver."""
    table = KeyedTable(build_lake(options).path("live_user_summary"), ["user_id"])
    start_user_summary(
        _read_silver_stream(spark, options), table, _build_schedule(options)
    ).awaitTermination()


@jobs.taking(*STREAM_OPTIONS, "--samples")
def notifier(spark: SparkSession, options: Options) -> None:
    """Write a notification when a critical health rule starts or stops firing."""
    samples = ParquetFolder(options.samples).read_stream(spark, METRIC_SAMPLES)
    notification_sink = _get_output_folder(options, "notifications")
    start_notifier(
        samples, notification_sink, _build_schedule(options)
    ).awaitTermination()
