"""Command-line option definitions and the registry in which jobs declare their options."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.cipher import TokenKey
from tillwatch.operators.features import FeatureSettings
from tillwatch.operators.fraud_rules import HIGH_AMOUNT, MAX_SPEED_KMH
from tillwatch.operators.velocity import VelocityRule
from tillwatch.schemas import Schema, to_ddl
from tillwatch.sources.catalog import FORMATS
from tillwatch.sources.lake import Lake
from tillwatch.streaming.runner import Schedule

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], bool | None]


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _required_option(description: str, **kwargs: object) -> dict:
    return {"required": True, "help": description, **kwargs}


def _minutes_option(default: timedelta | None, description: str) -> dict:
    return {
        "type": minutes,
        "default": default,
        "metavar": "MINUTES",
        "help": description,
    }


OPTIONS = {
    "--lake": _required_option(
        "root folder of the tables, quarantines and checkpoints"
    ),
    "--brokers": {"help": "Kafka bootstrap servers; without them, topics are folders"},
    "--catalog": {
        "help": "catalog of Silver, Gold and the models; without it, they are folders"
    },
    "--format": {
        "choices": FORMATS,
        "default": Lake.table_format,
        "help": "of the catalog tables",
    },
    "--topics": {"help": "folder of the topics, if not under the lake"},
    "--silver": {"help": "folder of Silver, if not under the lake"},
    "--gold": {"help": "folder of Gold, if not under the lake"},
    "--drain": {"action": "store_true", "help": "process the backlog and stop"},
    "--interval": {"default": Schedule.interval, "help": "time between batches"},
    "--batch-bytes": {
        "type": int,
        "help": "most bytes of files in one batch; the rest wait",
    },
    "--batch-records": {
        "type": int,
        "help": "most Kafka records in one batch; the rest wait",
    },
    "--window": _minutes_option(VelocityRule.window, "length of a velocity window"),
    "--slide": _minutes_option(VelocityRule.slide, "time between window starts"),
    "--lateness": _minutes_option(
        VelocityRule.allowed_lateness, "how long a window waits for late rows"
    ),
    "--max-transactions": {"type": int, "default": VelocityRule.max_transactions},
    "--no-evidence": {
        "action": "store_true",
        "help": "leave the evidence lists of alerts null",
    },
    "--max-clock-skew": _minutes_option(
        None, "event times further ahead don't move the watermark"
    ),
    "--amount-limit": {
        "type": Decimal,
        "default": HIGH_AMOUNT,
        "help": "alert above this amount",
    },
    "--max-speed": {
        "type": float,
        "default": MAX_SPEED_KMH,
        "help": "alert above this many km/h",
    },
    "--with-high-amount": {
        "action": "store_true",
        "help": "also run the high-amount rule",
    },
    "--with-travel": {
        "metavar": "CITIES",
        "help": "also run the travel rule with this city table",
    },
    "--velocity-span": _minutes_option(
        FeatureSettings.velocity_span, "trailing span of the count"
    ),
    "--source-span": _minutes_option(
        FeatureSettings.source_span, "trailing span of distinct sources"
    ),
    "--zone": {"default": FeatureSettings.zone, "help": "time zone of the hour of day"},
    "--requests": _required_option("Parquet table of gateway requests"),
    "--write-key": {
        "help": "a name for this load; a rerun under the same name adds nothing"
    },
    "--cities": _required_option("Parquet table of city, lat and lon"),
    "--labels": _required_option("Parquet table of fraud verdicts"),
    "--samples": _required_option("Parquet table of monitoring samples"),
    "--snapshots": {"help": "Parquet table of the catalog's snapshot history"},
    "--scorer": _required_option("folder of a saved model and user profiles"),
    "--feed": _required_option(
        "a source's JSON folder", action="append", metavar="SOURCE=FOLDER"
    ),
    "--first": _required_option("first day", type=date.fromisoformat),
    "--last": _required_option("last day", type=date.fromisoformat),
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's clock; UTC unless it has a zone",
    },
    "--to": _required_option("root folder of the new lake"),
    "--to-brokers": {"help": "Kafka bootstrap servers of the new lake"},
    "--to-catalog": {"help": "catalog of the new lake"},
    "--table": _required_option("the table to replace", choices=("silver", "gold")),
    "--rebuilt": _required_option("folder of the rebuilt table"),
    "--data": _required_option("folder of <table>.parquet inputs"),
    "--output": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
    "query": {"help": "a function of tillwatch.queries, such as reporting.top_users"},
}
LAKE_OPTIONS = (
    "--lake",
    "--brokers",
    "--catalog",
    "--format",
    "--topics",
    "--silver",
    "--gold",
)
STREAM_OPTIONS = (*LAKE_OPTIONS, "--drain", "--interval")
RATE_LIMITED_STREAM_OPTIONS = (*STREAM_OPTIONS, "--batch-bytes", "--batch-records")
RULE_OPTIONS = (
    "--window",
    "--slide",
    "--lateness",
    "--max-transactions",
    "--no-evidence",
)

_BATCH_LIMITS = {
    "batch_bytes": "maxBytesPerTrigger",
    "batch_records": "maxOffsetsPerTrigger",
}


class JobRegistry:
    """A registry of subcommands, each named after its function with the docstring as help text."""

    def __init__(self) -> None:
        self._jobs: list[tuple[Job, tuple[str, ...]]] = []

    def taking(self, *flags: str) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs.append((job, flags))
            return job

        return register

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        for job, flags in self._jobs:
            name = job.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            parser.set_defaults(run=job)
            for flag in flags:
                parser.add_argument(flag, **OPTIONS[flag])


def build_lake(options: Options) -> Lake:
    path_overrides = (options.topics, options.silver, options.gold)
    batch_limits = {
        spark_option: str(limit)
        for flag, spark_option in _BATCH_LIMITS.items()
        if (limit := getattr(options, flag, None))
    }
    return Lake(
        options.lake,
        options.brokers,
        options.catalog,
        *path_overrides,
        options.format,
        batch_limits,
    )


def build_velocity_rule(options: Options) -> VelocityRule:
    rule_args = (
        options.window,
        options.slide,
        options.max_transactions,
        options.lateness,
    )
    return VelocityRule(*rule_args, evidence=not options.no_evidence)


def get_current_time(options: Options) -> datetime:
    return options.now or datetime.now(timezone.utc)


def load_token_key(prefix: str = "TILLWATCH_TOKEN") -> TokenKey:
    """Load the token key from the ``<prefix>_KEY`` and ``<prefix>_TWEAK`` environment variables.

    Passing it on the command line would expose it in ``ps``.
    """
    env_vars = (f"{prefix}_KEY", f"{prefix}_TWEAK")
    if not all(map(os.environ.get, env_vars)):
        raise SystemExit(f"Set the environment variables {' and '.join(env_vars)}")
    return TokenKey(*(os.environ[name] for name in env_vars))


def read_input(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)
