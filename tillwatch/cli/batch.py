"""Subcommands for the batch jobs. A job that returns False causes a non-zero exit code."""

from __future__ import annotations

import importlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.cli.options import (
    LAKE_OPTIONS,
    RULE_OPTIONS,
    JobRegistry,
    Options,
    get_current_time,
    build_lake,
    read_input,
    build_velocity_rule,
    load_token_key,
)
from tillwatch.contracts import ALERT_TOPIC, TRANSACTION_TOPICS
from tillwatch.models import classifier, profiles, retraining
from tillwatch.operators import marts
from tillwatch.operators.duplicates import dedupe_transactions
from tillwatch.operators.features import FeatureSettings, fraud_features
from tillwatch.operators.health import find_firing_periods
from tillwatch.operators.quality import ALERT_CHECKS, run_checks
from tillwatch.plans import gold, ingestion, maintenance, reporting, silver
from tillwatch.plans.cashflow import merge_monthly_loads
from tillwatch.plans.rotation import rotate_tables
from tillwatch.sources import feeds
from tillwatch.sources.catalog import CatalogTable, IcebergTable
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.folders import ParquetFolder, Table
from tillwatch.sources.lake import GOLD_NAME, SILVER_NAME, Lake
from tillwatch.sources.versions import VersionedTable
from tillwatch.streaming.cutover import cut_over

jobs = JobRegistry()

_TARGET_LAKE_OPTIONS = ("--to", "--to-brokers", "--to-catalog")
_NEW_KEY_ENV_PREFIX = "TILLWATCH_NEW_TOKEN"
_QUERY_KEY_ARGS = {"key": (), "old": (), "new": (_NEW_KEY_ENV_PREFIX,)}


def _require_table(spark: SparkSession, table: Table) -> Table:
    """Exit if the table is missing, as a mistyped name would read as empty and pass every check."""
    if isinstance(table, CatalogTable) and not table.exists(spark):
        raise SystemExit(f"There is no table named {table.name}")
    if isinstance(table, ParquetFolder) and not HadoopFileSystem(
        spark, table.path
    ).exists(table.path):
        raise SystemExit(f"There is no table at {table.path}")
    return table


def _read_silver(spark: SparkSession, options: Options) -> DataFrame:
    return _require_table(spark, build_lake(options).silver).read(spark, schemas.SILVER)


def _read_gold(spark: SparkSession, options: Options) -> DataFrame:
    """Read Gold. It may be missing until the first alert, but an explicit ``--gold`` must exist."""
    table = build_lake(options).gold
    return (_require_table(spark, table) if options.gold else table).read(
        spark, schemas.GOLD
    )


def _get_output_table(options: Options, name: str) -> VersionedTable:
    return VersionedTable(build_lake(options).path(name))


def _build_target_lake(options: Options) -> Lake:
    return Lake(
        options.to, options.to_brokers, options.to_catalog, table_format=options.format
    )


def _load_model_inputs(
    spark: SparkSession, options: Options, output_name: str
) -> tuple[DataFrame, DataFrame, reporting.TableRoot]:
    """Return Silver, Gold and the models' output root (a namespace with a catalog, else a path)."""
    lake = build_lake(options)
    transactions = _read_silver(spark, options)
    output_root = (
        lake.namespace(output_name) if lake.catalog else lake.path(output_name)
    )
    if isinstance(lake.silver, CatalogTable):
        transactions = reporting.create_staging_catalog_view(
            spark, lake.silver, output_root
        )
    return transactions, _read_gold(spark, options), output_root


def _show_report(report: DataFrame, failure_condition: str = "false") -> bool:
    """Print a job's summary report and return True if no row matches ``failure_condition``."""
    report.show(100, truncate=False)
    return report.filter(failure_condition).isEmpty()


@jobs.taking(*LAKE_OPTIONS, "--requests", "--write-key")
def ingest(spark: SparkSession, options: Options) -> None:
    """Validate and tokenize a table of requests, and publish them to their topics."""
    lake = build_lake(options)
    requests = read_input(spark, options.requests, schemas.REQUESTS)
    quarantine = lake.quarantine("gateway")
    ingestion.ingest_requests(
        requests, load_token_key(), lake.topics, quarantine, options.write_key
    )


@jobs.taking(*LAKE_OPTIONS)
def refresh(spark: SparkSession, options: Options) -> bool:
    """Rebuild and validate the reporting models; fail if any check fails."""
    report = reporting.refresh_reporting(*_load_model_inputs(spark, options, "models"))
    return _show_report(report, "status = 'failed'")


@jobs.taking(*LAKE_OPTIONS)
def quality_gate(spark: SparkSession, options: Options) -> bool:
    """Run all data quality checks; fail if any check fails."""
    results = reporting.run_all_checks(
        _read_silver(spark, options), _read_gold(spark, options)
    )
    return _show_report(
        _get_output_table(options, "quality/all").replace(results), "NOT passed"
    )


@jobs.taking(*LAKE_OPTIONS)
def check_alerts(spark: SparkSession, options: Options) -> bool:
    """Run the data quality checks on the alert mart; fail if any check fails."""
    mart = marts.alert_mart(_read_gold(spark, options))
    results = run_checks({"alert_mart": mart}, {"alerts": ALERT_CHECKS})
    return _show_report(
        _get_output_table(options, "quality/alerts").replace(results), "NOT passed"
    )


@jobs.taking(*LAKE_OPTIONS)
def dashboard(spark: SparkSession, options: Options) -> None:
    """Rebuild the marts and the six dashboard reports."""
    _show_report(
        reporting.publish_dashboard(*_load_model_inputs(spark, options, "dashboard"))
    )


@jobs.taking(*LAKE_OPTIONS, "--now")
def load_cashflow(spark: SparkSession, options: Options) -> None:
    """Merge the completed ingestion months that are not yet in the incremental cashflow mart."""
    mart = _get_output_table(options, "incremental_cashflow")
    merge_monthly_loads(
        mart, _read_silver(spark, options), before=get_current_time(options).date()
    )


@jobs.taking(*LAKE_OPTIONS, "--cities", "--velocity-span", "--source-span", "--zone")
def features(spark: SparkSession, options: Options) -> None:
    """Rebuild the fraud feature table."""
    settings = FeatureSettings(options.velocity_span, options.source_span, options.zone)
    cities = read_input(spark, options.cities, schemas.CITIES)
    _get_output_table(options, "features").replace(
        fraud_features(_read_silver(spark, options), cities, settings)
    )


@jobs.taking(
    *LAKE_OPTIONS,
    *RULE_OPTIONS,
    "--with-high-amount",
    "--amount-limit",
    "--with-travel",
)
def backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild a Gold table from all of Silver; only the velocity rule runs by default."""
    gold.backfill(
        _read_silver(spark, options),
        _get_output_table(options, "gold/backfill"),
        build_velocity_rule(options),
        options.amount_limit if options.with_high_amount else None,
        (
            read_input(spark, options.with_travel, schemas.CITIES)
            if options.with_travel
            else None
        ),
    )


@jobs.taking(*LAKE_OPTIONS, "--first", "--last")
def replay(spark: SparkSession, options: Options) -> None:
    """Reprocess a range of ingestion dates from Bronze."""
    lake = build_lake(options)
    output_paths = (lake.path("silver/replayed"), lake.path("quarantine/replayed"))
    bronze = lake.bronze.read(spark, schemas.BRONZE)
    silver.replay_bronze(bronze, *output_paths, options.first, options.last)


@jobs.taking(*LAKE_OPTIONS, "--table", "--rebuilt", "--now")
def adopt(spark: SparkSession, options: Options) -> None:
    """Replace the lake's Silver or Gold table with a rebuilt one; stop its writers first."""
    table = getattr(build_lake(options), options.table)
    if not isinstance(table, ParquetFolder):
        raise SystemExit(
            "Only a table that is kept as a folder can adopt a rebuilt one"
        )
    schema = schemas.SILVER if options.table == "silver" else schemas.GOLD
    table.replace(
        _require_table(spark, ParquetFolder(options.rebuilt)).read(spark, schema),
        get_current_time(options),
    )


@jobs.taking(*LAKE_OPTIONS)
def merge_silver(spark: SparkSession, options: Options) -> None:
    """Upsert the transaction topics into a Silver table keyed by transaction ID."""
    lake = build_lake(options)
    table = silver.get_or_create_keyed_silver(
        _read_silver(spark, options), lake.path("silver/current")
    )
    messages = lake.topics.read(spark, TRANSACTION_TOPICS)
    changes = silver.upsert_messages(messages, table, lake.quarantine("merge_silver"))
    _show_report(changes.groupBy("action").count())


@jobs.taking(*LAKE_OPTIONS)
def merge_gold(spark: SparkSession, options: Options) -> None:
    """Append alerts from the alert topic that are not yet in Gold."""
    lake = build_lake(options)
    messages = lake.topics.read(spark, [ALERT_TOPIC])
    inserted = gold.merge_alerts(messages, lake.gold, lake.quarantine("merge_gold"))
    _show_report(inserted.selectExpr("count(*) AS inserted"))


@jobs.taking(*LAKE_OPTIONS, "--feed")
def merge_feeds(spark: SparkSession, options: Options) -> None:
    """Load the sources' JSON file feeds into one wide table."""
    paths_by_source = dict(feed.split("=", 1) for feed in options.feed)
    _get_output_table(options, "feeds").replace(
        feeds.merge_feeds(spark, paths_by_source)
    )


@jobs.taking(*LAKE_OPTIONS)
def split_silver(spark: SparkSession, options: Options) -> None:
    """Split Silver into valid and invalid rows using its data quality checks."""
    silver.split_by_quality(
        _read_silver(spark, options), build_lake(options).path("silver/checked")
    )


@jobs.taking(*LAKE_OPTIONS)
def dedupe(spark: SparkSession, options: Options) -> None:
    """Write a deduplicated copy of Silver, keeping the first row ingested per transaction ID."""
    _get_output_table(options, "silver/deduped").replace(
        dedupe_transactions(_read_silver(spark, options))
    )


@jobs.taking(*LAKE_OPTIONS, *_TARGET_LAKE_OPTIONS)
def rotate_tokens(spark: SparkSession, options: Options) -> None:
    """Re-tokenize Silver and Gold with a new token key and write them to a new lake."""
    token_keys = (load_token_key(), load_token_key(_NEW_KEY_ENV_PREFIX))
    rotate_tables(
        _read_silver(spark, options),
        _read_gold(spark, options),
        *token_keys,
        _build_target_lake(options),
    )


@jobs.taking(*LAKE_OPTIONS, *_TARGET_LAKE_OPTIONS)
def cutover(spark: SparkSession, options: Options) -> None:
    """Prepare a new lake where a stopped streaming pipeline can resume with a new token key."""
    cut_over(
        spark,
        build_lake(options),
        _build_target_lake(options),
        load_token_key(),
        load_token_key(_NEW_KEY_ENV_PREFIX),
    )


@jobs.taking(*LAKE_OPTIONS, "--snapshots", "--now")
def maintain(spark: SparkSession, options: Options) -> None:
    """Compact Silver and Gold, then expire week-old snapshots."""
    lake = build_lake(options)
    now = get_current_time(options)
    parquet_tables = {}
    for name, table in ((SILVER_NAME, lake.silver), (GOLD_NAME, lake.gold)):
        if isinstance(table, IcebergTable):
            for statement in maintenance.build_iceberg_maintenance_sql(table, now):
                _show_report(spark.sql(statement))
        elif isinstance(table, ParquetFolder):
            parquet_tables[name] = table
        else:
            raise SystemExit("Only folders and Iceberg tables can be compacted")
    if parquet_tables:
        snapshots = schemas.empty(spark, schemas.SNAPSHOTS)
        if options.snapshots:
            snapshots = read_input(spark, options.snapshots, schemas.SNAPSHOTS)
        _show_report(
            maintenance.maintain_tables(
                parquet_tables, snapshots, lake.path("history"), now
            )
        )


@jobs.taking(*LAKE_OPTIONS, "--now")
def reclaimable(spark: SparkSession, options: Options) -> None:
    """Print the folders that were replaced over a week ago and can be deleted."""
    for path in maintenance.find_reclaimable_folders(
        spark, build_lake(options), get_current_time(options)
    ):
        print(path)


@jobs.taking(*LAKE_OPTIONS, "--samples")
def health(spark: SparkSession, options: Options) -> None:
    """Compute and write the firing periods of all health rules."""
    samples = read_input(spark, options.samples, schemas.METRIC_SAMPLES)
    _get_output_table(options, "health").replace(find_firing_periods(samples))


@jobs.taking(*LAKE_OPTIONS, "--labels", "--scorer", "--now")
def train_scorer(spark: SparkSession, options: Options) -> None:
    """Train the model and build the user profiles that the fraud scorer loads."""
    labels = read_input(spark, options.labels, schemas.LABELS)
    profiles.train_scorer(
        _read_silver(spark, options), labels, get_current_time(options), options.scorer
    )


@jobs.taking(*LAKE_OPTIONS, "--labels", "--cities", "--now")
def retrain(spark: SparkSession, options: Options) -> None:
    """Retrain the fraud classifier, and promote it if it outperforms the serving model."""
    cities = read_input(spark, options.cities, schemas.CITIES)
    labels = read_input(spark, options.labels, schemas.LABELS)
    registry = retraining.ModelRegistry(build_lake(options).path("registry"))
    examples = classifier.build_examples(_read_silver(spark, options), cities)
    _show_report(
        retraining.retrain(examples, labels, registry, get_current_time(options))
    )


@jobs.taking("query", "--data", "--output")
def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a data folder."""
    module_name, _, function_name = options.query.rpartition(".")
    query_fn = getattr(
        importlib.import_module(f"tillwatch.queries.{module_name}"), function_name
    )
    # The queries' default token keys are public, so always load keys from the environment.
    query_params = inspect.signature(query_fn).parameters
    key_kwargs = {
        name: load_token_key(*prefix)
        for name, prefix in _QUERY_KEY_ARGS.items()
        if name in query_params
    }
    result = query_fn(spark, options.data, **key_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
