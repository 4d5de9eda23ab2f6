"""End-to-end pipeline on catalog tables: streaming appends, model refreshes and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch.contracts import ALERT_TOPIC, TRANSACTION_TOPICS
from tillwatch.functions.sql import is_in
from tillwatch.plans import reporting
from tillwatch.plans.ingestion import append_all
from tillwatch.queries.topics import VALID_ALERTS_SQL, VALID_TRANSACTIONS_SQL
from tillwatch.schemas import GOLD, SILVER
from tillwatch.sources.datasets import load_gold, load_silver, load_stream
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize, create_scratch_folder
from tillwatch.streaming.ingestion import start_gold_writer, start_silver_writer
from tillwatch.streaming.runner import Schedule

_WRITERS = {
    "silver": (start_silver_writer, "transaction_messages", TRANSACTION_TOPICS),
    "gold": (start_gold_writer, "alert_messages", [ALERT_TOPIC]),
}


def topics_to_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the models before and after ingesting the topics; return table totals per refresh.

    The tables are created in a temporary namespace, which is dropped afterwards.
    """
    lake = Lake(
        create_scratch_folder(spark, "catalog"),
        catalog="spark_catalog",
        table_format="parquet",
    )
    namespace = lake.namespace(f"tillwatch_{uuid.uuid4().hex}")
    silver = namespace.table("silver")
    gold = namespace.table("gold")

    def refresh_models(refresh_no: int) -> DataFrame:
        tables = {"silver": silver.read(spark, SILVER), "gold": gold.read(spark, GOLD)}
        staging = reporting.create_staging_catalog_view(spark, silver, namespace)
        tables |= reporting.build_models(staging, tables["gold"], namespace)
        reporting.publish_reports(tables, namespace)
        return materialize(
            reporting.compute_table_totals(tables).selectExpr(
                f"{refresh_no} refresh_no", "*"
            )
        )

    try:
        history = (silver, load_silver(spark, data_dir)), (
            gold,
            load_gold(spark, data_dir),
        )
        append_all("history", *history)
        initial_totals = refresh_models(1)
        for name, (start_writer, dataset_name, topics) in _WRITERS.items():
            messages = load_stream(spark, data_dir, dataset_name).filter(
                is_in("topic", topics)
            )
            sinks = (namespace.table(name), lake.quarantine(name))
            config = Schedule(lake.checkpoint(name), drain=True)
            start_writer(messages, *sinks, config).awaitTermination()
        return initial_totals.union(refresh_models(2))
    finally:
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace.name} CASCADE")


_MODEL_AGGREGATIONS = {
    "dim_user": ("user_id", "NULL"),
    "dim_source": ("source", "NULL"),
    "dim_time": ("day", "NULL"),
    "user_summary": ("user_id", "sum(amount)"),
    "monthly_cashflow": (
        "date_trunc('month', day), source, transaction_type",
        "sum(amount)",
    ),
}
_MODEL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT refresh_no, '{name}', {total_expr} FROM silver GROUP BY refresh_no, {group_keys}"
    for name, (group_keys, total_expr) in _MODEL_AGGREGATIONS.items()
)
TABLE_TOTALS_SQL = f"""
WITH silver AS (
    SELECT *, CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT *, unnest([1, 2]) AS refresh_no FROM silver_transactions
          UNION ALL BY NAME SELECT *, 2 AS refresh_no FROM ({VALID_TRANSACTIONS_SQL}))
), gold AS (
    SELECT total_amount, unnest([1, 2]) AS refresh_no FROM gold_alerts
    UNION ALL SELECT total_amount, 2 FROM ({VALID_ALERTS_SQL})
), stored(refresh_no, table_name, amount) AS (
    SELECT refresh_no, unnest(['silver', 'staging']), amount FROM silver
    UNION ALL SELECT refresh_no, unnest(['gold', 'alert_mart']), total_amount FROM gold
    UNION ALL {_MODEL_ROWS_SQL}
)
SELECT refresh_no, table_name, count(stored.table_name) AS row_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM (FROM unnest([1, 2]) AS r(refresh_no),
           unnest({["silver", "staging", "gold", "alert_mart", *_MODEL_AGGREGATIONS]}) AS t(table_name))
LEFT JOIN stored USING (refresh_no, table_name) GROUP BY ALL
"""
