"""Jobs that rebuild or repair the Gold table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tillwatch.functions.keys import first_per_key
from tillwatch.operators.fraud_rules import all_alerts, with_detected_at
from tillwatch.operators.messages import decode_alerts
from tillwatch.operators.velocity import VelocityRule
from tillwatch.plans.ingestion import quarantine_new_messages, split_decoded
from tillwatch.schemas import ALERT_KEY, GOLD
from tillwatch.session import ensure_parallelism
from tillwatch.sources.folders import Table
from tillwatch.sources.scratch import materialize
from tillwatch.sources.versions import VersionedTable

FIRST_DETECTION_ORDER = "detected_at NULLS LAST, txn_count DESC, total_amount DESC"


def backfill(
    silver: DataFrame,
    target: VersionedTable,
    rule: VelocityRule = VelocityRule(),
    high_amount: Decimal | None = None,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``target`` with alerts computed from the full history and return the written rows.

    The high-amount rule runs only if ``high_amount`` is set, and the travel rule only if ``cities`` is.
    """
    return target.replace(
        with_detected_at(all_alerts(silver, rule, high_amount, cities))
    )


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts, keeping the first detection. Rows with a null key column are dropped."""
    return first_per_key(
        alerts.dropna(subset=list(ALERT_KEY)), ALERT_KEY, FIRST_DETECTION_ORDER
    )


def merge_alerts(messages: DataFrame, gold: Table, quarantine: Table) -> DataFrame:
    """Insert and return the alerts that are not yet in Gold. Existing alerts are never updated."""
    existing_df = gold.read(messages.sparkSession, GOLD)
    decoded_df = materialize(decode_alerts(ensure_parallelism(messages)))
    valid_df, invalid_df = split_decoded(decoded_df, GOLD)
    new_alerts_df = dedupe_alerts(valid_df).join(
        existing_df, list(ALERT_KEY), "left_anti"
    )
    inserted_df = materialize(new_alerts_df.selectExpr(*GOLD))
    quarantine_new_messages(invalid_df, quarantine)
    gold.append(inserted_df)
    return inserted_df
