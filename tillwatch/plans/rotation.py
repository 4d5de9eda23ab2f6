"""Key rotation job that re-tokenizes the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.cipher import TokenKey
from tillwatch.operators.tokenization import rotate_columns
from tillwatch.plans.ingestion import append_all
from tillwatch.sources.lake import Lake


def rotate_tables(
    silver: DataFrame,
    gold: DataFrame,
    old_key: TokenKey,
    new_key: TokenKey,
    target: Lake,
) -> None:
    """Re-tokenize Silver and Gold into the target lake, leaving the source tables unchanged.

    Rows with invalid tokens are quarantined without their identifiers.
    Rerunning after an interruption writes only the missing outputs.
    """
    rotated_silver, rejected_silver = rotate_columns(silver, old_key, new_key)
    rotated_gold, rejected_gold = rotate_columns(gold, old_key, new_key, ["user_id"])
    append_all(
        "rotation",
        (target.silver, rotated_silver),
        (target.gold, rotated_gold),
        (target.quarantine("rotated_silver"), rejected_silver),
        (target.quarantine("rotated_gold"), rejected_gold),
    )
