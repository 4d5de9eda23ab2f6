"""Tokenization tests. All keys and identifiers are published test vectors or synthetic values."""

from __future__ import annotations
from pathlib import Path

import numpy as np
import pytest
from tests.odd_tables import make_transaction
from tests.support import frame, read_table, collect_dicts, collect_tuples
from tillwatch.plans.rotation import rotate_tables
from tillwatch.queries.ingestion import (
    NEXT_SAMPLE_KEY,
    SAMPLE_KEY,
    rotate_tokens,
    tokenize_identifiers,
)
from tillwatch.schemas import GOLD, SILVER
from tillwatch.sources.lake import Lake

NIST_KEY = "EF4359D8D580AA4F7F036D6F04FC6A942B7E151628AED2A6ABF7158809CF4F3C"


def test_rotation_quarantines_without_identifiers_and_is_idempotent(
    spark, tmp_path: Path
):
    rows = [
        make_transaction("t4oyjnhuin", 0),
        make_transaction("Clear Name", 1, transaction_id="refused"),
    ]
    silver_df = frame(spark, SILVER, rows)
    gold_df = frame(spark, GOLD, [{"user_id": "t4oyjnhuin"}])
    lake = Lake(str(tmp_path))
    for _ in range(2):
        rotate_tables(silver_df, gold_df, SAMPLE_KEY, NEXT_SAMPLE_KEY, lake)
    assert collect_tuples(lake.silver.read(spark, SILVER), "user_id") == [
        ("gyxie8pcdh",)
    ]
    assert collect_tuples(lake.gold.read(spark, GOLD), "user_id") == [("gyxie8pcdh",)]
    (quarantined_row,) = collect_dicts(
        spark.read.parquet(lake.quarantine("rotated_silver").path)
    )
    assert quarantined_row["reasons"] == ["bad_user_id"] and "Clear Name" not in str(
        quarantined_row
    )
