"""Key-based deduplication and filtering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.sql import all_of, with_columns


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by a SQL ``ORDER BY`` list.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(df, _place=row_number).filter("_place = 1").drop("_place")


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Iterable[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe ``semi`` or ``anti`` join against ``other_df``."""
    join_condition = expr(all_of(f"mine.{key} <=> theirs.{key}" for key in keys))
    return df.alias("mine").join(other_df.alias("theirs"), join_condition, how)
