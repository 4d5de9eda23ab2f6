"""Helpers for adding columns without name collisions with the caller's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.sql import all_of
from tillwatch.sources.scratch import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_as_struct(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], struct_col: str
) -> DataFrame:
    """Add the matching ``lookup_df`` row as the struct ``struct_col`` using a null-safe left join.

    ``lookup_df`` is materialized first so that Spark knows its size and broadcasts it only if it
    is small. Otherwise Spark uses a shuffle join and can split skewed keys.
    """
    struct_df = materialize(lookup_df).selectExpr(f"struct(*) AS {struct_col}")
    return df.join(
        struct_df,
        expr(all_of(f"`{key}` <=> {struct_col}.`{key}`" for key in join_keys)),
        "left",
    )
