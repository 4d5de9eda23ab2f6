"""Assign global row numbers without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.sources.scratch import materialize


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``rank``, a consecutive 1-based row number, and ``ranked``, the total row count.

    ``order_by`` must define a total order. Rows are range-partitioned, sorted and numbered within
    each partition. Only one summary row per partition is collected to compute the offsets.
    """
    numbered_df = materialize(
        with_columns(
            df.orderBy(*order_by),
            _partition="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    partition_stats = numbered_df.groupBy("_partition").agg(
        *alias_columns(size="count(*)", first="min(_serial)")
    )
    offsets, total_rows = {0: 0}, 0
    for partition_id, row_count, first_row_id in sorted(partition_stats.collect()):
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    offset_literals = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets) + 1)
    )
    rank_expr = f"_serial + array({offset_literals})[_partition]"
    return with_columns(numbered_df, rank=rank_expr, ranked=f"{total_rows}L").drop(
        "_partition", "_serial"
    )
