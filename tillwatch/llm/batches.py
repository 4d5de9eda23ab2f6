"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tillwatch.llm.ragged import iter_chunk_slices

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks with at most ``limit`` bytes of ``text``.

    A row that exceeds the limit gets its own chunk.
    """
    for batch in batches:
        for row_slice in iter_chunk_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text`` and any ``extra_cols``."""

    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(map(pa.RecordBatch.from_struct_array, structs), limit):
            yield func(*chunk.columns)

    # The UDF is deterministic; marking it otherwise stops Spark from re-evaluating it in filters.
    return arrow_udf(apply, return_type).asNondeterministic()(
        struct("text", *extra_cols)
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def distributed_bincount(
    df: DataFrame,
    get_bin_indices: Callable[[Batches], Iterable[np.ndarray]],
    n_bins: int,
) -> np.ndarray:
    """Count how often ``get_bin_indices`` yields each index below ``n_bins``, across all rows.

    Tasks pre-aggregate into a dense array, so each task emits at most ``n_bins`` rows and the
    driver collects at most ``n_bins`` rows.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_bins, np.int64)
        for bin_indices in get_bin_indices(batches):
            np.add.at(counts, bin_indices, 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "n": counts[nonzero_bins]})

    totals = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_bins, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def group_batches_by_key(batches: Batches, key_col: str) -> Batches:
    """Yield one batch per group of consecutive rows with the same integer ``key_col``.

    Each group must fit in memory.
    """

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key_col].to_numpy()
            boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            yield from (
                (keys[start], batch[start:stop]) for start, stop in pairwise(boundaries)
            )

    for _, group in groupby(iter_keyed_slices(), lambda pair: pair[0]):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])
