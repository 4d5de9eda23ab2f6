"""A distributed external merge sort of text lines.

Each task sorts its lines into runs that fit in memory, range-partitions each run on shared
splitters, and emits small blocks. One task per key range then merges the runs with a loser tree.
It buffers only one block per run, because the shuffle delivers blocks in the order they are needed:
sorted by the last line of the preceding block (forecasting; Knuth, TAOCP volume 3, 5.4).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.batches import Batches

RUN_LINES = 200_000
BLOCK_LINES = 32
_SAMPLES_PER_RANGE = 32
_OUTPUT_LINES = 5000

_BLOCK_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "needed_after": pa.string(),
        "run": pa.int64(),
        "start": pa.int64(),
        "is_last": pa.bool_(),
        "lines": pa.list_(pa.string()),
    }
)


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per level of the tree; ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner only updates
    the path from its leaf to the root.
    """

    def next_entry(run_index: int) -> tuple[bool, str, int]:
        line = next(runs[run_index], None)
        return line is None, line or "", run_index

    k = len(runs)
    winners = [None] * k + [next_entry(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True, "", 0)
    while not winner[0]:
        _, line, run_index = winner
        yield line
        winner = next_entry(run_index)
        node = (k + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_sort(
    lines_df: DataFrame, n_ranges: int, run_lines: int = RUN_LINES
) -> DataFrame:
    """Sort non-null ``line`` values, adding each one's key ``range`` and position in it (``place``).

    Both are zero-based. The input is read twice, so it should be materialized.
    """
    sample = (
        lines_df.orderBy(xxhash64("line"))
        .select("line")
        .take(_SAMPLES_PER_RANGE * n_ranges)
    )
    splitters = sorted(line for (line,) in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    blocks_df = lines_df.select("line").mapInArrow(
        lambda batches: _generate_sorted_blocks(batches, splitters, run_lines),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    return (
        blocks_df.repartitionById(len(splitters) + 1, "range")
        .sortWithinPartitions("range", "needed_after", "run", "start")
        .mapInArrow(_merge_ranges, "range int, place long, line string")
    )


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def _generate_sorted_blocks(
    batches: Batches, splitters: list[str], run_lines: int
) -> Batches:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    first_run_id = TaskContext.get().partitionId() << 32
    for run_id, sorted_lines in enumerate(
        map(sorted, _batched(lines, run_lines)), first_run_id
    ):
        bounds = [
            0,
            *(bisect_left(sorted_lines, splitter) for splitter in splitters),
            len(sorted_lines),
        ]
        blocks = [
            {
                "range": range_id,
                "needed_after": sorted_lines[start - 1] if start > low else None,
                "run": run_id,
                "start": start,
                "is_last": start + BLOCK_LINES >= high,
                "lines": sorted_lines[start : min(start + BLOCK_LINES, high)],
            }
            for range_id, (low, high) in enumerate(pairwise(bounds))
            for start in range(low, high, BLOCK_LINES)
        ]
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _merge_ranges(batches: Batches) -> Batches:
    blocks = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for range_id, range_blocks in groupby(blocks, itemgetter("range")):
        for chunk in _batched(
            enumerate(loser_tree_merge(_open_runs(range_blocks))), _OUTPUT_LINES
        ):
            positions, lines = zip(*chunk)
            range_ids = pa.array([range_id] * len(chunk), pa.int32())
            yield pa.record_batch(
                {"range": range_ids, "place": positions, "line": lines}
            )


def _open_runs(blocks: Iterator[dict[str, Any]]) -> list[Iterator[str]]:
    """Return one line iterator per run, all reading from the same block stream.

    The stream must start with the first block of every run, followed by the remaining blocks in
    the order the merge requests them.
    """
    first_blocks, remaining_blocks = [], iter(())
    for block in blocks:
        if block["needed_after"] is not None:
            remaining_blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def read_run(block: dict[str, Any]) -> Iterator[str]:
        yield from block["lines"]
        while not block["is_last"]:
            block = next(remaining_blocks)
            yield from block["lines"]

    return [read_run(block) for block in first_blocks]
