"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each step reassigns a word to the class with the largest likelihood gain (Kneser and Ney, 1993).
Words are partitioned into blocks that tasks process in parallel. Each round updates half of the
blocks, and exact counts are recomputed between rounds (Uszkoreit and Brants, 2008).

Words are represented by integer IDs called units. Unit 0 is the text boundary and is always the
only member of class 0. Bigram counts stay distributed; only the class assignments are broadcast.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillwatch.llm.batches import Batches
from tillwatch.sources.scratch import materialize

# Successor and predecessor counts for each unit in a block.
NEIGHBOURS_SCHEMA = "block int, after binary, before binary"

# Number of sequential mini-batches (waves) per block; each sees the earlier ones' reassignments.
_WAVES = 64
# Number of bigrams a task buffers before aggregating their counts.
_MAX_BUFFERED_BIGRAMS = 1 << 21
_HEADER_FORMAT = "<QB"

# Sorted flat indices and counts of a sparse matrix with one row per unit in a block.
SparseCounts = tuple[np.ndarray, np.ndarray]


def count_neighbours(bigrams: Iterable[np.ndarray], n_units: int) -> Batches:
    """Aggregate 2 x N arrays of (first, second) units into ``NEIGHBOURS_SCHEMA`` batches."""
    buffer, n_buffered = [], 0
    for pairs in bigrams:
        buffer.append(pairs)
        n_buffered += pairs.shape[1]
        if n_buffered >= _MAX_BUFFERED_BIGRAMS:
            yield _count_bigrams_by_block(*np.hstack(buffer), n_units)
            buffer, n_buffered = [], 0
    if buffer:
        yield _count_bigrams_by_block(*np.hstack(buffer), n_units)


def cluster_units(
    neighbours_df: DataFrame, n_units: int, n_classes: int, n_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class, from 1 to ``n_classes``, and the class transition counts.

    ``neighbours_df`` holds the output of :func:`count_neighbours` from all tasks. Blocks are
    updated independently within a round, which can lower the likelihood, so the result with the
    highest likelihood across all rounds is returned.
    """
    partitioned_df = neighbours_df.repartition("block").sortWithinPartitions("block")
    blocks_df = materialize(partitioned_df.mapInArrow(_merge_blocks, NEIGHBOURS_SCHEMA))
    n_blocks, size = _n_blocks(n_units), n_classes + 1

    classes = np.append(0, np.arange(n_units - 1) % n_classes + 1)
    classes = classes.astype(np.min_scalar_type(n_classes))
    best_result = None
    for round_idx in range(n_rounds + 1):
        broadcast_classes = blocks_df.sparkSession.sparkContext.broadcast(classes)
        count_fn = partial(_count_transitions, broadcast_classes, size)
        partial_counts = (
            blocks_df.select("block", "after")
            .mapInArrow(count_fn, "counts binary")
            .collect()
        )
        counts = sum(
            (np.frombuffer(part) for (part,) in partial_counts), np.zeros(size**2)
        )
        transitions = counts.reshape(size, size)
        if best_result is None or log_likelihood(transitions) > log_likelihood(
            best_result[1]
        ):
            best_result = classes.copy(), transitions
        if round_idx < n_rounds:
            active_df = blocks_df.filter(f"block % 2 = {round_idx % 2}")
            reassignments_df = active_df.mapInArrow(
                partial(_compute_reassignments, broadcast_classes, transitions),
                "block int, new binary",
            )
            for block, new_classes in reassignments_df.collect():
                classes[block::n_blocks] = np.frombuffer(new_classes, classes.dtype)
        broadcast_classes.destroy()
    return best_result


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return float(_xlogx(transitions).sum() - 2 * _xlogx(transitions.sum(axis=1)).sum())


def _n_blocks(n_units: int) -> int:
    """Return an even block count. Block size also scales, as each task emits a row per block."""
    return 2 * math.ceil(n_units / (2 * max(_WAVES, 2 * math.isqrt(n_units))))


def _count_bigrams_by_block(
    first_units: np.ndarray, second_units: np.ndarray, n_units: int
) -> pa.RecordBatch:
    n_blocks = _n_blocks(n_units)
    block_stride = math.ceil(n_units / n_blocks) * n_units

    def count_and_pack(units: np.ndarray, neighbours: np.ndarray) -> list[bytes]:
        rows, blocks = np.divmod(units.astype(np.int64), n_blocks)
        indices, counts = np.unique(
            blocks * block_stride + rows * n_units + neighbours, return_counts=True
        )
        offsets = np.searchsorted(indices, np.arange(n_blocks + 1) * block_stride)
        return [
            _pack_counts(indices[start:end] % block_stride, counts[start:end])
            for start, end in pairwise(offsets)
        ]

    packed_columns = {
        "after": count_and_pack(first_units, second_units),
        "before": count_and_pack(second_units, first_units),
    }
    return pa.record_batch(
        {"block": np.arange(n_blocks, dtype=np.int32), **packed_columns}
    )


def _pack_counts(indices: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the indices and compress them together with the counts.

    A batch holds many blocks, so each stays compressed until a task processes it.
    """
    values = np.concatenate([indices[:1], indices[1:] - indices[:-1], counts])
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    # Group bytes by significance to improve compression.
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    header = struct.pack(_HEADER_FORMAT, len(values), values.itemsize)
    return header + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_counts(packed: bytes) -> SparseCounts:
    n_values, itemsize = struct.unpack_from(_HEADER_FORMAT, packed)
    byte_planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], n_values * itemsize, "zstd"
    )
    values = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(itemsize, n_values), axis=1
    )
    deltas, counts = (
        values.ravel().view(f"u{itemsize}").reshape(2, n_values // 2).astype(np.int64)
    )
    return deltas.cumsum(), counts


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _merge_blocks(batches: Batches) -> Batches:
    """Merge consecutive rows of the same block into one row by summing their counts."""
    for block, rows in groupby(_iter_rows(batches), lambda row: row[0]):
        buffers, n_buffered = [[], []], 0
        for _, *packed in rows:
            for buffer, partial_counts in zip(buffers, map(_unpack_counts, packed)):
                buffer.append(partial_counts)
                n_buffered += len(partial_counts[0])
            if n_buffered >= _MAX_BUFFERED_BIGRAMS:
                buffers, n_buffered = [[_sum_counts(buffer)] for buffer in buffers], 0
        after, before = ([_pack_counts(*_sum_counts(buffer))] for buffer in buffers)
        yield pa.record_batch(
            {"block": np.int32([block]), "after": after, "before": before}
        )


def _sum_counts(partial_counts: list[SparseCounts]) -> SparseCounts:
    indices, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(indices, kind="stable")
    indices = indices[order]
    group_starts = np.flatnonzero(np.diff(indices, prepend=-1))
    return indices[group_starts], np.add.reduceat(counts[order], group_starts)


def _count_transitions(shared: Broadcast, size: int, batches: Batches) -> Batches:
    classes = shared.value
    transition_counts = np.zeros(size**2)
    for block, after in _iter_rows(batches):
        indices, counts = _unpack_counts(after)
        rows, neighbours = np.divmod(indices, len(classes))
        row_offsets = classes[block :: _n_blocks(len(classes))].astype(np.int64) * size
        transition_counts += np.bincount(
            row_offsets[rows] + classes[neighbours], counts, size**2
        )
    yield pa.record_batch({"counts": [transition_counts.tobytes()]})


def _compute_reassignments(
    shared: Broadcast, transitions: np.ndarray, batches: Batches
) -> Batches:
    for block, *packed in _iter_rows(batches):
        new_classes = _run_exchange_step(
            shared.value.copy(), transitions.copy(), block, *map(_unpack_counts, packed)
        )
        yield pa.record_batch(
            {"block": np.int32([block]), "new": [new_classes.tobytes()]}
        )


def _run_exchange_step(
    classes: np.ndarray,
    transitions: np.ndarray,
    block: int,
    successors: SparseCounts,
    predecessors: SparseCounts,
) -> np.ndarray:
    """Return a block's new class assignments, updating ``classes`` and ``transitions`` in place."""
    n_units, size = len(classes), len(transitions)
    units = np.arange(block, n_units, _n_blocks(n_units))
    in_wave = np.zeros(n_units, bool)

    def slice_bigrams(
        sparse_counts: SparseCounts, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        row_slice = slice(
            *np.searchsorted(
                sparse_counts[0], [rows[0] * n_units, (rows[-1] + 1) * n_units]
            )
        )
        return (
            *np.divmod(sparse_counts[0][row_slice] - rows[0] * n_units, n_units),
            sparse_counts[1][row_slice],
        )

    def sum_by_class(
        row_indices: np.ndarray, neighbours: np.ndarray, counts: np.ndarray, n_rows: int
    ) -> np.ndarray:
        return np.bincount(
            row_indices * size + classes[neighbours], counts, n_rows * size
        ).reshape(n_rows, size)

    movable_rows = np.flatnonzero(units)
    for rows in filter(len, np.array_split(movable_rows, _WAVES)):
        wave_units = units[rows]
        old_classes = classes[wave_units]
        row_indices, neighbours, counts = slice_bigrams(successors, rows)
        out_counts = sum_by_class(row_indices, neighbours, counts, len(wave_units))
        in_counts = sum_by_class(*slice_bigrams(predecessors, rows), len(wave_units))
        in_wave[wave_units] = True
        is_intra_wave = in_wave[neighbours]
        in_wave[wave_units] = False
        first_idx = row_indices[is_intra_wave]
        second_idx = wave_units.searchsorted(neighbours[is_intra_wave])
        intra_wave_counts = counts[is_intra_wave]

        # Count self-loops separately, since both ends change class with the unit.
        self_loops = np.bincount(
            first_idx, intra_wave_counts * (first_idx == second_idx), len(wave_units)
        )
        self_loops_by_class = np.eye(size)[old_classes] * self_loops[:, None]
        new_classes = 1 + _log_likelihood_gains(
            transitions,
            old_classes,
            out_counts - self_loops_by_class,
            in_counts - self_loops_by_class,
            self_loops,
        )[:, 1:].argmax(axis=1)

        class_delta = np.eye(size)[new_classes] - np.eye(size)[old_classes]
        transitions += class_delta.T @ out_counts + in_counts.T @ class_delta
        # Correct for bigrams within the wave, where both units may have been reassigned.
        transitions += (class_delta[first_idx].T * intra_wave_counts) @ class_delta[
            second_idx
        ]
        classes[wave_units] = new_classes
    return classes[units]


def _log_likelihood_gains(
    transitions: np.ndarray,
    old_classes: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the change in :func:`log_likelihood` from adding each unit to each class.

    Gains are measured after removing the unit from its current class.
    """
    old_one_hot = np.eye(len(transitions))[old_classes]

    def compute_axis_gains(
        matrix: np.ndarray, forward_counts: np.ndarray, reverse_counts: np.ndarray
    ) -> np.ndarray:
        """Sum gains along one axis. Only classes observed next to a unit contribute."""
        units, neighbour_classes = np.nonzero(forward_counts)
        counts = forward_counts[units, neighbour_classes]
        base_counts = matrix[neighbour_classes]
        is_old_class = neighbour_classes == old_classes[units]
        base_counts[np.arange(len(units)), old_classes[units]] -= (
            counts + is_old_class * self_loops[units]
        )
        base_counts[is_old_class] -= reverse_counts[units[is_old_class]]
        group_starts = np.flatnonzero(np.diff(units, prepend=-1))
        gains = np.zeros(forward_counts.shape)
        terms = _xlogx(base_counts + counts[:, None]) - _xlogx(base_counts)
        gains[units[group_starts]] = np.add.reduceat(terms, group_starts)
        return gains

    row_gains = compute_axis_gains(transitions.T, out_counts, in_counts)
    column_gains = compute_axis_gains(transitions, in_counts, out_counts)
    diagonal_delta = out_counts + in_counts + self_loops[:, None]
    unit_totals = (out_counts.sum(axis=1) + self_loops)[:, None]
    base_diagonal = transitions.diagonal() - old_one_hot * diagonal_delta
    class_totals = transitions.sum(axis=1) - old_one_hot * unit_totals
    already_counted = (
        _xlogx(base_diagonal + out_counts)
        + _xlogx(base_diagonal + in_counts)
        - _xlogx(base_diagonal)
    )
    diagonal_correction = _xlogx(base_diagonal + diagonal_delta) - already_counted
    return (
        row_gains
        + column_gains
        + diagonal_correction
        - 2 * (_xlogx(class_totals + unit_totals) - _xlogx(class_totals))
    )


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
