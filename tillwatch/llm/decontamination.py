"""Detect benchmark passages in training documents using one FM-index per shard.

Each task splits its documents into size-limited shards and indexes each shard's words. It then runs
a backward search for every benchmark window, locates the matches and merges overlapping ones into
spans. The corpus is never shuffled, and words are compared exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.sql import with_columns
from tillwatch.llm.batches import apply_text_udf, make_struct_array
from tillwatch.llm.columns import unique_column_name
from tillwatch.llm.fm_index import FMIndex
from tillwatch.llm.ragged import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from tillwatch.llm.words import ALPHANUMERIC, Words, split_words, concat_utf8_bytes
from tillwatch.sources.scratch import materialize

_FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<word_start: long, word_end: long, char_start: int, char_end: int>>>"
)


class ContaminationConfig(NamedTuple):
    """Thresholds and memory limits for contamination detection.

    A window is an n-gram of ``window`` words from a benchmark item, or the whole item if shorter.
    A document is contaminated if it has a match and matches cover at least ``min_percent`` of its
    words. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    A shard holds ``shard_bytes`` of whole documents. The benchmark is broadcast in blocks of
    ``block_bytes``, and each block costs one pass over the corpus. Neither changes the result.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 16 << 20


class _BenchmarkBlock(NamedTuple):
    """A benchmark block: its words as indices into ``vocabulary``, and the windows over them."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to each row.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. ``item_ids`` lists the matched items as
    sorted distinct strings; a null ID becomes the empty string. ``spans`` lists the runs of matched
    words as zero-based, end-exclusive word and character offsets.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing. A
    text larger than a shard gets its own shard. Duplicate documents get the same findings, and
    duplicate items count once. Columns with the names above are replaced; all others are preserved.
    """
    findings_col = unique_column_name(docs_df, "found")
    fields = {
        name: f"{findings_col}.{name}"
        for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    findings_df = _with_findings(docs_df, benchmark_df, config, findings_col)
    return with_columns(
        findings_df, **fields, contaminated=_is_contaminated(findings_col, config)
    ).drop(findings_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, leaving the rest unchanged."""
    findings_col = unique_column_name(docs_df, "found")
    findings_df = _with_findings(docs_df, benchmark_df, config, findings_col)
    return findings_df.filter(f"NOT ({_is_contaminated(findings_col, config)})").drop(
        findings_col
    )


def remove_spans(findings_df: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by :func:`find_contamination` from ``text``, preserving nulls."""
    clean_segments = """zip_with(
        array_prepend(spans.char_end, 0),
        array_append(spans.char_start, length(text)),
        (start, stop) -> substring(text, start + 1, stop - start))"""
    return with_columns(
        findings_df, text=f"IF(size(spans) = 0, text, array_join({clean_segments}, ''))"
    )


def _is_contaminated(findings_col: str, config: ContaminationConfig) -> str:
    return f"{findings_col}.n_hit > 0 AND 100 * {findings_col}.n_hit >= {config.min_percent} * {findings_col}.n_words"


def _with_findings(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig,
    findings_col: str,
) -> DataFrame:
    df = docs_df.withColumn(findings_col, lit(None).cast(_FINDINGS_SCHEMA))
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark_df, config)):
        broadcast_block = docs_df.sparkSession.sparkContext.broadcast(tuple(block))
        findings = apply_text_udf(
            partial(_search_shard, broadcast_block),
            _FINDINGS_SCHEMA,
            col(findings_col),
            limit=config.shard_bytes,
        )
        df = (materialize(df) if block_index else df).withColumn(findings_col, findings)
    return df


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, config: ContaminationConfig
) -> Iterator[_BenchmarkBlock]:
    """Split the benchmark into blocks of at most ``block_bytes``.

    An item that exceeds the limit gets its own block. At least one block is always yielded.
    """
    items_df = benchmark_df.filter("text IS NOT NULL").selectExpr(
        "coalesce(CAST(item_id AS string), '')", "CAST(text AS binary)"
    )
    ids, texts, n_bytes = [], [], 0
    for item_id, text in items_df.toLocalIterator():
        if ids and n_bytes + len(item_id) + len(text) > config.block_bytes:
            yield _build_benchmark_block(ids, texts, config.window)
            ids, texts, n_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        n_bytes += len(item_id) + len(text)
    yield _build_benchmark_block(ids, texts, config.window)


def _build_benchmark_block(
    ids: list[str], texts: list[bytes], window_size: int
) -> _BenchmarkBlock:
    words = split_words(pa.array(texts, pa.binary()), ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    sizes = np.minimum(words.counts, window_size)
    windows_per_item = np.where(sizes > 0, words.counts - sizes + 1, 0)
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], windows_per_item)
    item_indices = sizes_to_parent_indices(windows_per_item)
    item_ids = pa.array(ids, pa.string())
    word_ids = encoded.indices.to_numpy()
    return _BenchmarkBlock(
        encoded.dictionary,
        word_ids,
        starts,
        sizes[item_indices],
        item_indices,
        item_ids,
    )


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Search a shard for one benchmark block and merge in the findings from earlier blocks."""
    words = split_words(texts, ALPHANUMERIC)
    doc_offsets = sizes_to_offsets(words.counts)
    starts, ends, doc_item_pairs = _find_window_matches(
        words, _BenchmarkBlock(*block.value)
    )

    prev_spans, prev_item_ids = (
        pc.struct_field(earlier, name) for name in ("spans", "item_ids")
    )
    prev_doc_offsets = doc_offsets[prev_spans.value_parent_indices().to_numpy()]
    prev_starts, prev_ends, _, _ = prev_spans.flatten().flatten()
    starts = np.concatenate([starts, prev_starts.to_numpy() + prev_doc_offsets])
    ends = np.concatenate([ends, prev_ends.to_numpy() + prev_doc_offsets])
    doc_item_pairs.update(
        zip(
            prev_item_ids.value_parent_indices().to_pylist(),
            prev_item_ids.flatten().to_pylist(),
        )
    )

    starts, ends, doc_indices = _merge_spans(starts, ends, doc_offsets)
    spans = make_struct_array(
        word_start=starts - doc_offsets[doc_indices],
        word_end=ends - doc_offsets[doc_indices],
        char_start=_byte_to_char_offsets(texts, words.byte_starts[starts], doc_indices),
        char_end=_byte_to_char_offsets(texts, words.byte_ends[ends - 1], doc_indices),
    )
    sorted_pairs = sorted(doc_item_pairs)
    item_ids = pa.array([item_id for _, item_id in sorted_pairs], pa.string())
    return make_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
        item_ids=to_list_array(
            item_ids,
            np.array([doc_index for doc_index, _ in sorted_pairs], np.int64),
            len(texts),
        ),
        spans=to_list_array(spans, doc_indices, len(texts)),
    )


def _find_window_matches(
    words: Words, block: _BenchmarkBlock
) -> tuple[np.ndarray, np.ndarray, set[tuple[int, str]]]:
    """Return a shard's match start and end word offsets, and its (doc index, item ID) pairs."""
    encoded = words.values.dictionary_encode()
    # Append a separator symbol to each document so that no match can cross a document boundary.
    doc_ends = np.cumsum(words.counts)
    index = FMIndex(
        np.insert(encoded.indices.to_numpy(), doc_ends, len(encoded.dictionary))
    )
    symbols = pc.index_in(block.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    start_rows, counts = index.search(symbols[block.words], block.starts, block.sizes)

    # Identical windows resolve to the same FM-index rows, so deduplicate them and locate each once.
    matched_windows = np.flatnonzero(counts)
    matches = np.stack(
        [
            start_rows[matched_windows],
            counts[matched_windows],
            block.sizes[matched_windows],
        ]
    )
    (start_rows, counts, sizes), phrase_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(start_rows, counts))
    doc_indices = np.searchsorted(doc_ends + np.arange(len(doc_ends)), positions)

    doc_item_pairs = set()
    offsets = sizes_to_offsets(counts)
    item_ids = block.item_ids.take(block.items[matched_windows]).to_pylist()
    for phrase_id, item_id in set(zip(phrase_ids.tolist(), item_ids)):
        matched_docs = set(
            doc_indices[offsets[phrase_id] : offsets[phrase_id + 1]].tolist()
        )
        doc_item_pairs.update((doc_index, item_id) for doc_index in matched_docs)
    starts = positions - doc_indices
    return starts, starts + np.repeat(sizes, counts), doc_item_pairs


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document; return starts, ends and doc indices."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_ends = np.maximum.accumulate(ends[order])
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > running_max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return (
        starts[is_boundary[:-1]],
        running_max_ends[is_boundary[1:]],
        doc_indices[is_boundary[:-1]],
    )


def _byte_to_char_offsets(
    texts: pa.Array, byte_offsets: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to character offsets within each document."""
    data, doc_byte_offsets = concat_utf8_bytes(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    stacked_offsets = np.stack([doc_byte_offsets[doc_indices], byte_offsets])
    doc_starts, char_offsets = stacked_offsets - np.searchsorted(
        continuation_offsets, stacked_offsets
    )
    return (char_offsets - doc_starts).astype(np.int32)
