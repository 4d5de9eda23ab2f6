"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-grams of all labelled texts into a language-by-bucket count matrix, so
only that matrix is shuffled. Scoring broadcasts the log-likelihoods and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, literal
from tillwatch.llm.batches import (
    Batches,
    chunks,
    apply_text_udf,
    make_struct_array,
    distributed_bincount,
)
from tillwatch.llm.columns import unique_column_name
from tillwatch.llm.features import count_buckets
from tillwatch.llm.ragged import sizes_to_offsets

UNDETERMINED = "und"
# Size limit for the broadcast matrix: 64 MB, or 256 languages at the default number of buckets.
MAX_CELLS = 1 << 24

# A prime near 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Small enough for a chunk's n-grams to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


class LanguageModel(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bits: int


def train_language_model(
    docs_df: DataFrame, max_order: int = 4, bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row where ``text`` and ``lang`` are non-null.

    Lowercased character n-grams of length 1 to ``max_order`` are hashed into ``2 ** bits``
    buckets, each with a pseudocount of ``smoothing``. Rows are not deduplicated.
    """
    labelled_df = docs_df.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    max_languages = MAX_CELLS >> bits
    doc_counts = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit a model of {bits} bits"
        )
    languages = [lang for lang, _ in doc_counts]

    def iter_flat_indices(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            row_offsets = (
                pc.index_in(chunk["lang"], pa.array(languages)).to_numpy() << bits
            )
            for buckets, text_indices in _hash_ngrams(chunk["text"], max_order, bits):
                yield row_offsets[text_indices] + buckets

    counts = (
        distributed_bincount(
            labelled_df, iter_flat_indices, len(languages) << bits
        ).reshape(-1, 1 << bits)
        + smoothing
    )
    likelihoods = (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    priors = np.array([n for _, n in doc_counts]) / max(
        sum(n for _, n in doc_counts), 1
    )
    return LanguageModel(
        languages, np.log(priors), np.log(likelihoods), max_order, bits
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its posterior ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    was trained on no rows. Ties go to the language that sorts first. Duplicate rows get the same
    prediction, and empty input gives empty output. Existing columns with either name are replaced.
    """
    if not model.languages:
        return with_columns(docs_df, lang_pred=literal(UNDETERMINED), score="0D")
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(model))
    prediction_col = unique_column_name(docs_df, "guess")
    prediction = apply_text_udf(
        lambda texts: _predict_language(texts, LanguageModel(*broadcast_model.value)),
        "lang string, score double",
        limit=_CHUNK_BYTES,
    )
    has_letter = "text RLIKE " + literal(r"\p{L}")
    return with_columns(
        docs_df.withColumn(prediction_col, prediction),
        lang_pred=f"IF({has_letter}, {prediction_col}.lang, {literal(UNDETERMINED)})",
        score=f"IF({has_letter}, {prediction_col}.score, 0D)",
    ).drop(prediction_col)


def _predict_language(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    counts = count_buckets(
        _hash_ngrams(texts, model.max_order, model.bits), len(texts), model.bits
    )
    log_joint = (
        np.stack([counts.dot(row) for row in model.log_likelihoods], axis=1)
        + model.log_priors
    )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    return make_struct_array(
        lang=pa.array(model.languages).take(log_joint.argmax(axis=1)), score=posterior
    )


def _hash_ngrams(
    texts: pa.Array, max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hash bucket and text index of every n-gram."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # Pad with spaces so the first and last words also produce word-boundary n-grams.
    padded = [f" {text.decode(errors='replace').lower()} " for text in encoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    sizes = np.array([len(text) for text in padded])
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    end_offsets = sizes_to_offsets(sizes)[1:]

    hashes = np.ones(len(code_points), np.uint32)
    in_bounds = np.ones(len(code_points), bool)
    for order in range(1, max_order + 1):
        hashes = (
            hashes ^ hashes >> 15 ^ np.roll(code_points, 1 - order)
        ) * _HASH_MULTIPLIER
        yield (hashes[in_bounds] >> (32 - bits)).view(np.int32), text_indices[in_bounds]
        in_bounds[np.maximum(end_offsets - order, 0)] = False
