"""Perplexity scoring with a class-based bigram model (Brown et al., 1992).

A word's probability is ``P(class | previous class) * P(word | class)``. Each text is tokenized into
words, with A-Z lowercased, followed by one end-of-text token.

The exact count and class of every training word stay in a distributed table. Only the most
frequent words, the class transitions and one class ID per clustered word are broadcast.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, xxhash64

from tillwatch.functions.sql import with_columns, literal, alias_columns
from tillwatch.llm.batches import Batches, chunks, apply_text_udf, make_struct_array
from tillwatch.llm.columns import join_as_struct
from tillwatch.llm.ragged import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    to_list_array,
)
from tillwatch.llm.word_classes import (
    NEIGHBOURS_SCHEMA,
    cluster_units,
    count_neighbours,
)
from tillwatch.llm.words import Words, mix64, split_words, concat_utf8_bytes
from tillwatch.sources.scratch import materialize, scratch_scope

# Number of chunks over which word and bigram counts are pre-aggregated in the Python worker.
_CHUNKS_PER_COUNT = 12
_SUFFIX_BYTES = 4
# Schema of an out-of-lexicon token; see :func:`_get_out_of_lexicon_words`.
_OUT_OF_LEXICON_SCHEMA = "word string, own int, before int, after int, next_word string"


class ClassModelConfig(NamedTuple):
    """Model size and training settings.

    Clustering runs for ``rounds`` iterations and produces ``classes`` classes. Words seen at least
    ``min_count`` times are clustered individually. Rarer and unseen words are hashed by suffix into
    ``pools`` buckets, and each pool is clustered as one unit.

    Up to ``broadcast_words`` words are looked up in memory and the rest with a join. This affects
    performance but not the classes or scores. Words tied in count across that limit are all
    excluded from the broadcast.
    """

    classes: int = 32
    rounds: int = 8
    min_count: int = 10
    pools: int = 2048
    broadcast_words: int = 200_000


class Lexicon(NamedTuple):
    """The most frequent words, sorted by descending count.

    The top ``n_solo`` training words are clustered individually. ``n_solo`` may exceed the number
    of words in the lexicon.
    """

    words: pa.Array
    counts: np.ndarray
    n_solo: int
    n_pools: int

    @property
    def n_units(self) -> int:
        return 1 + self.n_pools + self.n_solo

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon size if it is not found."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def units(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Map words to clustering unit IDs: 0 is the boundary, then pools, then individual words.

        An out-of-lexicon word defaults to its pool unless a later join finds its own unit ID.
        """
        units = 1 + self.n_pools + ranks
        is_pooled = ranks >= min(self.n_solo, len(self.words))
        units[is_pooled] = _hash_to_pools(words.filter(is_pooled), self.n_pools)
        return units


class ClassModel(NamedTuple):
    """A trained class-based bigram model.

    ``word_classes`` holds every training ``word`` with its count ``n`` and its ``word_class``.
    ``class_types`` counts the distinct training words per class; class 0 is the end-of-text token.
    """

    word_classes: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_types: np.ndarray

    @property
    def word_counts(self) -> DataFrame:
        return self.word_classes.select("word", "n")


def train_class_model(
    docs_df: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Count all words and bigrams in the corpus, and cluster the words into classes.

    Null text is treated as empty, and duplicate rows are each counted. With empty input, every
    token is unknown to the model.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select("text")
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, n long")
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(*alias_columns(n="sum(n)"))
    )
    is_frequent = expr(f"n >= {config.min_count}")
    word_units_df, n_frequent = _assign_word_ids(
        word_counts_df.filter(is_frequent), 1 + config.pools
    )
    words, counts = _get_most_frequent_words(word_counts_df, config.broadcast_words)
    lexicon = Lexicon(words, counts, n_frequent, config.pools)

    with scratch_scope(spark):
        classes, transitions = cluster_units(
            _build_bigram_counts(texts_df, lexicon, word_units_df),
            lexicon.n_units,
            config.classes,
            config.rounds,
        )

    classify = partial(
        _assign_word_classes, spark.sparkContext.broadcast(classes), config.pools
    )
    vocabulary_df = word_units_df.unionByName(
        word_counts_df.filter(~is_frequent), allowMissingColumns=True
    )
    word_classes_df = materialize(
        vocabulary_df.mapInArrow(classify, "word string, n long, word_class int")
    )
    class_types = np.zeros(len(transitions), np.int64)
    for word_class, n_types in word_classes_df.groupBy("word_class").count().collect():
        class_types[word_class] = n_types
    return ClassModel(word_classes_df, lexicon, classes, transitions, class_types)


def score_texts(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id`` and the full-text scores for each input row.

    ``score`` is the text's log10 probability and ``perplexity`` is its inverse probability per
    token. Transitions are smoothed towards the class frequencies. Word probabilities within a
    class use add-one smoothing, with one extra count reserved for unknown words. ``base_score`` is
    the single-class equivalent, which is an add-one unigram model. ``n_known`` is how many of the
    text's ``n_tokens`` were seen in training, and ``train_tokens`` is the training token count.

    Null or empty text has only the end-of-text token. Rows with a duplicate or null ``doc_id`` are
    each scored on their own text. Other columns are ignored, and empty input produces empty output.
    """
    n_texts = int(model.transitions[0].sum())
    n_tokens = int(model.transitions.sum())
    n_types = int(model.class_types.sum()) + (n_texts > 0)
    transition_scores = compute_transition_scores(model)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (tuple(model.lexicon), model.classes, transition_scores)
    )
    schema = "n_words long, n_known long, log_counts double, steps double"
    schema += f", rare array<struct<{_OUT_OF_LEXICON_SCHEMA}>>"
    partial_scores_df = docs_df.select(
        "doc_id",
        xxhash64("text").alias("version"),
        apply_text_udf(
            lambda texts: _compute_partial_scores(texts, broadcast_model), schema
        ).alias("scan"),
    )
    partial_scores_df = materialize(
        partial_scores_df.select("doc_id", "version", "scan.*")
    )

    join_keys = ["doc_id", "version"]
    rare_words_df = partial_scores_df.selectExpr(*join_keys, "inline(rare)")
    rare_words_df = _resolve_word_labels(
        rare_words_df, model.word_classes, "word_class"
    )
    score_matrix = (
        f"from_json('{json.dumps(transition_scores.tolist())}', 'array<array<double>>')"
    )
    # Use means rather than sums so that duplicate rows are not double-counted.
    means = alias_columns(
        known="count(n) / count(*)",
        log_count="avg(log10(coalesce(n, 0) + 1))",
        step=f"avg(coalesce({score_matrix}[before][own], 0) + {score_matrix}[own][after])",
    )
    means = rare_words_df.groupBy(*join_keys).agg(*means)
    totals_df = with_columns(
        join_as_struct(
            with_columns(partial_scores_df, rare="size(rare)"), means, join_keys, "mean"
        ),
        log_counts="log_counts + coalesce(rare * mean.log_count, 0)",
        steps="steps + coalesce(rare * mean.step, 0)",
    )
    log_end = math.log10(n_texts + 1)
    log_total = math.log10(n_tokens + n_types + 1)
    score_cols = alias_columns(
        n_tokens="n_words + 1",
        n_known=f"n_known + coalesce(bigint(rint(rare * mean.known)), 0) + {int(n_texts > 0)}",
        train_tokens=f"{n_tokens}L",
        base_score=f"log_counts + {literal(log_end)} - (n_words + 1) * {literal(log_total)}",
        score="log_counts + steps",
    )
    return with_columns(
        totals_df.select("doc_id", *score_cols), perplexity="pow(10, -score / n_tokens)"
    )


def compute_transition_scores(model: ClassModel) -> np.ndarray:
    """Return a matrix of log10 probabilities indexed by previous class and next class.

    Each entry scores an unknown word of the next class, or the end-of-text token for class 0.
    A word that was seen ``n`` times is ``n + 1`` times as likely.
    """
    transitions = model.transitions
    class_totals = transitions.sum(axis=0) + model.class_types + 1
    smoothed = transitions + len(transitions) ** 2 * class_totals / class_totals.sum()
    emissions = np.append(1, 1 / class_totals[1:])
    return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) * emissions)


def _count_words(batches: Batches) -> Batches:
    word_arrays = (split_words(chunk["text"]).values for chunk in chunks(batches))
    while buffer := list(islice(word_arrays, _CHUNKS_PER_COUNT)):
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(buffer)).flatten(), ["word", "n"]
        )


def _assign_word_ids(word_counts_df: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive ``unit`` IDs in lexicon order; return the DataFrame and its row count."""
    sorted_df = word_counts_df.orderBy(desc("n"), "word")
    indexed_df = materialize(
        with_columns(
            sorted_df,
            part="spark_partition_id()",
            place="monotonically_increasing_id()",
        )
    )
    partition_stats = (
        indexed_df.groupBy("part").agg(F.min("place"), count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total = 0
    for partition_id, min_row_id, size in sorted(partition_stats):
        offsets[partition_id] = start_id + total - min_row_id
        total += size
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[part]"
    return (
        indexed_df.selectExpr("word", "n", f"int(place + {offset_expr}) AS unit"),
        total,
    )


def _get_most_frequent_words(
    word_counts_df: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``max_words`` words and their counts, sorted by descending count.

    Every returned word is strictly more frequent than every omitted word.

    A plain top-k would send ``max_words`` words from every partition to one task. Instead, the
    cutoff is computed from the distinct counts, of which ``N`` tokens have at most ``sqrt(2 * N)``.
    """
    histogram = (
        word_counts_df.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_words + 1)
        .toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_words
    cutoff = histogram["n"].to_numpy()[exceeds_limit].max(initial=0)
    top_words = word_counts_df.filter(f"n > {cutoff}").toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    return (
        top_words["word"].combine_chunks().cast(pa.string()),
        top_words["n"].to_numpy(),
    )


def _build_bigram_counts(
    texts_df: DataFrame, lexicon: Lexicon, word_units_df: DataFrame
) -> DataFrame:
    """Count all bigrams, resolving in-lexicon words in memory and the rest with a join."""
    broadcast_lexicon = texts_df.sparkSession.sparkContext.broadcast(tuple(lexicon))
    schema = (
        f"listed struct<{NEIGHBOURS_SCHEMA}>, unlisted struct<{_OUT_OF_LEXICON_SCHEMA}>"
    )
    bigrams_df = materialize(
        texts_df.mapInArrow(partial(_count_bigrams, broadcast_lexicon), schema)
    )
    in_lexicon_df = bigrams_df.filter("listed IS NOT NULL").select("listed.*")
    out_of_lexicon_df = bigrams_df.filter("unlisted IS NOT NULL").select("unlisted.*")
    joined_df = _resolve_word_labels(out_of_lexicon_df, word_units_df, "unit").select(
        "before", "own", "after"
    )
    return in_lexicon_df.union(
        joined_df.mapInArrow(
            partial(_count_joined_bigrams, lexicon.n_units), NEIGHBOURS_SCHEMA
        )
    )


def _count_bigrams(shared: Broadcast, batches: Batches) -> Batches:
    """Count in-lexicon bigrams and emit out-of-lexicon words for a later join.

    Each output row holds either bigram counts in ``listed`` or one word in ``unlisted``.
    """
    lexicon = Lexicon(*shared.value)

    def extract_bigrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
        words = split_words(chunk["text"])
        ranks = lexicon.ranks(words.values)
        tokens = words, lexicon.units(words.values, ranks), ranks == len(lexicon.words)
        return _get_in_lexicon_bigrams(*tokens), _get_out_of_lexicon_words(*tokens)

    chunk_results = map(extract_bigrams, chunks(batches))
    while buffer := list(islice(chunk_results, _CHUNKS_PER_COUNT)):
        bigrams, out_of_lexicon_words = zip(*buffer)
        bigram_counts = [
            batch.to_struct_array()
            for batch in count_neighbours(bigrams, lexicon.n_units)
        ]
        columns = {"listed": bigram_counts, "unlisted": out_of_lexicon_words}
        tables = [
            pa.table({name: pa.chunked_array(arrays)})
            for name, arrays in columns.items()
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _count_joined_bigrams(n_units: int, batches: Batches) -> Batches:
    def extract_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        units = np.stack([column.fill_null(-1).to_numpy() for column in batch.columns])
        return np.hstack([units[:2, units[0] >= 0], units[1:]])

    return count_neighbours(map(extract_bigrams, batches), n_units)


def _get_in_lexicon_bigrams(
    words: Words, labels: np.ndarray, is_out_of_lexicon: np.ndarray
) -> np.ndarray:
    """Return the first and second labels (unit or class IDs) of the bigrams that need no join."""
    sequence, needs_join = (
        _insert_boundaries(array, words.counts) for array in (labels, is_out_of_lexicon)
    )
    positions = np.flatnonzero(~(needs_join[:-1] | needs_join[1:]))
    return np.stack([sequence[positions], sequence[positions + 1]])


def _get_out_of_lexicon_words(
    words: Words, labels: np.ndarray, is_out_of_lexicon: np.ndarray
) -> pa.StructArray:
    """Return each out-of-lexicon word with its ``own`` label and those ``before`` and ``after`` it.

    A bigram of two such words is recorded only on the first, which stores the second as its
    ``next_word``. The second word's ``before`` is then null.
    """
    sequence, needs_join = (
        _insert_boundaries(array, words.counts) for array in (labels, is_out_of_lexicon)
    )
    sequence = sequence.astype(np.int32)
    positions = np.flatnonzero(needs_join)
    values = words.values.filter(is_out_of_lexicon)
    return make_struct_array(
        word=values,
        own=sequence[positions],
        before=pa.array(sequence[positions - 1], mask=needs_join[positions - 1]),
        after=sequence[positions + 1],
        next_word=values.take(
            pa.array(np.arange(len(values)) + 1, mask=~needs_join[positions + 1])
        ),
    )


def _resolve_word_labels(
    out_of_lexicon_df: DataFrame, lookup_df: DataFrame, label_col: str
) -> DataFrame:
    """Join the output of :func:`_get_out_of_lexicon_words` to a lookup table.

    For matched words, ``label_col`` overrides the default label from the word's pool.
    """
    next_labels_df = lookup_df.selectExpr("word AS next_word", label_col)
    next_resolved_df = out_of_lexicon_df.filter("next_word IS NOT NULL").join(
        next_labels_df, "next_word", "left"
    )
    next_resolved_df = with_columns(
        next_resolved_df, after=f"coalesce({label_col}, after)"
    ).drop(label_col)
    words_df = (
        out_of_lexicon_df.filter("next_word IS NULL")
        .unionByName(next_resolved_df)
        .drop("next_word")
    )
    return with_columns(
        words_df.join(lookup_df, "word", "left"), own=f"coalesce({label_col}, own)"
    )


def _assign_word_classes(shared: Broadcast, n_pools: int, batches: Batches) -> Batches:
    for batch in batches:
        units = pc.coalesce(
            batch["unit"], pa.array(_hash_to_pools(batch["word"], n_pools))
        )
        classes = shared.value[units.to_numpy()].astype(np.int32)
        yield pa.record_batch(
            {"word": batch["word"], "n": batch["n"], "word_class": classes}
        )


def _compute_partial_scores(texts: pa.Array, shared: Broadcast) -> pa.StructArray:
    """Return each text's partial score from the broadcast model, and its out-of-lexicon words."""
    lexicon, classes, transition_scores = Lexicon(*shared.value[0]), *shared.value[1:]
    words = split_words(texts)
    ranks = lexicon.ranks(words.values)
    doc_indices = sizes_to_parent_indices(words.counts)
    labels = classes[lexicon.units(words.values, ranks)]
    is_in_lexicon = ranks < len(lexicon.words)
    sequence, needs_join = (
        _insert_boundaries(array, words.counts) for array in (labels, ~is_in_lexicon)
    )
    bigram_scores = np.where(
        needs_join[:-1] | needs_join[1:],
        0,
        transition_scores[sequence[:-1], sequence[1:]],
    )
    log_counts = np.log10(lexicon.counts[ranks[is_in_lexicon]] + 1)
    return make_struct_array(
        n_words=words.counts,
        n_known=np.bincount(doc_indices[is_in_lexicon], minlength=len(texts)),
        log_counts=np.bincount(
            doc_indices[is_in_lexicon], log_counts, len(texts)
        ).astype(np.float64),
        steps=np.bincount(sizes_to_parent_indices(words.counts + 1), bigram_scores),
        rare=to_list_array(
            _get_out_of_lexicon_words(words, labels, ~is_in_lexicon),
            doc_indices[~is_in_lexicon],
            len(texts),
        ),
    )


def _insert_boundaries(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Insert a boundary marker (0) before, between and after the texts' unit sequences."""
    return np.insert(units, sizes_to_offsets(counts), 0)


def _hash_to_pools(words: pa.Array, n_pools: int) -> np.ndarray:
    return 1 + (mix64(_encode_suffixes(words)) % n_pools).astype(np.int32)


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    """Pack each word's last bytes into an integer, padding short words with their first byte."""
    data, offsets = concat_utf8_bytes(words)
    byte_values = np.frombuffer(data, np.uint8)
    suffixes = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | byte_values[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return suffixes
