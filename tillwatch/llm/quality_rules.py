"""Quality rules with adaptive thresholds per language and source, implemented in pure SQL.

German words are longer than English ones, and a forum repeats more lines than an encyclopedia.
Each signal therefore gets a quantile sketch per language and source, and a document is rejected if
it lies far outside its group's quartiles (Tukey's fences). These thresholds drop no documents from
a group without outliers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.sql import (
    failed_rule_codes,
    with_columns,
    let,
    literal,
    lookup,
    alias_columns,
)
from tillwatch.llm import quantile_sketch
from tillwatch.llm.columns import join_as_struct, unique_column_name
from tillwatch.sources.scratch import materialize

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_GROUP_KEYS = ("lang", "source")

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


class Signal(NamedTuple):
    """A ratio of two ``COUNT_COLUMNS``, with a lower bound on each group's interquartile range."""

    part: str
    whole: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "mean_word_length": Signal("word_chars", "n_words", 0.5, low_is_bad=True),
    "symbols_per_word": Signal("n_symbols", "n_words", 0.05),
    # Most texts have few lines, so even one repeated heading shifts this ratio significantly.
    "duplicate_line_share": Signal("n_dup_lines", "n_lines", 0.2),
    "repeated_word_share": Signal("n_repeat_words", "n_words", 0.1),
}


class QualityRules(NamedTuple):
    """Settings for the base rules, which apply to every group, and for the outlier thresholds.

    Thresholds lie ``reach`` interquartile ranges beyond the quartiles. A group with fewer than
    ``min_group`` documents falls back to its language's quartiles, or to the corpus-wide quartiles
    if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group: int = 50


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over the full text; all are zero for null or empty text.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points and
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words covered
    by any trigram that occurs more than once. Existing columns with these names are replaced.
    """
    counts_col = unique_column_name(docs, "counts")
    fields = {name: f"{counts_col}.{name}" for name in COUNT_COLUMNS}
    return with_columns(
        with_columns(docs, **{counts_col: _counts_expr()}), **fields
    ).drop(counts_col)


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal, skipping documents with no words.

    Sketches from multiple loads can be unioned and passed directly to :func:`fit_thresholds`.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {_ratio_expr(signal)}" for name, signal in SIGNALS.items()
    )
    signals_df = counts_df.selectExpr(
        *_GROUP_KEYS, f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)"
    )
    return quantile_sketch.sketch(signals_df, [*_GROUP_KEYS, "signal"], "value")


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per language and source, with a ``low``/``high`` struct for each signal."""
    sketches = materialize(sketches)

    def get_quartiles(alias: str, *keys: str) -> DataFrame:
        return quantile_sketch.estimate_quantiles(
            sketches, [*keys, "signal"], q1=0.25, q3=0.75
        ).alias(alias)

    group_df = get_quartiles("own", *_GROUP_KEYS)
    lang_df = get_quartiles("wide", "lang")
    corpus_df = get_quartiles("whole")
    joined_df = group_df.join(
        lang_df, expr("own.lang <=> wide.lang AND own.signal = wide.signal")
    ).join(corpus_df, expr("own.signal = whole.signal"))
    quartile_exprs = {
        q: f"CASE WHEN own.n >= {rules.min_group} THEN own.{q}"
        f" WHEN wide.n >= {rules.min_group} THEN wide.{q} ELSE whole.{q} END"
        for q in ("q1", "q3")
    }
    min_spread = lookup(
        "signal", {name: signal.min_spread for name, signal in SIGNALS.items()}
    )
    margin = f"{literal(rules.reach)} * greatest(q3 - q1, {min_spread})"
    threshold_exprs = {
        name: f"struct(min(q1 - {margin}) FILTER (WHERE signal = '{name}') AS low,"
        f" max(q3 + {margin}) FILTER (WHERE signal = '{name}') AS high)"
        for name in SIGNALS
    }
    quartiles_df = joined_df.select(
        "own.lang", "own.source", "own.signal", *alias_columns(**quartile_exprs)
    )
    return quartiles_df.groupBy(*_GROUP_KEYS).agg(*alias_columns(**threshold_exprs))


def apply_quality_rules(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (signal names) and ``kept`` to :func:`measure` output.

    The input is materialized once, so drop ``text`` first unless it is needed downstream.

    A null language or source forms a regular group. Null and empty texts fail the base rules and
    are excluded from the sketches. Thresholds are inclusive, so tied documents get the same result.
    Duplicate rows are all counted and returned, and empty input gives empty output. Existing
    columns with the three names above are replaced; all others are kept.
    """
    counts_df = materialize(counts_df)
    thresholds_col = unique_column_name(counts_df, "fences")
    df = join_as_struct(
        counts_df,
        fit_thresholds(sketch_signals(counts_df), rules),
        _GROUP_KEYS,
        thresholds_col,
    )
    df = with_columns(
        df,
        base_failed=_fails_base_rules(rules),
        outliers=_outliers_expr(thresholds_col),
    ).drop(thresholds_col)
    return with_columns(df, kept="NOT base_failed AND size(outliers) = 0")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`apply_quality_rules`, unchanged.

    Only the counts are materialized, never the texts; rejected keys are joined back to the input.
    """
    text_hash_col = unique_column_name(docs, "version")
    rejection_col = unique_column_name(docs, "rejection")
    keyed_df = with_columns(docs, **{text_hash_col: "xxhash64(text)"})
    join_keys = ["doc_id", *_GROUP_KEYS, text_hash_col]
    results_df = apply_quality_rules(
        measure(keyed_df.select(*join_keys, "text")).drop("text"), rules
    )
    joined_df = join_as_struct(
        keyed_df,
        results_df.filter("NOT kept").select(join_keys).distinct(),
        join_keys,
        rejection_col,
    )
    return joined_df.filter(f"{rejection_col} IS NULL").drop(
        text_hash_col, rejection_col
    )


def _ratio_expr(signal: Signal) -> str:
    return f"try_divide({signal.part}, {signal.whole})"


def _fails_base_rules(rules: QualityRules) -> str:
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return f"n_words < {rules.min_words} OR {is_repetitive}"


def _outliers_expr(thresholds_col: str) -> str:
    def is_within_thresholds(name: str, signal: Signal) -> str:
        lower_bound = f"{thresholds_col}.{name}.low" if signal.low_is_bad else "0"
        return f"n_words = 0 OR {_ratio_expr(signal)} BETWEEN {lower_bound} AND {thresholds_col}.{name}.high"

    return failed_rule_codes(
        {name: is_within_thresholds(name, signal) for name, signal in SIGNALS.items()}
    )


def _counts_expr() -> str:
    text = "coalesce(text, '')"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({text}, {_SYMBOL_PATTERN})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) < 4, 0, {_count_repeated_words('words')})",
    }
    counts_struct = f"struct({', '.join(f'bigint({count_exprs[name]}) AS {name}' for name in COUNT_COLUMNS)})"
    lines = f"filter(split({text}, '\\n'), line -> line RLIKE {_WORD_PATTERN})"
    return let(
        "words",
        f"regexp_extract_all({text}, {_WORD_PATTERN}, 0)",
        let("lines", lines, counts_struct),
    )


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words in repeated trigrams by sorting, in ``O(n log n)``.

    The first sort is on integers that pack each trigram's hash and position. Only the few trigrams
    with a duplicate hash are then sorted by their text, so hash collisions cannot affect the count.
    """
    trigram = f"{words}[i], {words}[i + 1], {words}[i + 2]"
    starts = f"sequence(0, size({words}) - 3)"
    packed = f"transform({starts}, i -> shiftleft(xxhash64({trigram}), 32) + i)"
    candidate_starts = f"transform({_entries_with_duplicate_key(packed, 'shiftright({}, 32)')}, e -> int(e & 2147483647))"
    candidates = f"transform({candidate_starts}, i -> struct(concat_ws(' ', {trigram}) AS gram, i AS first))"
    word_positions = f"transform({_entries_with_duplicate_key(candidates, '{}.gram')}, e -> sequence(e.first, e.first + 2))"
    return f"size(array_distinct(flatten({word_positions})))"


def _entries_with_duplicate_key(entries: str, key_template: str) -> str:
    """Build SQL that keeps array entries with a duplicate key.

    ``key_template`` is a format string that turns an entry into its key expression.
    """
    key, prev_key, next_key = map(
        key_template.format, ("e", "get(ordered, j - 1)", "get(ordered, j + 1)")
    )
    duplicates = f"filter(ordered, (e, j) -> {key} = {prev_key} OR {key} = {next_key})"
    return let("ordered", f"sort_array({entries})", duplicates)
