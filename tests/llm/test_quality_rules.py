from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_tuples
from tillwatch.llm import quantile_sketch
from tillwatch.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    apply_quality_rules,
    measure,
)


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def generate_symbol_heavy_text(seed: object) -> str:
    """Generate synthetic text with a symbol after every word but the last."""
    return generate_text(seed, 80).replace(" ", "# ")


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b|", "é😀", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    metrics = collect_dicts(
        measure(documents(spark, [*texts, "a a a a", *make_edge_case_rows()]))
    )
    assert sum(row["n_repeat_words"] > 0 for row in metrics) > 10
    for row in metrics:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row["text"] or ""
        )


def test_merged_sketches_estimate_global_quantiles(spark):
    values_df = spark.range(3000).selectExpr(
        "'all' AS k", "id % 7 AS day", "pow(id div 300, 3) AS x"
    )
    daily_sketches = quantile_sketch.sketch(values_df, ["k", "day"], "x")
    global_sketch = quantile_sketch.sketch(values_df, ["k"], "x")
    assert collect_tuples(
        quantile_sketch.merge(daily_sketches, ["k"])
    ) == collect_tuples(global_sketch)
    ((_, n, *estimates),) = collect_tuples(
        quantile_sketch.estimate_quantiles(daily_sketches, ["k"], a=0.05, b=0.5, c=0.99)
    )
    exact = np.quantile(
        (np.arange(3000) // 300) ** 3, [0.05, 0.5, 0.99], method="inverted_cdf"
    )
    assert n == 3000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_outlier_thresholds_depend_on_source(spark):
    def make_rows(source: str | None, texts: list[str]) -> list[dict]:
        return [{"text": text, "lang": "en", "source": source} for text in texts]

    symbol_text = generate_symbol_heavy_text("probe")
    rows = [
        *make_rows(
            "news", [generate_text(seed, 80) for seed in range(150)] + [symbol_text]
        ),
        *make_rows(
            None, [generate_text(seed, 80) for seed in range(150)] + [symbol_text]
        ),
        *make_rows(
            "code",
            [generate_symbol_heavy_text(seed) for seed in range(60)] + [symbol_text],
        ),
        *make_rows("tiny", [symbol_text, symbol_text]),
    ]
    result_df = apply_quality_rules(measure(documents(spark, rows)))
    assert collect_tuples(
        result_df.filter("NOT kept"), "source", "base_failed", "outliers"
    ) == [
        (source, False, ["symbols_per_word"])
        for source in (None, "news", "tiny", "tiny")
    ]


def test_base_rules_reject_short_and_repetitive_texts(spark):
    def make_distinct_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i:03d}" for i in range(count))

    at_limit, over_limit = (
        f"{make_distinct_words(15)} {make_distinct_words(n_unique, 'x')} {make_distinct_words(15)}"
        for n_unique in (30, 29)
    )
    result_df = apply_quality_rules(
        measure(
            documents(
                spark,
                [
                    make_distinct_words(49),
                    make_distinct_words(50),
                    at_limit,
                    over_limit,
                    None,
                    "",
                ],
            )
        )
    )
    assert collect_tuples(result_df.filter("NOT base_failed"), "doc_id") == [(1,), (2,)]
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_filter_preserves_valid_edge_case_rows_and_extra_columns(spark):
    extra_cols = (
        "counts",
        "fences",
        "words",
        "lines",
        "e",
        "i",
        "doc",
        "signal",
        "value",
    )
    docs = with_extra_columns(
        documents(spark, make_edge_case_rows()), *extra_cols, "kept", "n_words"
    )
    filtered_df = drop_low_quality(docs)
    assert collect_tuples(filtered_df, "doc_id") == [(None,), (999,), (999,), (1010,)]
    assert_extra_columns_preserved(filtered_df, *extra_cols, "kept", "n_words")
    assert_extra_columns_preserved(apply_quality_rules(measure(docs)), *extra_cols)


def test_handles_empty_input(spark):
    assert collect_dicts(drop_low_quality(documents(spark, []))) == []
