from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_extra_columns,
)
from tests.support import frame, collect_dicts, collect_tuples
from tillwatch.llm.mixing import mix_sources, repetition_rates, restore_shuffle

RATES_SCHEMA = {"source": "string", "rate": "double"}


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 3600 THEN 'web' WHEN id < 4500 THEN 'books' END"
    return spark.range(4900).selectExpr(
        "id AS doc_id", "'0123456789' AS text", f"{source_expr} source"
    )


def poisson_quantile(probability: float, rate: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    shares = dict(collect_tuples(repetition_rates(docs), "source", "share"))
    assert shares == pytest.approx({"web": 60 / 110, "books": 30 / 110, None: 20 / 110})


def test_mix_matches_target_weights(docs):
    rates_df = repetition_rates(docs, {"web": 1, None: 3, "absent": 5}, epochs=2)
    counts = Counter(
        source for (source,) in collect_tuples(mix_sources(docs, rates_df), "source")
    )
    assert counts == pytest.approx({"web": 2450, None: 7350}, rel=0.06)


def test_copy_count_matches_poisson_quantile_of_hash_across_rates(spark, docs):
    rates = {"web": 0.3, "books": 4.5, None: 2000.0}
    subset_df = docs.filter("doc_id < 4504")
    rates_df = frame(
        spark,
        RATES_SCHEMA,
        [{"source": name, "rate": rate} for name, rate in rates.items()],
    )
    hashed_rows = collect_tuples(
        subset_df, "doc_id", "source", "xxhash64(7L, 'draw', doc_id, text)"
    )
    expected = [
        (doc_id, copy_index)
        for doc_id, source, row_hash in hashed_rows
        for copy_index in range(
            poisson_quantile((row_hash % 2**64 >> 11) / 2**53, rates[source])
        )
    ]
    assert (
        collect_tuples(mix_sources(subset_df, rates_df, seed=7), "doc_id", "copy")
        == expected
    )


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    rates_df = repetition_rates(docs)
    mixed_rows = collect_dicts(mix_sources(docs, rates_df))
    assert mixed_rows == collect_dicts(mix_sources(docs.repartition(5), rates_df))
    assert mixed_rows != collect_dicts(mix_sources(docs, rates_df, seed=1))
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row["shuffle_key"])
    assert (
        sum(a["doc_id"] == b["doc_id"] for a, b in zip(mixed_rows, mixed_rows[1:])) < 10
    )


def test_restore_shuffle_recovers_mix_order(docs):
    mixed_df = mix_sources(docs, repetition_rates(docs))
    assert collect_tuples(
        restore_shuffle(mixed_df.select(docs.columns))
    ) == collect_tuples(mixed_df)


def test_edge_case_rows_are_replicated_intact(spark):
    empty_text_row = {"doc_id": 1, "text": "", "source": "silent"}
    extra_cols = ("law", "copies", "first_copy", "draw", "below", "rate", "size")
    edge_case_df = with_extra_columns(
        documents(spark, [*make_edge_case_rows(), empty_text_row]),
        *extra_cols,
        "copy",
        "shuffle_key",
    )
    mixed_df = mix_sources(
        edge_case_df, repetition_rates(edge_case_df, temperature=1, epochs=12)
    )
    expected = set(
        collect_tuples(
            edge_case_df.filter("source IS DISTINCT FROM 'silent'"), "doc_id", "text"
        )
    )
    assert set(collect_tuples(mixed_df, "doc_id", "text")) == expected
    assert_extra_columns_preserved(mixed_df, *extra_cols)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        collect_dicts(
            restore_shuffle(mix_sources(empty_df, repetition_rates(empty_df)))
        )
        == []
    )


@pytest.mark.parametrize(
    "wrong", [{"weights": {"web": -1}}, {"temperature": 0}, {"epochs": -1}]
)
def test_rejects_invalid_mixing_parameters(docs, wrong):
    with pytest.raises(ValueError):
        repetition_rates(docs, **wrong)
