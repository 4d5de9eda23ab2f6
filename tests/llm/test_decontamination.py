from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
    words_of,
)
from tests.support import frame, collect_dicts, collect_tuples
from tillwatch.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from tillwatch.llm.fm_index import FMIndex, build_suffix_array

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = " ".join(f"q{i}" for i in range(30))
WINDOW = " ".join(QUESTION.split()[4:17])
BENCHMARK_ITEMS = [
    {"item_id": 9, "text": QUESTION},
    {"item_id": 9, "text": QUESTION},
    {"item_id": 10, "text": f"Why {WINDOW}?"},
    {"item_id": 11, "text": "Où est"},
    {"item_id": 12, "text": "echo " * 20},
    {"item_id": 13, "text": "?!"},
    {"item_id": 14, "text": None},
    {"item_id": None, "text": "nameless item"},
]
INJECTED_TEXTS = [
    f"{generate_text(1, 40)} {QUESTION.upper().replace(' ', ', ')} {generate_text(2, 40)} où EST",
    f"{WINDOW} {generate_text(3, 247)}",
    f"{generate_text(4, 248)} {WINDOW}",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:20]),
    "a nameless item",
]


def reference_contamination(text: str | None) -> tuple[int, int, list[str]]:
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item in BENCHMARK_ITEMS:
        item_words = words_of(item["text"], WORD_PATTERN)
        n = min(len(item_words), 13)
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if item_words
            else set()
        )
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                item_ids.add(str(item["item_id"] or ""))
    return len(words), len(matched_positions), sorted(item_ids)


@settings(deadline=None)
@given(
    text=st.lists(st.integers(0, 3), max_size=150),
    phrase=st.lists(st.integers(-1, 5), min_size=1, max_size=4),
)
def test_fm_index_matches_brute_force_search(text, phrase):
    terminated_text = [symbol + 1 for symbol in text] + [0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    assert (
        build_suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    )

    index = FMIndex(np.array(text, np.int32), sample_every=5)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(), ContaminationConfig(shard_bytes=500, block_bytes=200)],
)
def test_contamination_matches_reference_regardless_of_shard_and_block_size(
    spark, search
):
    rows = [*INJECTED_TEXTS, *make_edge_case_rows()]
    docs = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    results = collect_dicts(
        find_contamination(
            docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS), search
        )
    )
    assert len(results) == len(rows)
    for row in results:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == reference_contamination(row["text"])
        assert row["n_hit"] == sum(
            span["word_end"] - span["word_start"] for span in row["spans"]
        )
    # 13 matched words put document 1 exactly at the 5% threshold and document 2 just below it.
    assert {row["doc_id"] for row in results if row["contaminated"]} == {0, 1, 5, 1008}


def test_removes_merged_spans_by_character_offset(spark):
    docs = documents(
        spark, [f"😀é [{QUESTION}] ß, Où est! fin", "où est où est", "clean", None]
    )
    clean_df = remove_spans(
        find_contamination(docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    )
    assert collect_tuples(clean_df, "doc_id", "size(spans)", "text") == [
        (0, 2, "😀é [] ß, ! fin"),
        (1, 1, ""),
        (2, 0, "clean"),
        (3, 0, None),
    ]


def test_empty_input_produces_no_matches(spark):
    empty_benchmark_df = frame(spark, BENCHMARK_SCHEMA, [])
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    result_df = find_contamination(documents(spark, [QUESTION]), empty_benchmark_df)
    assert collect_tuples(result_df, "n_words", "n_hit", "contaminated") == [
        (30, 0, False)
    ]
    assert collect_dicts(find_contamination(documents(spark, []), benchmark_df)) == []


def test_filter_preserves_columns_with_conflicting_names(spark):
    extra_cols = ("found", "n_hit", "spans", "contaminated")
    docs = with_extra_columns(documents(spark, INJECTED_TEXTS), *extra_cols)
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert collect_tuples(clean_df, "doc_id") == [(2,), (3,), (4,)]
    assert_extra_columns_preserved(clean_df, *extra_cols)
    assert_extra_columns_preserved(find_contamination(docs, benchmark_df), "found")
