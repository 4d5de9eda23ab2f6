from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
    write_corpus,
)
from tests.support import collect_dicts, collect_tuples
from tillwatch.llm.mixing import mix_sources, repetition_rates
from tillwatch.llm.queries import load
from tillwatch.llm.token_files import read_token_files
from tillwatch.sources.scratch import materialize

QUESTION = generate_text("question", 30)
# Synthetic cases: spam, an exact duplicate, a near-duplicate and a leaked benchmark question.
INJECTED_TEXTS = {
    100: generate_text("spam", 100).replace(" ", "$$$ "),
    101: generate_text(1, 100),
    102: f"{generate_text(2, 100)} and more",
    103: f"{generate_text('leak', 100)} {QUESTION}",
}


def write_test_corpus(data_dir) -> str:
    texts = {
        doc_id: generate_text(doc_id, 100) for doc_id in range(60)
    } | INJECTED_TEXTS
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web" if doc_id % 10 else "books",
        }
        for doc_id, text in texts.items()
    ]
    return write_corpus(
        data_dir, docs + make_edge_case_rows(), [{"item_id": 1, "text": QUESTION}]
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_test_corpus(tmp_path)
    extra_cols = ("doc", "kept", "copy", "shuffle_key", "found")
    results = [with_extra_columns(load(spark, data_dir), *extra_cols)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    raw_df, filtered_df, deduped_df, clean_df, mixed_df, written_df = results

    def collect_ids(df) -> list[int | None]:
        return [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]

    assert collect_ids(filtered_df) == [None, *range(60), 101, 102, 103, 999, 999, 1010]
    assert collect_ids(deduped_df) == [None, *range(60), 103, 999, 1010]
    assert collect_ids(clean_df) == [None, *range(60), 999, 1010]
    assert set(collect_ids(mixed_df)) <= set(collect_ids(clean_df)) and len(
        collect_ids(mixed_df)
    ) > len(set(collect_ids(mixed_df)))
    assert (
        raw_df.columns
        == filtered_df.columns
        == deduped_df.columns
        == clean_df.columns
        == mixed_df.columns
    )
    assert_extra_columns_preserved(mixed_df, *extra_cols)

    shuffled_df = mix_sources(clean_df, repetition_rates(clean_df))
    assert collect_dicts(written_df.orderBy("start").select("doc_id")) == collect_dicts(
        shuffled_df.select("doc_id")
    )


def test_fully_filtered_corpus_produces_empty_token_files(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [{"doc_id": 1, "text": "short"}])
    output_dir = f"{tmp_path}/ids"
    assert collect_dicts(corpus_pipeline.run(spark, data_dir, output_dir)) == []
    assert read_token_files(spark, output_dir).isEmpty()
