from __future__ import annotations

import re
import zlib

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    write_corpus,
)
from tests.support import read_table, collect_dicts, sample_dir
from tillwatch.llm import queries

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.CONTAMINATION_SQL,
    queries.duplicate_groups: queries.DUPLICATE_GROUPS_SQL,
    queries.quality_verdicts: queries.QUALITY_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def samples():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def oddities(tmp_path_factory):
    docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1] * 2)
    ]
    items = enumerate(["two words", "echo " * 14, "", None, generate_text(0, 20)], 8)
    items = [{"item_id": item_id, "text": text} for item_id, text in items]
    return write_corpus(tmp_path_factory.mktemp("oddities"), docs, items)


def held_out(rows: list[dict], fold: int, of: int) -> list[dict]:
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % of == fold)
        for row in rows
    )
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize("folder", ["samples", "oddities"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(spark, samples):
    rows = held_out(collect_dicts(queries.class_model_scores(spark, samples)), 2, of=7)
    assert sum(row["score"] > row["base_score"] for row in rows) > 0.95 * len(rows)


def test_quality_classifier_has_high_per_class_recall_on_held_out_texts(spark, samples):
    labels = {row["doc_id"]: row["quality"] for row in read_table(samples, "labels")}
    rows = held_out(collect_dicts(queries.quality_scores(spark, samples)), 0, of=5)
    for label in (0, 1):
        predictions = [
            row["predicted"] for row in rows if labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_language_id_is_accurate_on_held_out_texts(spark, samples):
    languages = {row["doc_id"]: row["lang"] for row in read_table(samples, "documents")}
    rows = held_out(collect_dicts(queries.document_languages(spark, samples)), 2, of=4)
    assert sum(
        row["lang_pred"] == languages[row["doc_id"]] for row in rows
    ) > 0.98 * len(rows)


def test_documents_are_contiguous_in_token_files(spark, samples):
    rows = collect_dicts(queries.token_file_contents(spark, samples).orderBy("doc_id"))
    assert len(rows) == len(read_table(samples, "documents"))
    end_offsets = [row["start"] + row["n_tokens"] for row in rows]
    assert [row["start"] for row in rows] == [0, *end_offsets[:-1]]


def test_capture_index_contains_every_page(spark, samples):
    expected_sizes = {
        row["page_id"]: len(row["html"].encode())
        for row in read_table(samples, "pages")
    }
    rows = collect_dicts(queries.archived_captures(spark, samples))
    assert {row["page_id"]: row["payload_bytes"] for row in rows} == expected_sizes


@pytest.mark.parametrize(
    "query",
    [queries.document_shards, queries.mixed_documents, queries.quality_verdicts],
)
def test_sql_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, oddities, query, capsys
):
    query(spark, oddities).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
