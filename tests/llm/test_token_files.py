from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_tuples
from tillwatch.llm import encoding
from tillwatch.llm.encoding import CachingEncoder, load_vocabulary
from tillwatch.llm.token_files import read_token_files, write_token_files


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_path("word_bpe_49k"), end_id=1, by_word=True)


@pytest.fixture(scope="module")
def in_many_parts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_word_level_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 2000)
    encoder = CachingEncoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    edge_cases = [
        " ",
        "\n",
        "'s",
        "Σ",
        "́",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J\u030c",
        "'S",
        "<|",
    ]
    plain_text = st.text("abeJSTÄßÿµİЖё .,'_<|$", max_size=8)
    fragments = st.text(max_size=3) | st.sampled_from(edge_cases) | plain_text

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_european_characters_match_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = [f"{c} {c}{c}. A{c}e, Я{c}! b{c} b.{c}" for c in map(chr, range(0x530))]
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert CachingEncoder(vocabulary).encode(pa.array(texts))[0].tolist() == sum(
        expected, []
    )


def test_word_level_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        load_vocabulary(tokenizer_path("byte_bpe_50k"), end_id=1, by_word=True)


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [("word_bpe_49k", 1, True), ("byte_bpe_50k", 70_000, False)],
)
def test_token_files_store_all_documents_in_order(
    in_many_parts, tmp_path, name, end_id, by_word
):
    rows = [
        *(generate_text(seed, seed, "de") for seed in range(60)),
        *make_edge_case_rows(),
    ]
    docs_df = with_extra_columns(documents(in_many_parts, rows), "key_0", "ids", "part")
    output_dir = str(tmp_path / "with space")
    write_token_files(
        docs_df, output_dir, load_vocabulary(tokenizer_path(name), end_id, by_word)
    )
    stored_rows = sorted(
        collect_dicts(read_token_files(in_many_parts, output_dir)),
        key=lambda row: row["start"],
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id])
        for doc_id, text in collect_tuples(docs_df, "doc_id", "text")
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert sorted(actual[:2], key=lambda row: len(row[1])) + actual[2:] == expected

    parts = pq.read_table(f"{output_dir}/manifest").sort_by("part").to_pylist()
    all_ids = np.concatenate(
        [np.memmap(f"{output_dir}/{p['name']}.ids", p["dtype"], "r") for p in parts]
    )
    assert len(parts) > 3 and len(all_ids) == sum(len(ids) for _, ids in actual)
    for row, (_, ids) in zip(stored_rows, actual):
        assert all_ids[row["start"] : row["start"] + row["n_tokens"]].tolist() == ids


def test_reader_ignores_orphan_files_and_rejects_truncated_files(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, ["some text"]), str(tmp_path), vocabulary)
    (token_file,) = tmp_path.glob("*.ids")
    # Simulate an orphan file left by a lost executor, then a truncated file.
    (tmp_path / "part-00000-lost.ids").write_bytes(b"\x07")
    assert collect_tuples(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens"
    ) == [(0, 3)]
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(PythonException, match="do not fit"):
        collect_dicts(read_token_files(spark, str(tmp_path)))


def test_empty_output_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert collect_dicts(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["text"]), str(tmp_path), vocabulary)
