"""Small test corpora. All texts, addresses and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, assert_same_rows, frame, collect_dicts

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}

SYLLABLES = {
    "en": "th er an ing ed st wh ly tion ou".split(),
    "de": "sch ein ung ge keit ver ü ß pf ach".split(),
    "ru": "ст но ен то ов ни ра во ко ть".split(),
}


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    lengths = rng.choices(range(1, 5), k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "... !!! 123",
    "Ünïcödé İ ẞ é ́x 漢字 😀 no-break wide\x00nul\x1fsep ΟΔΟΣ",
    "same line\nsame line\r\n\n \nsame line",
    "echo " * 300,
    "x" * 20_000,
    generate_text("long", 30_000),
]


def make_edge_case_rows(first_id: int = 1000) -> list[dict]:
    """Return ``EDGE_CASE_TEXTS`` rows (no language or source), a duplicate row and null-ID rows."""
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, first_id)
    ]
    duplicate = {
        "doc_id": first_id - 1,
        "text": generate_text("twice", 80),
        "lang": "en",
        "source": "web",
    }
    return [
        *rows,
        duplicate,
        duplicate,
        {"doc_id": None, "text": generate_text("no id", 80)},
        {"text": None},
    ]


def documents(spark: SparkSession, rows: Iterable[Mapping | str | None]) -> DataFrame:
    """Build a documents DataFrame from dicts or plain texts; texts get their index as ``doc_id``."""
    records = (
        row if isinstance(row, Mapping) else {"doc_id": doc_id, "text": row}
        for doc_id, row in enumerate(rows)
    )
    return frame(spark, DOCUMENTS_SCHEMA, records).repartition(3)


def with_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add string columns whose values equal their names, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*col_names, "a.b c"))
    )


def assert_extra_columns_preserved(df: DataFrame, *col_names: str) -> None:
    rows = collect_dicts(df)
    assert rows and all(
        row[name] == name for row in rows for name in (*col_names, "a.b c")
    )
    assert len(set(df.columns)) == len(df.columns)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def write_corpus(
    data_dir: object, docs: Iterable[Mapping], items: Iterable[Mapping] = ()
) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), f"{data_dir}/documents.parquet"
    )
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, items), f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_dicts(result_df), expected.to_pylist())
