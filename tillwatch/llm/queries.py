"""Corpus operators with their production settings, each exposed as ``query(spark, data_dir)``.

``data_dir`` holds ``documents``, ``benchmark``, ``labels`` and ``pages`` as ``<name>.parquet``.
Model training excludes a holdout fold, which is selected by id and flagged as ``held_out``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import with_columns
from tillwatch.llm import quality_rules
from tillwatch.llm.capture_index import index_captures
from tillwatch.llm.class_language_model import score_texts, train_class_model
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.encoding import Vocabulary, load_vocabulary
from tillwatch.llm.language_id import identify_language, train_language_model
from tillwatch.llm.mixing import mix_sources, repetition_rates
from tillwatch.llm.near_duplicates import near_duplicate_groups
from tillwatch.llm.quality_classifier import score_quality, train_quality_model
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.shingles import SimilarityConfig
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.warc import read_archives, write_archives
from tillwatch.sources.scratch import create_scratch_folder

SHARDS = range(256)
SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)
MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# DuckDB reference implementations of three of the queries.
_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, least(len(w), 13) AS n, w[i:i + 12] AS phrase
    FROM texts, generate_series(1, greatest(len(w) - 12, 1)) AS t(i) WHERE is_item AND len(w) > 0
), phrases AS (
    SELECT id, n, unnest(range(len(w))) AS i, unnest([w[j + 1:j + n] FOR j IN range(len(w))]) phrase
    FROM texts, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, list(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(i, i + n)) word FROM phrases JOIN windows USING (n, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(len(hit), 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       coalesce(len([i FOR i IN hit IF NOT list_contains(hit, i - 1)]), 0) AS n_spans
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i + 1:i + 3], ' ') FOR i IN range(greatest(len(w) - 2, sign(len(w))))]
    ) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS ls
    FROM documents
), repeats AS (
    SELECT doc_id, count(DISTINCT i + k) AS repeated FROM range(3) AS t(k), (
        FROM (SELECT doc_id, unnest(range(len(w) - 2)) AS i,
                     unnest([w[j + 1:j + 3] FOR j IN range(len(w) - 2)]) AS gram FROM split)
        QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
    ) GROUP BY doc_id
), counts AS (
    SELECT doc_id, lang, source, len(w) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(ls) AS n_lines,
           len(ls) - list_unique(ls)::BIGINT AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)
), signals AS (
    SELECT doc_id, lang, source, s.*, 1.005::DOUBLE / 0.995 AS g,
           IF(value > 0, 2 * pow(g, ceil(ln(nullif(value, 0)) / ln(g))) / (g + 1), 0) AS rounded
    FROM counts, (VALUES (1, 'mean_word_length', word_chars / n_words, 0.5),
                         (2, 'symbols_per_word', n_symbols / n_words, 0.05),
                         (3, 'duplicate_line_share', n_dup_lines / n_lines, 0.2),
                         (4, 'repeated_word_share', n_repeat_words / n_words, 0.1)
    ) AS s(place, signal, value, spread) WHERE n_words > 0
), quartiles AS (
    SELECT *, CASE WHEN count(*) OVER own >= 50 THEN quantile_disc(rounded, [.25, .75]) OVER own
                   WHEN count(*) OVER wide >= 50 THEN quantile_disc(rounded, [.25, .75]) OVER wide
                   ELSE quantile_disc(rounded, [.25, .75]) OVER (PARTITION BY signal) END AS q,
           3 * greatest(q[2] - q[1], spread) AS margin
    FROM signals
    WINDOW own AS (PARTITION BY signal, lang, source), wide AS (PARTITION BY signal, lang)
), outside AS (
    SELECT doc_id, string_agg(signal, ',' ORDER BY place) AS broken FROM quartiles
    WHERE value > q[2] + margin OR place = 1 AND value < q[1] - margin GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND broken IS NULL AS kept, coalesce(broken, '') AS outliers
FROM counts LEFT JOIN outside USING (doc_id)
"""


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_production_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return load_vocabulary(path, END_ID, by_word=True)


def compute_token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the token ids in ``read_token_files`` output with their CRC32 checksum."""
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched words, benchmark items and spans."""
    contamination_df = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(spans)) AS n_spans",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    return assign_shards(load(spark, data_dir), SHARDS)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under a class bigram model and a unigram baseline."""
    docs = load(spark, data_dir)
    held_out_expr = _is_in_fold(2, of=7)
    scores = score_texts(docs, train_class_model(docs.filter(f"NOT {held_out_expr}")))
    return scores.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "* EXCEPT (doc_id)"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's probability of being high quality and apply ``MIN_QUALITY_SCORE``."""
    docs = load(spark, data_dir)
    held_out_expr = _is_in_fold(0, of=5)
    model = train_quality_model(
        docs, load(spark, data_dir, "labels").filter(f"NOT {held_out_expr}")
    )
    prediction_expr = f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted"
    return score_quality(docs, model).selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "score", prediction_expr
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(load(spark, data_dir), folder, load_production_vocabulary())
    return compute_token_checksums(read_token_files(spark, folder))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = with_columns(load(spark, data_dir), held_out=_is_in_fold(2, of=4))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index the records by URL and time."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), folder)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index_captures(read_archives(spark, folder)).select(
        *record_cols, "url_key", "position", "visit"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = load(spark, data_dir)
    return mix_sources(docs, repetition_rates(docs))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(load(spark, data_dir), SIMILARITY)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's counts and whether it passes the base rules and its group's thresholds."""
    counts_df = quality_rules.measure(load(spark, data_dir)).drop("text")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.apply_quality_rules(counts_df).selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(outliers, ',') AS outliers",
    )


def _is_in_fold(fold: int, of: int) -> str:
    return f"(crc32(CAST(doc_id AS string)) % {of} <=> {fold})"
