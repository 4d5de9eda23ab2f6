"""Five-stage pipeline that turns raw documents into shuffled token files. Part of ``tillwatch.llm``.

Each stage takes the SparkSession, the previous stage's output, and the data directory.
All but the last preserve the input columns. Results are materialized between stages, so losing an
executor reruns only a few tasks of the current stage and does not recompute earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.mixing import mix_sources, repetition_rates, restore_shuffle
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.quality_rules import drop_low_quality
from tillwatch.llm.queries import (
    SIMILARITY,
    load,
    load_production_vocabulary,
    compute_token_checksums,
)
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.sources.scratch import materialize, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``."""
    return drop_near_duplicates(docs, SIMILARITY)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table in ``sf_dir`` by 5% or more."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; copies keep their ``doc_id``."""
    packed_df = docs.selectExpr("struct(*) AS doc", "doc_id", "text", "source")
    return mix_sources(packed_df, repetition_rates(docs)).select("doc.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the mixed documents to token files in shuffled order and return their checksums."""
    folder = folder or create_scratch_folder(spark, "tokens")
    shuffled_df = restore_shuffle(docs.select("doc_id", "text"))
    write_token_files(
        shuffled_df, folder, load_production_vocabulary(), order_by=["shuffle_key"]
    )
    return compute_token_checksums(read_token_files(spark, folder))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``; return one row per document written.

    Token files are written to ``folder``, which defaults to a scratch directory that is removed
    when the application exits. A stage that drops every row passes an empty DataFrame downstream.
    """
    docs = load(spark, sf_dir)
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, folder)
