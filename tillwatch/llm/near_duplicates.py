"""Near-duplicate detection using locality-sensitive hashing (LSH) of HyperMinHash sketches.

1. Deduplicate documents with identical shingle sets.
2. Split the remaining sketches into bands; documents with an equal band share a bucket.
3. Compare every bucket member with the bucket's *pivot*, its smallest ``doc_id``. This resolves a
   cluster of near duplicates of any size in linear time.
4. In buckets that still span several connected components, compare the remaining pairs, skipping
   those within the same component.
5. Text shared by many documents creates *skewed* buckets with too many such pairs. Regroup their
   members by their rarest shingles (prefix filtering), which loses no matches. No bucket is capped.

Each comparison estimates similarity from the sketches and, if it is high, verifies it on the full
shingle sets. Comparisons run in *tiles*, each a pair of bounded-size blocks of a bucket, so a large
bucket is spread over many tasks. A tile emits only the edges that merge components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillwatch.functions.keys import first_per_key
from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.llm.batches import Batches, group_batches_by_key, apply_text_udf
from tillwatch.llm.hyperminhash import NUM_BUCKETS
from tillwatch.llm.shingles import (
    SimilarityConfig,
    verify_candidate_pairs,
    compute_shingle_sketches,
    find_candidate_docs,
)
from tillwatch.operators.graph import connected_components
from tillwatch.sources.scratch import materialize

# Maximum number of ids to broadcast when filtering texts; larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# Long documents occupy multiple slots in a block, which bounds memory per block.
_TILE_SLOTS_EXPR = "ceil(n_shingles / 4096)"
_BUCKET_KEYS = ["bucket", "band"]
_MEMBER_COLUMNS = [*_BUCKET_KEYS, "doc_id", "places", "component", "team"]
_SIGNATURE_FIELD_TYPES = {
    "n_shingles": "long",
    "fingerprint": "binary",
    "registers": "binary",
    "shingles": "array<long>",
}


def near_duplicate_groups(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component of near duplicates, and
    that document is kept.

    Null texts and texts without words never match, not even each other. Texts are not truncated.
    Rows with the same ``doc_id`` count as one document, which can match on any of its texts. Rows
    with a null ``doc_id`` are kept, with a null component. Other columns are ignored, and empty
    input gives empty output.
    """
    sketches_df = materialize(
        _compute_signatures(
            docs_df, similarity, ["n_shingles", "fingerprint", "registers"]
        )
    )
    valid_df = sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    deduplicated_df = materialize(first_per_key(valid_df, ["fingerprint"], "doc_id"))
    exact_edges_df = (
        valid_df.join(
            deduplicated_df.selectExpr("fingerprint", "doc_id AS original"),
            "fingerprint",
        )
        .filter("doc_id != original")
        .select("doc_id", "original")
    )

    members_df = _materialize_ids(_find_candidate_buckets(deduplicated_df, similarity))
    texts_df = _filter_by_doc_ids(
        docs_df.select("doc_id", "text"), members_df.select("doc_id").distinct(), "semi"
    )
    signatures_df = _compute_signatures(
        texts_df, similarity, list(_SIGNATURE_FIELD_TYPES)
    )
    sets = materialize(
        first_per_key(signatures_df, ["doc_id", "fingerprint"], "doc_id")
    )

    pivot_tiles_df = _assign_tiles(
        _with_block_counts(_group_by_pivot(members_df), similarity)
    )
    pivot_components_df = connected_components(
        _verify_candidate_pairs(pivot_tiles_df, sets, similarity)
    )
    remaining_tiles_df = _assign_remaining_tiles(
        _exclude_pivots(members_df, pivot_components_df), sets, similarity
    )
    remaining_edges_df = _verify_candidate_pairs(
        _shortlisted(remaining_tiles_df, sets, similarity), sets, similarity
    )

    components_df = connected_components(
        exact_edges_df.union(pivot_components_df).union(remaining_edges_df)
    )
    return sketches_df.join(
        components_df.toDF("doc_id", "root"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per :func:`near_duplicate_groups` group, plus rows with a null id."""
    dropped_ids_df = (
        near_duplicate_groups(docs_df, similarity).filter("NOT kept").select("doc_id")
    )
    repeated_ids_df = (
        docs_df.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    retained_df = _filter_by_doc_ids(docs_df, dropped_ids_df, "anti")
    if repeated_ids_df.isEmpty():
        return retained_df
    packed_df = retained_df.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "struct(*) AS doc"
    )
    deduplicated_df = first_per_key(packed_df, ["doc_id"], "to_json(doc)").select(
        "doc.*"
    )
    return deduplicated_df.union(retained_df.filter("doc_id IS NULL"))


def _compute_signatures(
    docs_df: DataFrame, similarity: SimilarityConfig, fields: Sequence[str]
) -> DataFrame:
    signature = apply_text_udf(
        lambda texts: compute_shingle_sketches(texts, similarity.shingle_words)
        .select(fields)
        .to_struct_array(),
        ", ".join(f"{name} {_SIGNATURE_FIELD_TYPES[name]}" for name in fields),
    )
    signatures_df = docs_df.select(
        col("doc_id").cast("long"), signature.alias("described")
    )
    return signatures_df.select("doc_id", "described.*")


def _materialize_ids(rows: DataFrame) -> DataFrame:
    """Materialize one file per core to avoid small files, as shuffles are sized for full texts."""
    return materialize(rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism))


def _filter_by_doc_ids(docs_df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a ``semi`` or ``anti`` join on ``doc_id``, broadcasting small id sets to avoid a shuffle."""
    ids = _materialize_ids(ids)
    right_df = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs_df.join(right_df, docs_df["doc_id"] == ids["doc_id"], how)


def _find_candidate_buckets(
    sketches_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, with each bucket's pivot as ``first``."""
    band_bytes = 2 * similarity.band_rows
    bands_df = sketches_df.selectExpr(
        "*", f"explode(sequence(0, {NUM_BUCKETS // similarity.band_rows - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "doc_id",
        f"{_TILE_SLOTS_EXPR} AS places",
    )
    id_ranges_df = bands_df.groupBy("bucket", "band").agg(
        *alias_columns(first="min(doc_id)", last="max(doc_id)")
    )
    return bands_df.join(
        _materialize_ids(id_ranges_df.filter("first < last").drop("last")),
        ["bucket", "band"],
    )


def _group_by_pivot(members_df: DataFrame) -> DataFrame:
    """Merge all buckets that have the same pivot into a single bucket."""
    return members_df.selectExpr(
        "first AS bucket",
        "0 AS band",
        "doc_id",
        "places",
        "doc_id AS component",
        "bigint(doc_id != first) AS team",
    ).distinct()


def _exclude_pivots(members_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Remove each bucket's pivot and set ``team`` to each remaining member's component."""
    non_pivots_df = members_df.filter("doc_id != first").join(
        components_df.toDF("doc_id", "root"), "doc_id", "left"
    )
    return with_columns(
        non_pivots_df, component="nvl(root, doc_id)", team="nvl(root, doc_id)"
    ).select(*_MEMBER_COLUMNS)


def _with_block_counts(
    members_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep buckets with multiple ``team`` groups and add ``probing`` and ``resting`` block counts.

    Members of the same group need not be compared, so only those outside a bucket's largest group
    are flagged as ``probes`` and compared with all other members. ``probing`` counts their blocks,
    and ``resting`` counts the blocks of the largest group.
    """
    members_df = _materialize_ids(members_df)
    group_sizes_df = members_df.groupBy(*_BUCKET_KEYS, "team").agg(
        *alias_columns(places="sum(places)")
    )
    block_counts_df = group_sizes_df.groupBy(*_BUCKET_KEYS).agg(
        *alias_columns(
            largest="max(struct(places, team)).team",
            probing=f"ceil((sum(places) - max(places)) / {similarity.block_size})",
            resting=f"ceil(max(places) / {similarity.block_size})",
        )
    )
    multi_group_df = members_df.join(
        _materialize_ids(block_counts_df.filter("probing > 0")), _BUCKET_KEYS
    )
    return with_columns(multi_group_df, probes="team != largest")


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Assign tiles so each probing member is paired once with every other member of its bucket.

    ``side`` is -1 for a tile's left block, 1 for its right, and 0 if the tile has one block.
    """
    block_expr = (
        "IF(probes, pmod(hash(doc_id), probing), probing + pmod(hash(doc_id), resting))"
    )
    other_blocks_expr = "explode(sequence(0L, probing + IF(probes, resting, 0) - 1))"
    return with_columns(
        members_df, block=block_expr, other=other_blocks_expr
    ).selectExpr(
        "xxhash64(bucket, band, least(block, other), greatest(block, other)) AS tile",
        "band",
        "doc_id",
        "component",
        "int(sign(block - other)) AS side",
    )


def _assign_remaining_tiles(
    members_df: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign tiles covering all candidate pairs across ``team`` groups, even in skewed buckets.

    In skewed buckets, documents that share a rare shingle get their own tile. Only documents whose
    prefix includes frequent shingles, and so are almost all boilerplate, stay in the skewed bucket.
    """
    members_df = _with_block_counts(members_df, similarity)
    skewed_df = _materialize_ids(members_df.filter("probing > 1"))
    regular_tiles_df = _assign_tiles(members_df.filter("probing = 1"))
    if skewed_df.isEmpty():
        return regular_tiles_df
    prefix_shingles_df = _materialize_ids(
        _select_prefix_shingles(skewed_df, sets, similarity)
    )
    shingle_tiles_df = (
        prefix_shingles_df.filter(f"load <= {similarity.block_size}")
        .groupBy("shingle")
        .agg(
            *alias_columns(holders="sort_array(collect_set(struct(doc_id, component)))")
        )
        .filter("size(holders) > 1")
        .select("holders")
        .distinct()
        .selectExpr(
            "xxhash64(holders) AS tile", "0 AS band", "inline(holders)", "0 AS side"
        )
    )
    boilerplate_ids_df = prefix_shingles_df.filter(
        f"load > {similarity.block_size}"
    ).select("doc_id")
    fallback_df = skewed_df.join(boilerplate_ids_df, "doc_id", "semi").select(
        *_MEMBER_COLUMNS
    )
    return regular_tiles_df.unionByName(shingle_tiles_df).unionByName(
        _assign_tiles(_with_block_counts(fallback_df, similarity))
    )


def _select_prefix_shingles(
    members_df: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select enough of each member's rarest shingles that any matching pair shares a selected one.

    This is the prefix filter of Chaudhuri et al. (2006). Shingles that occur in only one component
    rank as the rarest, and are omitted because they cannot connect it to another component.
    """
    doc_shingles_df = (
        sets.join(members_df.select("doc_id", "component").distinct(), "doc_id")
        .selectExpr(
            "*", f"{_TILE_SLOTS_EXPR} AS places", "explode(shingles) AS shingle"
        )
        .select("doc_id", "component", "n_shingles", "places", "shingle")
    )
    shingle_stats_df = doc_shingles_df.groupBy("shingle").agg(
        *alias_columns(load="sum(places)", is_shared="min(component) < max(component)")
    )
    shared_shingles_df = doc_shingles_df.join(
        _materialize_ids(shingle_stats_df.filter("is_shared").drop("is_shared")),
        "shingle",
    )
    rank_expr = "dense_rank() OVER (PARTITION BY doc_id ORDER BY load DESC, shingle)"
    return with_columns(shared_shingles_df, rank=rank_expr).filter(
        f"100 * rank >= {similarity.min_percent} * n_shingles"
    )


def _partition_by_tile(seats: DataFrame, sets: DataFrame) -> DataFrame:
    return seats.join(sets, "doc_id").repartition("tile").sortWithinPartitions("tile")


def _shortlisted(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep tile assignments with a sketch match, so full shingle sets are shuffled only as needed."""
    columns = seats.columns

    def filter_candidates(batches: Batches) -> Batches:
        for tile in group_batches_by_key(batches, "tile"):
            if (is_candidate := find_candidate_docs(tile, similarity)).any():
                yield tile.select(columns).filter(is_candidate)

    return _partition_by_tile(seats, sets.drop("shingles")).mapInArrow(
        filter_candidates, seats.schema
    )


def _verify_candidate_pairs(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def generate_edges(batches: Batches) -> Batches:
        for tile in group_batches_by_key(batches, "tile"):
            if edges := list(verify_candidate_pairs(tile, similarity)):
                yield pa.record_batch(
                    [list(map(max, edges)), list(map(min, edges))], ["a", "b"]
                )

    return _partition_by_tile(seats, sets).mapInArrow(generate_edges, "a long, b long")
