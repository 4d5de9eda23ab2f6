from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
    words_of,
)
from tests.support import collect_dicts, collect_tuples
from tillwatch.llm import hyperminhash, near_duplicates
from tillwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillwatch.llm.shingles import SimilarityConfig

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Build duplicates, variants around the threshold, an overlap chain and shared boilerplate."""
    numbered_words = [f"w{i}" for i in range(23)]
    chain_words = generate_text("chain", 400).split()
    texts = [
        *[
            generate_text("copied", 50),
            generate_text("copied", 50).upper().replace(" ", "\n "),
        ]
        * 10,
        *(
            apply_random_edits(generate_text("crowd", 150), seed, 1 + seed % 5)
            for seed in range(120)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{generate_text('passage', 70)} {generate_text(seed, 3 + seed % 20)}"
            for seed in range(100)
        ),
        # Sharing 17 of 20 shingles exactly meets the 85% threshold; 17 of 21 falls below it.
        *(
            " ".join(words)
            for words in (
                numbered_words[:19],
                numbered_words[:22],
                numbered_words[::-1],
            )
        ),
        " ".join(numbered_words[::-1][:19]),
        *["a b", "A  b", "a", "a b c", "", "", None, None],
    ]
    random.Random(0).shuffle(texts)
    return texts


def reference_duplicate_groups(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    n = similarity.shingle_words
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + bool(words))}
        for words in map(words_of, texts)
    ]
    roots = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.min_percent * len(
            left | right
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)]


def sketches(*hash_sets: np.ndarray) -> np.ndarray:
    set_ids = np.repeat(
        np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets]
    )
    return hyperminhash.sketch(np.concatenate(hash_sets), set_ids, len(hash_sets))


@pytest.mark.parametrize(
    "similarity", [STRICT_SIMILARITY._replace(block_size=8), SimilarityConfig()]
)
def test_groups_match_all_pairs_comparison(spark, similarity):
    texts = make_near_duplicate_texts()
    expected = reference_duplicate_groups(texts, similarity)
    assert (
        collect_tuples(near_duplicate_groups(documents(spark, texts), similarity))
        == expected
    )
    assert 20 < sum(is_kept for *_, is_kept in expected) < len(texts) - 100


def test_shared_boilerplate_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    def make_text(doc_id: int) -> str:
        return " ".join(
            [generate_text("passage", 120), *(f"own{doc_id}x{n}" for n in range(30))]
        )

    texts = [
        *map(make_text, range(600)),
        *(apply_random_edits(make_text(doc_id), doc_id, 3) for doc_id in range(20)),
    ]
    candidate_counts = []
    original_shortlisted = near_duplicates._shortlisted

    def spy_shortlisted(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_shortlisted(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_shortlisted", spy_shortlisted)
    groups_df = near_duplicate_groups(
        documents(spark, texts), STRICT_SIMILARITY._replace(block_size=8)
    )
    assert collect_tuples(groups_df) == reference_duplicate_groups(
        texts, STRICT_SIMILARITY
    )
    assert candidate_counts[0] < len(texts)


@pytest.mark.parametrize("union", [20, 200, 20_000])
def test_pairs_at_threshold_share_lsh_band_and_exceed_min_estimate(union):
    rng = np.random.default_rng(0)
    estimates = []
    band_rows = STRICT_SIMILARITY.band_rows
    for _ in range(200):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        left, right = sketches(hashes[: union * 95 // 100], hashes[union * 10 // 100 :])
        estimates += [
            *hyperminhash.estimate_jaccard(left, right[None], np.array([union * 0.9]))
        ]
        assert (
            (left == right)[: len(left) // band_rows * band_rows]
            .reshape(-1, band_rows)
            .all(axis=1)
            .any()
        )
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)
    assert min(estimates) > STRICT_SIMILARITY.min_estimate


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = sketches(
        *np.random.default_rng(1).integers(0, 2**64, (600, 2000), np.uint64)
    )
    left_sketches = registers[:300]
    right_sketches = registers[300:]
    sizes = np.full(300, 2000)
    collision_rate = np.mean([right_sketches == left for left in left_sketches])
    corrected = np.mean(
        [
            hyperminhash.estimate_jaccard(left, right_sketches, sizes)
            for left in left_sketches
        ]
    )
    assert collision_rate > 1e-4 and abs(corrected) < collision_rate / 10


def test_handles_edge_case_rows(spark):
    # Document 2 has two texts, so it links documents 1 and 3 into one connected component.
    linked_rows = [
        {"doc_id": n, "text": generate_text(seed, 40)}
        for n, seed in zip((1, 2, 2, 3), "aabb")
    ]
    docs = with_extra_columns(
        documents(spark, [*linked_rows, *make_edge_case_rows()]),
        "described",
        "root",
        "kept",
    )
    groups_df = near_duplicate_groups(docs, STRICT_SIMILARITY)
    assert groups_df.count() == docs.count()
    assert collect_tuples(groups_df.filter("NOT kept"), "doc_id", "component_id") == [
        (2, 1),
        (2, 1),
        (3, 1),
    ]
    assert groups_df.filter("kept AND component_id IS DISTINCT FROM doc_id").isEmpty()


def test_keeps_one_row_per_group_with_broadcast_disabled(slicing_spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    long_near_duplicate = {
        "doc_id": 2000,
        "text": apply_random_edits(generate_text("long", 30_000), 0, 100),
    }
    extra_cols = ("doc", "kept", "count", "_place")
    docs = with_extra_columns(
        documents(slicing_spark, [*make_edge_case_rows(), long_near_duplicate]),
        *extra_cols,
    )
    deduped_df = drop_near_duplicates(docs)
    assert collect_tuples(deduped_df, "doc_id") == [
        (None,),
        (None,),
        *((n,) for n in range(999, 1011)),
    ]
    assert_extra_columns_preserved(deduped_df, *extra_cols)


def test_handles_empty_input(spark):
    assert collect_dicts(drop_near_duplicates(documents(spark, []))) == []
