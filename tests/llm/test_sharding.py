from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_tuples
from tillwatch.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_maglev_table,
    write_shards,
)


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_maglev_table(range(300)))
    assert set(slot_counts) == set(range(300))
    assert set(slot_counts.values()) == {DEFAULT_SLOTS // 300, DEFAULT_SLOTS // 300 + 1}


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    before = build_maglev_table(range(50))
    after = build_maglev_table(set(range(50)) - {17})
    assert 17 not in after
    assert (
        sum(old != new for old, new in zip(before, after) if old != 17)
        < 0.01 * DEFAULT_SLOTS
    )


def test_maglev_table_is_independent_of_shard_order():
    assert build_maglev_table([3, 1, 2, 1], slots=101) == build_maglev_table(
        [1, 2, 3], slots=101
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 100), (3, 1), (0, 101), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(range(shards), slots)


def test_assigns_each_row_to_the_shard_that_owns_its_slot(spark):
    rows = [*map(str, range(900)), *make_edge_case_rows()]
    sharded_df = assign_shards(
        with_extra_columns(documents(spark, rows), "slot", "shard", "col"), range(4)
    )
    table = build_maglev_table(range(4))
    actual = collect_tuples(sharded_df, "xxhash64(doc_id)", "slot", "shard")
    assert len(actual) == len(rows)
    assert all(
        (slot, shard) == (key % DEFAULT_SLOTS, table[slot])
        for key, slot, shard in actual
    )
    assert min(Counter(shard for _, _, shard in actual).values()) > 180
    assert_extra_columns_preserved(sharded_df, "col")


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(assign_shards(documents(spark, []), range(4))) == []


def test_write_shards_round_trips_rows(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, make_edge_case_rows()), range(3), slots=101
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_tuples(sharded_df)
