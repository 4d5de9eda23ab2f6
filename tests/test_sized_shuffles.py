"""Test that shuffle partitions for groupings and joins on transaction ID scale with row count."""

from __future__ import annotations

import pytest

from tillwatch.functions.keys import first_per_key
from tillwatch.session import TASK_ROWS_SETTING, sized_shuffles


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_shuffle_conf(session):
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return tuple(map(session.conf.get, conf_keys))


def test_hot_key_is_reduced_map_side_before_shuffle(session):
    df = session.range(2000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    with sized_shuffles(session, 2000):
        deduped_df = first_per_key(df, ["key"], "id")
        assert deduped_df.rdd.getNumPartitions() == 20
    post_shuffle, pre_shuffle = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange ")[:2]
    )
    assert "Partial" in pre_shuffle and "Partial" not in post_shuffle


def test_small_inputs_leave_session_conf_unchanged(session):
    with sized_shuffles(session, 800):
        assert get_shuffle_conf(session) == ("8", "true")


def test_conf_is_restored_after_exception_and_overlapping_contexts(session):
    with pytest.raises(ValueError), sized_shuffles(session, 2000):
        raise ValueError
    assert get_shuffle_conf(session) == ("8", "true")

    first_context = sized_shuffles(session, 2000)
    first_context.__enter__()
    with sized_shuffles(session, 3000):
        first_context.__exit__(None, None, None)
        assert get_shuffle_conf(session) == ("30", "false")
    assert get_shuffle_conf(session) == ("8", "true")
