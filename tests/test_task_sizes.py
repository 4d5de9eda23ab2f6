"""Tests that task count scales with input size while task size stays bounded and results are unchanged."""

from __future__ import annotations

import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import CITIES
from tests.support import at, frame, collect_tuples
from tillwatch import schemas
from tillwatch.models import classifier
from tillwatch.models.anomaly import compute_anomaly_scores
from tillwatch.models.behaviour import build_behaviour_features
from tillwatch.operators import velocity
from tillwatch.operators.features import fraud_features
from tillwatch.operators.metrics import REQUESTS_METRIC, compute_counter_rates
from tillwatch.operators.retention import FileSizePolicy
from tillwatch.operators.timelines import HOT_KEY_ROWS_CONF
from tillwatch.plans.compaction import compact_table
from tillwatch.session import TASK_ROWS_SETTING
from tillwatch.sources.folders import ParquetFolder
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.runner import Schedule
from tillwatch.streaming.velocity import start_velocity_detector

ROWS, TASKS = 2000, 20


@pytest.fixture
def frugal(spark):
    """Return a session configured to split ``ROWS`` rows across ``TASKS`` tasks."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(ROWS // TASKS))
    return session


def silver(spark, user="string(id % 200)"):
    return spark.range(ROWS, numPartitions=2).selectExpr(
        f"{user} AS user_id",
        "string(id) AS transaction_id",
        "timestamp_seconds(id * 2) AS transaction_timestamp",
        "string(id % 3) AS source",
        "IF(id % 7 = 0, 'Eastedge', 'Jakarta') AS location_city",
        "CAST(id AS decimal(18, 2)) AS amount",
    )


def get_max_stage_tasks(spark, job_group_id):
    """Return the maximum task count of any stage in a job group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def run_and_assert_parallelism(spark, action):
    """Run ``action``, assert that some stage had at least ``TASKS`` tasks, and return its result."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_stage_tasks(spark, job_group_id) >= TASKS
    return result


def test_window_activity_parallelism_scales_with_row_count(spark, frugal):
    actual = run_and_assert_parallelism(
        frugal, lambda: collect_tuples(velocity.window_activity(silver(frugal)))
    )
    assert actual == collect_tuples(velocity.window_activity(silver(spark)))


@pytest.mark.parametrize("partition_by", [None, "site"])
def test_compaction_sorts_in_parallel_and_writes_sorted_files(
    frugal, tmp_path, partition_by
):
    schema = {"id": "bigint", "noise": "string", "site": "string"}
    df = frugal.range(ROWS).selectExpr(
        "id", "sha2(string(id), 256) AS noise", "IF(id % 3 = 0, NULL, 'a b*') AS site"
    )
    table = ParquetFolder(str(tmp_path), partition_by)
    size_policy = FileSizePolicy(30_000, 100_000, 200_000)
    table.append(df.repartition(8))
    _, files_after = run_and_assert_parallelism(
        frugal, lambda: compact_table(frugal, table, at(), size_policy, ["id"])
    )

    assert collect_tuples(table.read(frugal, schema)) == collect_tuples(df)
    output_files = list((tmp_path / "_generations").rglob("*.parquet"))
    assert files_after == len(output_files) == (3 if partition_by else 2)
    for path in output_files:
        ids = pq.ParquetFile(path).read()["id"].to_pylist()
        assert ids == sorted(ids)
    assert not list((tmp_path / "_staging").rglob("*.parquet"))


def test_velocity_detector_parallelism_scales_with_batch_size(frugal, tmp_path):
    df = silver(frugal, user="string(id % 50)")
    source = ParquetFolder(f"{tmp_path}/silver")
    alerts = ParquetFolder(f"{tmp_path}/alerts")
    source.append(df)
    config = Schedule(f"{tmp_path}/stream", drain=True)
    query = start_velocity_detector(
        source.read_stream(frugal, dict(df.dtypes)), alerts, config
    )
    query.awaitTermination()

    assert get_max_stage_tasks(frugal, query.runId) >= TASKS
    closed_window_filter = f"unix_seconds(window_end) <= {2 * (ROWS - 1) - 15 * 60}"
    expected_df = velocity.velocity_alerts(df).filter(closed_window_filter)
    assert (
        collect_tuples(alerts.read(frugal, schemas.GOLD), *expected_df.columns)
        == collect_tuples(expected_df)
        != []
    )


def cities(spark):
    return frame(spark, schemas.CITIES, CITIES)


def test_behaviour_features_parallelism_scales_with_row_count(spark, frugal):
    actual = run_and_assert_parallelism(
        frugal,
        lambda: collect_tuples(
            build_behaviour_features(silver(frugal), cities(frugal))
        ),
    )
    assert actual == collect_tuples(
        build_behaviour_features(silver(spark), cities(spark))
    )


def test_training_examples_parallelism_scales_with_row_count(frugal):
    examples_df = run_and_assert_parallelism(
        frugal, lambda: classifier.build_examples(silver(frugal), cities(frugal))
    )
    assert collect_tuples(examples_df, "transaction_id") == collect_tuples(
        silver(frugal), "transaction_id"
    )


def test_anomaly_scores_parallelism_scales_with_row_count(spark, frugal):
    actual = run_and_assert_parallelism(
        frugal,
        lambda: collect_tuples(compute_anomaly_scores(silver(frugal), cities(frugal))),
    )
    assert actual == collect_tuples(
        compute_anomaly_scores(silver(spark), cities(spark))
    )


def test_hot_key_features_parallelism_scales_with_row_count(spark, frugal):
    def collect_features(session):
        return collect_tuples(
            fraud_features(silver(session, user="'pool'"), cities(session))
        )

    frugal.conf.set(HOT_KEY_ROWS_CONF, "100")
    assert run_and_assert_parallelism(
        frugal, lambda: collect_features(frugal)
    ) == collect_features(spark)


def test_counter_rates_parallelism_scales_with_sample_count(spark, frugal):
    def collect_rates(session):
        samples_df = session.range(ROWS // 2, numPartitions=2).selectExpr(
            f"'{REQUESTS_METRIC}' AS metric",
            "'source=' || id % 5 AS labels",
            "timestamp_seconds(id * 12) AS ts",
            "double(id % 400) AS sample_value",
        )
        return collect_tuples(compute_counter_rates(samples_df))

    assert (
        run_and_assert_parallelism(frugal, lambda: collect_rates(frugal))
        == collect_rates(spark)
        != []
    )


def get_max_rows_per_file(materialized_df):
    """Return the largest row count of any file in a materialized DataFrame, as a measure of task size."""
    return max(Counter(collect_tuples(materialized_df, "input_file_name()")).values())


def test_training_example_selection_limits_rows_per_task(frugal):
    examples_df = classifier.build_examples(silver(frugal), cities(frugal))
    assert examples_df.count() == ROWS
    assert get_max_rows_per_file(examples_df) < 2 * ROWS // TASKS


def test_anomaly_score_ranking_limits_rows_per_task(frugal):
    scores_df = compute_anomaly_scores(silver(frugal), cities(frugal))
    assert collect_tuples(scores_df, "count(*)", "count_if(is_outlier)") == [
        (ROWS, ROWS // 100)
    ]
    assert get_max_rows_per_file(scores_df) < 2 * ROWS // TASKS


def test_hot_key_exceeding_task_size_is_sliced_regardless_of_table_size(spark, frugal):
    def build_features(session):
        df = silver(session, user="IF(id % 9 = 0, 'pool', string(id))")
        return fraud_features(df, cities(session))

    frugal.conf.set(HOT_KEY_ROWS_CONF, "50")
    materialized_df = materialize(build_features(frugal))
    assert get_max_rows_per_file(materialized_df) < 2 * ROWS // TASKS
    assert collect_tuples(materialized_df) == collect_tuples(build_features(spark))


def test_task_count_accounts_for_users_beyond_max_listed_keys(frugal, monkeypatch):
    monkeypatch.setattr("tillwatch.operators.timelines.MAX_LISTED_KEYS", 3)
    frugal.conf.set(HOT_KEY_ROWS_CONF, "1")
    frugal.conf.set("spark.sql.shuffle.partitions", "2")
    materialized_df = materialize(
        fraud_features(silver(frugal, user="string(id div 2)"), cities(frugal))
    )
    assert materialized_df.count() == ROWS
    assert get_max_rows_per_file(materialized_df) < 2 * ROWS // TASKS
