"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tillwatch.operators import features, marts, messages
from tillwatch.operators.health import CRITICAL_RULES, evaluate_rules
from tillwatch.queries import fraud, health, ingestion, quality, reporting
from tillwatch.sources.datasets import load, load_silver


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_validation_parses_once_in_jvm_without_shuffle(spark, odd_dir):
    decoded_df = messages.decode_transactions(
        load(spark, odd_dir, "transaction_messages")
    )
    validation_df = ingestion.validate_payloads(spark, odd_dir)
    for df in (validation_df, messages.select_valid_rows(decoded_df, "amount")):
        assert get_physical_plan(df).count("parseJson(concat(") == 1
        assert "Python" not in get_physical_plan(df)
        assert count_shuffles(df) == 0


def test_plaintext_identifiers_are_never_shuffled(spark, odd_dir):
    tokenized_df = ingestion.tokenize_identifiers(spark, odd_dir)
    assert count_shuffles(tokenized_df) == 0
    assert get_physical_plan(tokenized_df).count("ArrowEvalPython") == 1


def test_fraud_features_and_velocity_alerts_each_shuffle_once(spark, odd_dir):
    cities_df = load(spark, odd_dir, "city_locations")
    assert (
        count_shuffles(features.fraud_features(load_silver(spark, odd_dir), cities_df))
        == 1
    )
    assert count_shuffles(fraud.velocity_alerts(spark, odd_dir)) == 1


def test_hot_key_features_share_shuffles(slicing_spark, odd_dir):
    silver_df = load_silver(slicing_spark, odd_dir)
    cities_df = load(slicing_spark, odd_dir, "city_locations").hint("broadcast")
    features_df = features.fraud_features(silver_df, cities_df)
    assert (
        "_slice" in get_physical_plan(features_df) and count_shuffles(features_df) <= 7
    )


def test_quality_checks_and_health_rules_avoid_redundant_scans(spark, odd_dir):
    assert (
        get_physical_plan(quality.quality_gate(spark, odd_dir)).count("FileScan") <= 7
    )
    evaluations_df = evaluate_rules(
        load(spark, odd_dir, "metric_samples"), CRITICAL_RULES
    )
    assert get_physical_plan(evaluations_df).count("FileScan") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, capsys):
    staging_df = marts.stage_transactions(load_silver(spark, odd_dir))
    marts.source_dimension(staging_df).explain("formatted")
    assert (
        "struct<transaction_timestamp:timestamp,source:string>"
        in capsys.readouterr().out
    )
    health.job_down_alerts(spark, odd_dir).explain("formatted")
    assert "EqualTo(metric,up)" in capsys.readouterr().out


@pytest.mark.parametrize("query", [reporting.top_users, reporting.recent_alerts])
def test_top_n_queries_avoid_global_sort(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_evidence_arrays_are_parsed_in_single_pass(spark, odd_dir):
    plan = get_physical_plan(
        messages.decode_alerts(load(spark, odd_dir, "alert_messages"))
    )
    assert plan.count("from_json(") == 1
    # Each array keeps one fallback cast for messages that only the exact parser accepts.
    assert plan.count("as array<string>)") == 3
