"""Link analysis for users who share bank accounts.

An account is identified by its source and account number. Users are linked through one node per
account rather than pairwise, so the edge count grows linearly with the number of holders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    find_nearest_seeds,
)
from tillwatch.sources.scratch import prepare_for_skew_join, materialize

# The length prefix stops ("ab", "c") colliding with ("a", "bc"). Null if the row has no account.
_ACCOUNT_KEY = "concat(length(source), ':', source, nullif(no_rekening, ''))"


def find_linked_user_groups(
    silver: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each user's group, keyed by its smallest user id, with its user and account counts."""
    user_accounts = materialize(_distinct_user_accounts(silver))
    accounts = prepare_for_skew_join(
        user_accounts.filter("account IS NOT NULL")
        .groupBy("account")
        .agg(*alias_columns(first="min(user_id)"))
    )
    links = (
        user_accounts.join(accounts, "account")
        .filter("user_id <> first")
        .select("user_id", "first")
    )
    roots = connected_components(links, edges_per_task).toDF("user_id", "root")

    # Count each account once, under the holder with the smallest user id.
    users = (
        user_accounts.selectExpr("user_id", "0 AS accounts")
        .union(accounts.selectExpr("first", "1"))
        .groupBy("user_id")
        .agg(*alias_columns(accounts="sum(accounts)"))
    )
    members = with_columns(
        users.join(roots, "user_id", "left"), group_id="coalesce(root, user_id)"
    )
    groups = members.groupBy("group_id").agg(
        *alias_columns(group_users="count(*)", group_accounts="sum(accounts)")
    )
    return members.join(prepare_for_skew_join(groups), "group_id").select(
        "user_id", *groups.columns
    )


def compute_fraud_proximity(
    silver: DataFrame, labels: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the minimum shared-account hops from each user to a user with confirmed fraud.

    ``labels`` holds one ``is_fraud`` value per transaction id. Unreachable users are excluded.
    """
    fraud_transactions = silver.join(
        labels.filter("is_fraud"), "transaction_id", "left_semi"
    )
    fraud_users = materialize(
        fraud_transactions.filter("user_id <> ''").select("user_id").distinct()
    )
    user_accounts = materialize(
        _distinct_user_accounts(silver).filter("account IS NOT NULL")
    )
    shared_accounts = prepare_for_skew_join(
        user_accounts.groupBy("account").count().filter("count > 1")
    )
    edges = user_accounts.join(shared_accounts, "account").selectExpr(
        "'u' || user_id", "'a' || account"
    )
    nearest_seeds = find_nearest_seeds(
        edges, fraud_users.selectExpr("'u' || user_id"), edges_per_task
    )
    linked_users = nearest_seeds.filter("distance > 0 AND node LIKE 'u%'").selectExpr(
        "substring(node, 2)", "int(distance div 2)", "substring(seed, 2)"
    )
    return fraud_users.selectExpr(
        "user_id", "0 AS hops", "user_id AS nearest_user_id"
    ).union(linked_users)


def _distinct_user_accounts(silver: DataFrame) -> DataFrame:
    return (
        silver.filter("user_id <> ''")
        .select("user_id", *alias_columns(account=_ACCOUNT_KEY))
        .distinct()
    )
