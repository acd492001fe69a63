"""Algorithms on the bipartite graph of users and merchants connected by failed payments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from centavo.functions.rules import IS_FAILED
from centavo.functions.sql import literal, aliased_columns
from centavo.operators.anomalies import Alert
from centavo.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    spread_join,
)
from centavo.sources.workspace import Materializer, materialize, scratch

# Checkpoint scores at least this often to limit query plan size and recomputation after an executor is lost.
_STEPS_PER_CHECKPOINT = 5


def failure_rings(payments: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find rings: connected components of user-merchant pairs with at least ``min_failures`` failed payments.

    A ring's id is its minimum user id. Each merchant's users are first linked to the one with the minimum id, which
    removes merchants from the search without enumerating all user pairs.
    """
    failure_counts = (
        payments.filter(IS_FAILED).groupBy("user_id", "merchant_id").count()
    )
    with scratch(payments.sparkSession, "rings") as checkpoint:
        edges = checkpoint(
            failure_counts.filter(f"count >= {min_failures:d}").drop("count")
        )
        # No key below has more rows than twice the edge count, so small graphs can skip hot key detection.
        hot_keys = (
            HotKeys()
            if 2 * edges.count() <= get_hot_key_threshold(payments.sparkSession)
            else None
        )

        merchants = edges.groupBy("merchant_id").agg(
            *aliased_columns(parent="min(user_id)")
        )
        user_edges = spread_join(
            edges, merchants, ["merchant_id"], hot=hot_keys
        ).selectExpr("user_id AS child", "parent")
        roots = connected_components(
            user_edges.filter("child > parent"), checkpoint, hot_keys
        )

        users = edges.selectExpr(
            "'user' AS member_type", "user_id AS member_id", "user_id AS child"
        ).distinct()
        members = users.union(
            merchants.selectExpr("'merchant'", "merchant_id", "parent")
        )
        members_with_roots = spread_join(members, roots, ["child"], "left", hot_keys)
        rings = members_with_roots.selectExpr(
            "member_type", "member_id", "coalesce(parent, child) AS ring_id"
        )
        rings = materialize(rings, "rings")

    ring_sizes = rings.groupBy("ring_id").agg(
        *aliased_columns(
            ring_users="count_if(member_type = 'user')",
            ring_merchants="count_if(member_type = 'merchant')",
        )
    )
    return spread_join(rings, ring_sizes, ["ring_id"], hot=hot_keys).select(
        *rings.columns, "ring_users", "ring_merchants"
    )


def connected_components(
    edges: DataFrame, checkpoint: Materializer, hot_keys: HotKeys | None
) -> DataFrame:
    """Update ``child > parent`` edges until every node points directly to the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never increases, and a chain of n nodes takes about log2(n) iterations.
    """

    def with_min_parent(edges: DataFrame, node_column: str) -> DataFrame:
        min_parents = edges.groupBy(*aliased_columns(node="child")).agg(
            *aliased_columns(lowest="min(parent)")
        )
        return spread_join(
            edges.selectExpr("*", f"{node_column} AS node"),
            min_parents,
            ["node"],
            "left",
            hot_keys,
        )

    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = with_min_parent(edges, "parent").selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        )
        joined = with_min_parent(large_star_edges, "child")
        edges = checkpoint(
            joined.selectExpr(
                "if(parent = lowest, child, parent) AS child", "lowest AS parent"
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(unsettled="any(has_parent) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def propagate_risk(
    payments: DataFrame,
    now: datetime,
    alert: Alert = Alert(),
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Propagate risk from flagged users over failed payments with ``steps`` iterations of personalised PageRank.

    The graph is bipartite, so each side's scores depend only on the other side's scores from the previous step.
    Storing two consecutive steps in each row therefore advances the whole graph with one join per step, with edges
    stored in only one direction.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    failures_by_pair = payments.filter(IS_FAILED).groupBy("user_id", "merchant_id")
    edges = materialize(
        failures_by_pair.agg(
            *aliased_columns(weight="count(*)", recent=f"count_if({alert.covers(now)})")
        ),
        "risk-links",
    )
    hot_keys = {
        side: find_hot_keys(edges, [f"{side}_id"]) for side in ("user", "merchant")
    }
    # Each flagged user starts with a score of 1; scores are normalised by the flagged user count at the end.
    seed_scores = {
        "user": f"double(sum(recent) > {alert.threshold:d})",
        "merchant": "0D",
    }
    reset_probability = literal(1 - damping)
    damping_factor = literal(damping)

    def aggregate_scores(
        side: str, incoming_edges: DataFrame, score: str, next_score: str
    ) -> DataFrame:
        aggregations = aliased_columns(
            total_weight="sum(weight)", score=score, next_score=next_score
        )
        return incoming_edges.groupBy(f"{side}_id").agg(*aggregations)

    scores = {
        "user": aggregate_scores(
            "user",
            edges,
            seed_scores["user"],
            f"{reset_probability} * {seed_scores['user']}",
        )
    }
    flagged_count = scores["user"].selectExpr("greatest(sum(score), 1)").scalar()
    sender, receiver = "user", "merchant"
    for step in range(1, steps + 1):
        if (steps - step) % _STEPS_PER_CHECKPOINT == 0:
            scores[sender] = materialize(scores[sender], "risk-scores")
        incoming_edges = spread_join(
            edges, scores[sender], [f"{sender}_id"], hot=hot_keys[sender]
        )
        updates = (
            f"{reset_probability} * {seed_scores[receiver]} + {damping_factor} * sum({score} * weight / total_weight)"
            for score in ("score", "next_score")
        )
        scores[receiver] = aggregate_scores(receiver, incoming_edges, *updates)
        sender, receiver = receiver, sender

    # The side updated last has its final value in score; the other is one step behind and has it in next_score.
    leading_scores, lagging_scores = (
        scores[side].selectExpr(
            f"'{side}' AS member_type", f"{side}_id AS member_id", f"{score} AS score"
        )
        for side, score in ((sender, "score"), (receiver, "next_score"))
    )
    return leading_scores.union(lagging_scores).withColumn(
        "score", col("score") / flagged_count
    )
