"""User segmentation by spending category distribution.

Plain k-means often converges to a poor local optimum when there are more natural clusters than segments, and each
restart costs a full run. Users are therefore pre-clustered into a few dozen micro-clusters, which are then clustered
with many restarts. The best result is refined over all users.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from centavo.functions.rules import DOMAIN_CHECKS
from centavo.functions.sql import literal, aliased_columns
from centavo.schema import CATEGORIES
from centavo.sources.workspace import materialize

_SHARE_COLUMNS = tuple(f"{category.lower()}_share" for category in CATEGORIES)

_CLUSTERS_PER_SEGMENT = 8
_NUM_RESTARTS = 300
_MAX_ITERATIONS = 50
# Refinement has converged once at most this fraction of users would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01
# Without convergence, the result is still accepted if at most this fraction would be reassigned.
_MAX_MISPLACED_SHARE = 0.05


def segment_users(
    payments: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Run k-means on known-category shares and return each user's ``segment`` and ``distance`` to its centroid."""
    share_exprs = {
        share_col: f"count_if(category = {literal(category)}) / count(*)"
        for share_col, category in zip(_SHARE_COLUMNS, CATEGORIES)
    }
    by_user = payments.filter(DOMAIN_CHECKS["category"]).groupBy("user_id")
    profiles = materialize(
        by_user.agg(*aliased_columns(tx_count="count(*)", **share_exprs)),
        "user-profiles",
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "user_id", "tx_count", "0 AS segment", "0D AS distance"
        )

    # Shares are never null. Marking them non-nullable drops null checks that make the distance code too large to JIT.
    profiles = profiles.fillna(0.0, list(_SHARE_COLUMNS))
    centroids = _init_centroids(profiles, num_segments, seed)
    means, _ = _update_centroids(profiles, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        next_means, reassigned_fraction = _update_centroids(profiles, means, centroids)
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            break
        centroids, means = means, next_means
    else:
        if _update_centroids(profiles, means, centroids)[1] > _MAX_MISPLACED_SHARE:
            raise RuntimeError(
                f"the segments did not settle in {_MAX_ITERATIONS} steps; try another seed"
            )

    squared_distances = ", ".join(map(_squared_distance, means))
    assigned_df = profiles.selectExpr("*", f"{_nearest_centroid(centroids)} AS segment")
    return assigned_df.selectExpr(
        "user_id",
        "tx_count",
        "segment",
        f"sqrt(array({squared_distances})[segment]) AS distance",
    )


def _squared_distance(centre: np.ndarray) -> str:
    return " + ".join(
        f"pow({share_col} - {literal(value)}, 2)"
        for share_col, value in zip(_SHARE_COLUMNS, centre.tolist())
    )


def _nearest_centroid(centroids: np.ndarray) -> str:
    distance_structs = (
        f"struct({_squared_distance(centroid)}, {index} AS number)"
        for index, centroid in enumerate(centroids)
    )
    return f"array_min(array({', '.join(distance_structs)})).number"


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one k-means iteration over all users and return the new centroids and the fraction of users reassigned."""
    agg_exprs = aliased_columns(
        users="count(*)",
        moved="count_if(segment != before)",
        **{name: f"avg({name})" for name in _SHARE_COLUMNS},
    )
    assigned_df = profiles.selectExpr(
        "*",
        f"{_nearest_centroid(centroids)} AS segment",
        f"{_nearest_centroid(prev_centroids)} AS before",
    )
    segment_stats = assigned_df.groupBy("segment").agg(*agg_exprs).collect()
    means = centroids.copy()
    for row in segment_stats:
        means[row.segment] = [row[share_col] for share_col in _SHARE_COLUMNS]
    return means, sum(row.moved for row in segment_stats) / sum(
        row.users for row in segment_stats
    )


def _init_centroids(profiles: DataFrame, num_segments: int, seed: int) -> np.ndarray:
    # Each initialisation step adds at least one centroid, so there are enough even with very few distinct profiles.
    kmeans = KMeans(
        k=num_segments * _CLUSTERS_PER_SEGMENT,
        seed=seed,
        initSteps=max(num_segments - 1, 2),
        maxIter=3,
    )
    model = kmeans.fit(
        profiles.select(array_to_vector(array(*_SHARE_COLUMNS)).alias("features"))
    )
    points = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(points)], dtype=float)
    rng = np.random.default_rng(seed)
    runs = (
        _weighted_kmeans(points[weights > 0], weights[weights > 0], num_segments, rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on a small dataset with k-means++ seeding; return the sum of squares and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(points, 1, p=weights / weights.sum())
    while (
        len(centroids) < num_clusters
        and (
            sampling_weights := weights * squared_distances(centroids).min(axis=1)
        ).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids, prev_centroids = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids
