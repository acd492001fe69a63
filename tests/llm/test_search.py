import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from centavo.llm import queries, search
from centavo.sources.tables import table_path
from tests.builders import collect_column, make_df
from tests.compare import assert_same_rows


def brute_force_top_k(rows: list[tuple], query_modulus: int, k: int) -> list[tuple]:
    results = []
    for i, (query_id, query) in enumerate(rows):
        if query_id % query_modulus == 0:
            candidates = rows[:i] + rows[i + 1 :]
            ranked = sorted(
                (-sum(x * y for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
            ]
    return results


def create_vectors_df(spark, rows):
    records = [
        {"vec_id": vec_id, "vector": vector, "row": 0, "score": 0}
        for vec_id, vector in rows
    ]
    return make_df(
        spark, records, "vec_id long, vector array<long>, row int, score int"
    )


@pytest.mark.parametrize(("size", "shard_rows"), [(3, 40), (10**9, 300)])
def test_top_k_matches_brute_force_with_ties_duplicates_and_large_scores(
    spark, size, shard_rows
):
    rng = random.Random(size)
    rows = [
        (vec_id, [rng.randint(-size, size) for _ in range(4)])
        for vec_id in range(-100, 500)
    ]
    rows += [(vec_id, [size, size - 1, 1, 0]) for vec_id in range(500, 800)]
    rows += [rows[0], rows[0], (20, []), (40, [0, 0, 0, 0]), (60, [1, 2, 3, 4, 5, 6])]
    invalid_rows = [
        (None, [1, 1, 1, 1]),
        (80, None),
        (100, [1, None, 1, 1]),
        (120, [2**40, 0, 0, 0]),
    ]
    neighbours_df = search.top_k(
        create_vectors_df(spark, rows + invalid_rows),
        col("vec_id") % 20 == 0,
        10,
        shard_rows,
        block_rows=16,
    )
    assert_same_rows(neighbours_df.collect(), brute_force_top_k(rows, 20, 10))


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1]), (1, [-2]), (2, [3])]
    neighbours_df = search.top_k(
        create_vectors_df(spark, rows), lit(True), shard_rows=1
    )
    assert_same_rows(neighbours_df.collect(), brute_force_top_k(rows, 1, 10))


def test_initial_score_threshold_improves_ball_tree_pruning():
    rng = np.random.default_rng(0)
    ids = np.arange(8000)
    points = rng.integers(-1000, 1000, (40, 8))[ids % 40] + rng.integers(
        -20, 20, (8000, 8)
    )
    tree = search.BallTree.build(ids, ids, points)
    query_vectors = points[:50]
    expected_scores = -np.sort(-query_vectors @ points.T)[:, :10]

    def count_dot_products(thresholds: np.ndarray) -> int:
        scores = np.repeat(thresholds[:, None], 10, axis=1)
        count = tree.search(
            query_vectors, np.full(50, -1), scores, np.zeros_like(scores)
        )
        assert np.array_equal(scores, expected_scores)
        return count

    assert (
        count_dot_products(expected_scores[:, -1] - 1)
        < count_dot_products(np.full(50, -(2**62)))
        < len(query_vectors) * len(points) / 2
    )


@pytest.mark.parametrize("query", [[900, 900, 900], [0, 0, 0]])
def test_ball_tree_prunes_points_that_cannot_win_tie_break(query):
    rng = np.random.default_rng(1)
    ids = rng.permutation(9000)
    points = rng.integers(-500, 500, (9000, 3))
    points[::3] = 900
    scores = np.full((1, 10), -(2**62))
    neighbour_ids = np.zeros((1, 10), np.int64)
    tree = search.BallTree.build(np.arange(9000), ids, points)
    n_dot_products = tree.search(
        np.array([query]), np.array([-1]), scores, neighbour_ids
    )
    assert (
        neighbour_ids[0].tolist()
        == ids[np.lexsort([ids, -points @ query])][:10].tolist()
    )
    assert n_dot_products < np.sum(points @ query == scores[0, -1]) / 2


def test_quantize_floors_components_and_nulls_invalid_values(spark):
    floats_df = make_df(
        spark,
        [{"x": [0.5, -1e-9, 0.0009, None, math.nan, -math.inf, 1e30]}],
        "x array<float>",
    )
    assert collect_column(floats_df.select(search.quantize("x").alias("x")), "x") == [
        [512, -1, 0, None, None, None, None]
    ]


def test_query_matches_brute_force(spark, data_dir):
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings")).collect()
    rows = [
        (row.vec_id, [math.floor(1024 * x) for x in row.embedding])
        for row in embeddings
    ]
    assert_same_rows(
        queries.nearest_neighbours(spark, data_dir).collect(),
        brute_force_top_k(rows, 100, 10),
    )
