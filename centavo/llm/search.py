"""Exact top-k maximum inner product search, using branch and bound on a ball tree per shard (Ram and Gray, 2012)."""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
    xxhash64,
)

from centavo.functions.sql import aliased_columns
from centavo.llm.workers import Columns, map_groups, map_partitions
from centavo.operators.skew import top_per_key
from centavo.sources.workspace import materialize, scratch

_HITS_SCHEMA = "query_row long, query_id long, vec_id long, score long"
_LEAF_ROWS = 128
# Each wave multiplies the cumulative number of shards searched per query by this factor.
_WAVE_GROWTH = 4
# Up to this squared norm, no inner product or partial sum overflows 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
_NO_SCORE = -(2**63) + 1
# Safety margin, well above the relative rounding error of a bound.
_MARGIN = 1e-9


def quantize(vector: str | Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """For each row matching ``is_query``, find the ``k`` other rows with the largest inner product, or all if fewer.

    Input rows have a ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the
    exact ``score``; ties go to the smaller id. Shorter vectors are zero-padded. Duplicate rows are queried separately
    and can match each other. A row is excluded if its id or vector is null, or if the vector contains a null or has a
    norm above 2 ** 31, beyond which its scores could overflow.

    Blocks of ``block_rows`` queries search trees of about ``shard_rows`` vectors in waves of increasing size. Each
    query's k-th best score so far is its threshold, so later trees are pruned from the root and return few hits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_LENGTH)
    )
    # The generated row ids are materialized below so they stay stable if an executor is lost.
    numbered = valid_vectors.select(
        monotonically_increasing_id(), col("vec_id").cast("long"), "vector", is_query
    )

    with scratch(vectors.sparkSession, "search") as checkpoint:
        rows = checkpoint(numbered.toDF("row", "vec_id", "vector", "is_query"))
        num_rows, num_queries = rows.agg(count("*"), count_if("is_query")).first()
        num_shards = math.ceil(num_rows / shard_rows) or 1
        num_blocks = math.ceil(num_queries / block_rows) or 1
        sharded = rows.withColumn("shard", pmod(xxhash64("row"), num_shards))
        trees = checkpoint(
            map_groups(sharded, ["shard"], _build_shard_tree, "shard long, tree binary")
        ).hint("merge")
        queries = rows.filter("is_query").selectExpr(
            "row AS query_row", "vec_id AS query_id", "vector"
        )

        top_hits = queries.selectExpr(
            "query_row", "query_id", "0L AS vec_id", "0L AS score", "0 AS position"
        ).limit(0)
        for wave in _iter_shard_waves(num_shards):
            visits = _assign_query_blocks(
                queries,
                top_hits.filter(f"position = {k:d}"),
                num_blocks,
                wave,
                num_shards,
            ).join(trees, "shard")
            hits = map_partitions(
                visits, partial(_search_blocks, k=k), _HITS_SCHEMA
            ).unionByName(top_hits.drop("position"))
            top_hits = checkpoint(
                top_per_key(hits, ["query_row"], ["score DESC", "vec_id"], k)
            )
        return materialize(
            top_hits.selectExpr("query_id", "position AS rank", "vec_id", "score"),
            "neighbours",
        )


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        yield (wave := range(start, min(num_shards, start * _WAVE_GROWTH or 1)))
        start = wave.stop


def _assign_query_blocks(
    queries: DataFrame,
    kth_best: DataFrame,
    num_blocks: int,
    wave: range,
    num_shards: int,
) -> DataFrame:
    """Return one row per (query block, shard) pair in this wave. Each block's starting shard is offset by its id."""
    query_struct = f"struct(query_row, query_id, vector, nvl(score, {_NO_SCORE}L) AS score, nvl(vec_id, 0L) AS vec_id)"
    return (
        queries.join(kth_best.drop("query_id"), "query_row", "left")
        .groupBy(*aliased_columns(block=f"pmod(xxhash64(query_row), {num_blocks})"))
        .agg(*aliased_columns(queries=f"collect_list({query_struct})"))
        .selectExpr(
            "queries",
            f"explode(sequence(block + {wave[0]}, block + {wave[-1]})) AS turn",
        )
        .selectExpr("queries", f"turn % {num_shards} AS shard")
    )


@dataclass(frozen=True)
class BallTree:
    """A ball tree with points stored in leaf order. Node ``n`` splits evenly into children ``2n`` and ``2n + 1``."""

    rows: np.ndarray
    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> "BallTree":
        """Build a tree by median splits along the axis between two distant points, breaking ties by id."""
        num_nodes = 2 << (math.ceil(len(points) / _LEAF_ROWS) - 1).bit_length()
        order = np.arange(len(points))
        centres = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        least_ids = np.zeros(num_nodes, np.int64)

        def build_subtree(node: int, start: int, end: int) -> None:
            node_points = points[order[start:end]].astype(float)
            centres[node], least_ids[node] = (
                node_points.mean(axis=0),
                ids[order[start:end]].min(),
            )
            distances = np.linalg.norm(node_points - centres[node], axis=1)
            radii[node] = (
                distances.max() * (1 + _MARGIN)
                + np.linalg.norm(centres[node]) * _MARGIN
            )
            if end - start > _LEAF_ROWS:
                pivot_offsets = node_points - node_points[distances.argmax()]
                middle = (start + end) // 2
                axis = pivot_offsets[np.linalg.norm(pivot_offsets, axis=1).argmax()]
                order[start:end] = order[start:end][
                    np.lexsort([ids[order[start:end]], pivot_offsets @ axis])
                ]
                build_subtree(2 * node, start, middle)
                build_subtree(2 * node + 1, middle, end)

        build_subtree(1, 0, len(points))
        return cls(rows[order], ids[order], points[order], centres, radii, least_ids)

    def search(
        self,
        queries: np.ndarray,
        query_rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update each query's top ``scores`` and ``ids`` in place, and return the number of inner products computed.

        A node's scores are bounded above by its centre's score plus its radius times the query norm. Each query visits
        the child with the higher bound first, and prunes nodes whose bound is below its k-th score. It also prunes
        nodes that can only tie that score and have no smaller id, which skips most duplicates of a frequent vector.
        """
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        # Doubles multiply much faster, and are exact as long as no sum can reach 2 ** 53.
        fits_double = (
            norms.max() * (np.linalg.norm(self.centres[1]) + self.radii[1]) < 2**53
        )
        exact_queries, points = (
            (float_queries, self.points.astype(float))
            if fits_double
            else (queries, self.points)
        )

        def min_required_scores(node: int, active: np.ndarray) -> np.ndarray:
            return scores[active, -1] + (self.least_ids[node] >= ids[active, -1])

        def scan_leaf(node: int, leaf: slice, active: np.ndarray) -> int:
            leaf_scores = (exact_queries[active] @ points[leaf].T).astype(np.int64)
            leaf_scores[query_rows[active, None] == self.rows[leaf]] = _NO_SCORE
            has_hit = leaf_scores.max(axis=1) >= min_required_scores(node, active)
            matched = active[has_hit]
            all_scores = np.hstack([scores[matched], leaf_scores[has_hit]])
            all_ids = np.hstack(
                [ids[matched], np.tile(self.ids[leaf], (len(matched), 1))]
            )
            top_indices = np.lexsort([all_ids, -all_scores])[:, : scores.shape[1]]
            scores[matched], ids[matched] = np.take_along_axis(
                all_scores, top_indices, 1
            ), np.take_along_axis(all_ids, top_indices, 1)
            return leaf_scores.size

        def visit(
            node: int, start: int, end: int, active: np.ndarray, bounds: np.ndarray
        ) -> int:
            active = active[bounds >= min_required_scores(node, active)]
            if not len(active):
                return 0
            if end - start <= _LEAF_ROWS:
                return scan_leaf(node, slice(start, end), active)
            children = slice(2 * node, 2 * node + 2)
            middle = (start + end) // 2
            left_bounds, right_bounds = (
                self.centres[children] @ float_queries[active].T
                + self.radii[children, None] * norms[active]
            )
            left_first = left_bounds >= right_bounds
            return (
                visit(
                    2 * node, start, middle, active[left_first], left_bounds[left_first]
                )
                + visit(2 * node + 1, middle, end, active, right_bounds)
                + visit(
                    2 * node,
                    start,
                    middle,
                    active[~left_first],
                    left_bounds[~left_first],
                )
            )

        bounds = float_queries @ self.centres[1] + self.radii[1] * norms
        return visit(1, 0, len(points), np.arange(len(queries)), bounds)


def _build_shard_tree(shard: pa.Table) -> Columns:
    points = _to_padded_matrix(shard["vector"].combine_chunks())
    tree = BallTree.build(shard["row"].to_numpy(), shard["vec_id"].to_numpy(), points)
    buffer = io.BytesIO()
    np.savez(buffer, **vars(tree))
    return {"shard": shard["shard"][:1], "tree": [buffer.getvalue()]}


def _search_blocks(visits: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Search each (query block, tree) pair and yield the hits that beat the query's previous k-th best."""
    for batch in visits:
        for block, tree_bytes in zip(batch["queries"], batch["tree"]):
            tree = BallTree(**np.load(io.BytesIO(tree_bytes.as_py())))
            query_fields = {
                name: block.values.field(name).to_numpy()
                for name in ("query_row", "query_id", "score", "vec_id")
            }
            previous = {
                name: np.repeat(values[:, None], k, axis=1)
                for name, values in query_fields.items()
            }
            scores, ids = previous["score"].copy(), previous["vec_id"].copy()
            tree.search(
                _to_padded_matrix(block.values.field("vector"), tree.points.shape[1]),
                query_fields["query_row"],
                scores,
                ids,
            )
            is_new = (scores > _NO_SCORE) & (
                (scores != previous["score"]) | (ids != previous["vec_id"])
            )
            yield {
                name: values[is_new]
                for name, values in (
                    previous | {"score": scores, "vec_id": ids}
                ).items()
            }


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
