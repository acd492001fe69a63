import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from centavo.llm import queries, sharding
from tests.builders import collect_column, collect_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, get_executed_plan, with_edge_case_rows


def assert_round_robin_sharding(assignments: list[tuple], n_shards: int) -> None:
    assert sorted(assignments) == sorted(
        (i % n_shards, i // n_shards) for i in range(len(assignments))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 100, 1025])
def test_permutation_is_bijective(spark, size):
    permuted_df = spark.range(size).select(
        sharding.Permutation(size, seed=size)(col("id")).alias("place")
    )
    assert sorted(collect_column(permuted_df, "place")) == list(range(size))


def test_permutation_shuffles_large_ranges_uniformly_without_overflow(spark):
    size = 10**18 + 1
    positions = np.array(
        collect_tuples(
            spark.range(size - 2000, size).select(sharding.Permutation(size)(col("id")))
        )
    ).ravel()
    assert (
        len(set(positions)) == 2000 and 0 <= positions.min() and positions.max() < size
    )
    assert np.histogram(positions / size, 10, (0, 1))[0].min() > 150
    assert abs(np.corrcoef(positions[1:] / size, positions[:-1] / size)[0, 1]) < 0.1


def test_shard_assignment_depends_only_on_row_values_and_seed(spark):
    rows = with_edge_case_rows([f"text {i % 7}" for i in range(200)])
    colliding_columns = dict.fromkeys(
        ["shard", "row", "number", "a.b"], ["theirs"] * len(rows)
    )
    sharded_rows = sharding.assign_shards(
        make_documents_df(spark, rows, **colliding_columns), 7
    ).collect()
    assert_round_robin_sharding([(row.shard, row.slot) for row in sharded_rows], 7)
    assert_same_rows(
        [(row.doc_id, row.text, row["a.b"]) for row in sharded_rows],
        [(*row, "theirs") for row in rows],
    )

    reordered_df = make_documents_df(
        spark, reversed(rows), partitions=5, **colliding_columns
    )
    assert_same_rows(sharding.assign_shards(reordered_df, 7).collect(), sharded_rows)
    assert (
        len(
            set(sharding.assign_shards(reordered_df, 7, seed=1).collect())
            & set(sharded_rows)
        )
        < 10
    )


def test_sharding_preserves_duplicate_rows_under_skew(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, if(id < 9000, -1, id)) AS doc_id", "map(1, 2) AS tags"
    )
    sharded_rows = collect_tuples(
        sharding.assign_shards(skewed_df, 40), "doc_id", "shard", "slot"
    )
    assert Counter(doc_id for doc_id, *_ in sharded_rows) == Counter(
        collect_column(skewed_df, "doc_id")
    )
    assert_round_robin_sharding(
        [tuple(assignment) for _, *assignment in sharded_rows], 40
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        spark.range(100), f"{tmp_path}/shards", shards=2, rows_per_block=20
    )
    blocks = sorted((tmp_path / "shards" / "shard=1").glob("block=*/*.parquet"))
    assert len(blocks) == 3
    assert [
        slot for block in blocks for slot in pq.read_table(block)["slot"].to_pylist()
    ] == list(range(50))


def test_query_shards_all_documents_without_python_udfs(spark, data_dir):
    sharded_df = queries.shuffled_shards(spark, data_dir)
    texts = [
        (row.doc_id, row.text.encode())
        for row in queries.read_documents(spark, data_dir).collect()
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(sharded_df.drop("shard", "slot").collect(), expected)
    assert_round_robin_sharding(collect_tuples(sharded_df, "shard", "slot"), 40)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))
