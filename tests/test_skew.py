"""Skew-handling operators must match the unoptimized results and distribute hot keys across partitions."""

import itertools
import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from centavo.functions.sql import aliased_columns
from centavo.operators import lookups, ordering, skew
from centavo.operators.lookups import find_ranges
from centavo.session import unless_set
from centavo.sources.synthetic import generate_payments
from tests.builders import NOW, collect_column, make_df, make_payment, collect_tuples
from tests.compare import assert_same_rows


@pytest.fixture
def lopsided(spark):
    """Return 300,000 skewed rows: a third have key 0, and most of those share the same `moment` value."""
    return spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000 + 1) AS key", "id div 290000 AS moment"
    )


@pytest.fixture
def shuffles_as_planned(spark):
    """Disable automatic broadcast joins and partition coalescing, which small test inputs would trigger."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with unless_set(spark, settings):
        yield


def count_rows_per_partition(df, condition):
    return collect_column(
        df.withColumn("task", spark_partition_id())
        .filter(condition)
        .groupBy("task")
        .count(),
        "count",
    )


def test_hot_keys_must_exceed_absolute_and_relative_thresholds(lopsided):
    hot_keys = skew.find_hot_keys(lopsided, ["key"])
    assert collect_column(
        lopsided.filter(hot_keys.match(["key"])).select("key").distinct(), "key"
    ) == [0]
    assert hot_keys.rows == pytest.approx(100_000, rel=0.15)
    assert not skew.find_hot_keys(lopsided.filter("id < 60000"), ["key"])


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_count_matches_in_memory_reference(spark, keys):
    rng = random.Random(5)
    rows = [
        {
            "key": rng.choice([None, None, "a", "a", "b", str(n)]),
            "value": rng.randint(0, 3),
            "id": n,
            "weight": n % 3,
        }
        for n in range(900)
    ]
    groups, expected = {}, []
    for row in sorted(rows, key=lambda row: -row["value"]):
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    for group_rows in groups.values():
        running_totals = list(itertools.accumulate(row["weight"] for row in group_rows))
        expected += [
            (row["id"], count, running_totals[-1])
            for row, count in zip(group_rows, running_totals)
        ]

    input_df = make_df(spark, rows, "key string, value int, id int, weight int")
    counts_df = ordering.running_count(input_df, keys, ["-value", "id"], "weight")
    assert_same_rows(
        collect_tuples(counts_df, "id", "rows_through", "group_rows"), expected
    )


def test_running_count_distributes_hot_key(lopsided, shuffles_as_planned):
    counts_df = ordering.running_count(lopsided, ["key"], ["moment", "id"])
    partition_sizes = count_rows_per_partition(
        counts_df, "key = 0 AND rows_through = id / 3 + 1"
    )
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 30_000


def test_spread_join_distributes_hot_key(spark, lopsided, shuffles_as_planned):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS label")
    joined_df = skew.spread_join(lopsided, lookup_df, ["key"], "left")
    assert joined_df.exceptAll(lopsided.join(lookup_df, "key", "left")).isEmpty()
    assert joined_df.count() == lopsided.count()
    assert max(count_rows_per_partition(joined_df, "label = 0")) < 30_000


def test_range_lookup_distributes_full_history_of_hot_user(spark, shuffles_as_planned):
    payments_df = generate_payments(spark, 100_000, NOW).withColumn(
        "user_id", expr("if(amount > 0, 1L, user_id)")
    )
    full_range_request = {
        "lookup_id": 1,
        "user_id": 1,
        "date_from": "1900-01-01",
        "date_to": "2999-12-31",
    }
    partition_sizes = count_rows_per_partition(
        find_ranges(
            payments_df, make_df(spark, [full_range_request], "lookup_requests")
        ),
        "true",
    )
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 30_000


def create_requests_df(spark, num_requests, **columns):
    defaults = dict.fromkeys(["page", "page_size"], "int(NULL)") | dict.fromkeys(
        ["date_from", "date_to"], "''"
    )
    return spark.range(num_requests).select(
        *aliased_columns(lookup_id="id", **defaults | columns)
    )


def test_range_lookup_distributes_ten_minute_burst(spark, shuffles_as_planned):
    timestamp_expr = expr(
        "TIMESTAMP_NTZ'2025-06-01 12:00:00' + make_dt_interval(0, 0, 0, pmod(hash(transaction_id), 600))"
    )
    user_id_expr = expr("if(amount > 0, 1L, user_id)")
    payments_df = generate_payments(spark, 100_000, NOW).withColumns(
        {"user_id": user_id_expr, "timestamp": timestamp_expr}
    )
    requests_df = create_requests_df(
        spark,
        1,
        user_id="id + 1",
        date_from="'2025-06-01 11:00:00'",
        date_to="'2025-06-01 13:00:00'",
    )
    partition_sizes = count_rows_per_partition(
        find_ranges(payments_df, requests_df), "true"
    )
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 30_000


def test_range_lookup_distributes_many_requests_for_low_volume_user(
    spark, shuffles_as_planned
):
    requests_df = create_requests_df(
        spark,
        100_000,
        user_id="7 + id div 100000",
        date_from="'2025-06-01'",
        date_to="'2025-06-02'",
    )
    partition_sizes = count_rows_per_partition(
        find_ranges(make_df(spark, [make_payment(user_id=7)]), requests_df), "true"
    )
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 30_000


def test_history_lookup_distributes_distinct_requests_for_same_page(
    spark, shuffles_as_planned, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        lookups,
        "spread_join",
        lambda *args: joined_dfs.append(skew.spread_join(*args)) or joined_dfs[-1],
    )
    date_to_expr = (
        "string(TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id))"
    )
    requests_df = create_requests_df(spark, 100_000, user_id="7L", date_to=date_to_expr)
    pages_df = lookups.find_history_pages(
        make_df(spark, [make_payment(user_id=7) for _ in range(3)]), requests_df
    )
    assert collect_column(pages_df, "sum(size(payments))") == [300_000]
    assert max(count_rows_per_partition(joined_dfs[0], "true")) < 30_000


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 4).selectExpr("int(id) AS id")
    filtered_df = skew.prefilter_by_keys(spark.range(200_000), keys_df, "id")
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 != 0)"
    ).first()
    assert matches == 50_000
    assert false_positives < 100


@pytest.mark.parametrize("page_size", [0, 101])
def test_paginate_rejects_out_of_range_page_size(lopsided, page_size):
    with pytest.raises(ValueError, match="page_size"):
        ordering.paginate(lopsided, ["key"], ["id"], page_size)
