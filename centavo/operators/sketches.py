"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only fixed-size summaries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from centavo.functions.sql import literal, aliased_columns
from centavo.functions.times import day_of
from centavo.operators.latency import IS_USABLE, PERCENTILES

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Per-task frequent-items sketches are first merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 64


def approx_distinct_counts(payments: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct user and merchant counts per day, per month and overall ('all')."""
    daily_df = payments.groupBy(*aliased_columns(day=day_of("timestamp"))).agg(
        *aliased_columns(
            rows="count(*)",
            users=f"hll_sketch_agg(user_id, {_HLL_PRECISION})",
            merchants=f"hll_sketch_agg(merchant_id, {_HLL_PRECISION})",
        )
    )
    periods_df = daily_df.selectExpr(
        "*", "explode(array(string(day), left(string(day), 7), 'all')) AS period"
    )
    return periods_df.groupBy("period").agg(
        *aliased_columns(
            total_rows="sum(rows)",
            approx_users="hll_sketch_estimate(hll_union_agg(users))",
            approx_merchants="hll_sketch_estimate(hll_union_agg(merchants))",
        )
    )


def amount_percentiles(payments: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 amount per country and category."""
    return _approx_percentiles(
        payments, ["country_code", "category"], "amount", "tx_count"
    )


def latency_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate latency percentiles per day, endpoint and cache state, across all runs."""
    keys = [*aliased_columns(day=day_of("taken_at")), "endpoint", "cache_state"]
    return _approx_percentiles(samples.filter(IS_USABLE), keys, "elapsed_ms", "samples")


def find_heavy_hitters(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every user and merchant with at least ``min_share`` of all payments, and none with less than half that.

    A frequent-items sketch that tracks n items overestimates by at most 3.5 / n of all rows, so n is chosen to keep
    the error under a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(15 / min_share)
    member_types = ("user", "merchant")
    sketches = {
        member: f"approx_top_k_accumulate({member}_id, {max_items_tracked})"
        for member in member_types
    }
    grouped = payments.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    ).groupBy("merge_group")
    stack_args = ", ".join(f"'{member}', `{member}`" for member in member_types)
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_share)})"
    return (
        grouped.agg(*aliased_columns(rows="count(*)", **sketches))
        .selectExpr("rows", f"stack(2, {stack_args}) AS (member_type, sketch)")
        .groupBy("member_type")
        .agg(*aliased_columns(rows="sum(rows)", top=top_k))
        .selectExpr("member_type", "rows", "inline(top) AS (member_id, approx_count)")
        .filter(f"approx_count >= {literal(0.75 * min_share)} * rows")
        .drop("rows")
    )


def _approx_percentiles(
    df: DataFrame, keys: Sequence[str | Column], value_col: str, count_alias: str
) -> DataFrame:
    quantiles = ", ".join(map(literal, PERCENTILES.values()))
    estimates = (
        f"percentile_approx({value_col}, array({quantiles}), {_PERCENTILE_ACCURACY})"
    )
    percentile_exprs = {
        name: f"{estimates}[{index}]" for index, name in enumerate(PERCENTILES)
    }
    return df.groupBy(*keys).agg(
        *aliased_columns(**{count_alias: "count(*)"}, **percentile_exprs)
    )
