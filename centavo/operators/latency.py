"""Latency SLA metrics: percentiles per run and comparisons across runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from centavo.functions import json_text
from centavo.functions.sql import with_pushdown_barrier, literal, aliased_columns
from centavo.operators.ordering import running_count
from centavo.operators.skew import find_hot_keys, first_per_key

IS_USABLE = "status_code = 200 AND elapsed_ms IS NOT NULL"
# SLA threshold for p99 latency, in milliseconds.
LIMIT_MS = "if(cache_state = 'warm', 20, 500)"
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_SERIES_KEYS = ("run_id", "endpoint", "cache_state")


def run_percentiles(
    samples: DataFrame, limit_ms: str = LIMIT_MS, limited: str = "p99"
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles and the SLA status per run, endpoint and cache state.

    A series passes if the metric named by ``limited`` does not exceed the expression ``limit_ms``. A series with no
    usable samples reports zeros. Spark's ``percentile`` would hold a whole series in one task's memory, so equal
    durations are counted and ranked instead, and each percentile is looked up by rank.
    """
    value_counts = samples.groupBy(
        *_SERIES_KEYS, *aliased_columns(value=f"if({IS_USABLE}, elapsed_ms, NULL)")
    ).agg(*aliased_columns(copies=f"count_if({IS_USABLE})"))
    ranked = running_count(
        value_counts,
        _SERIES_KEYS,
        ["value"],
        "copies",
        hot=find_hot_keys(samples, _SERIES_KEYS),
    )

    metrics = {name: _percentile(quantile) for name, quantile in PERCENTILES.items()}
    metrics.update(
        avg_ms="try_divide(sum(value * copies), sum(copies))",
        min_ms="min(value)",
        max_ms="max(value)",
    )
    return (
        ranked.groupBy(*_SERIES_KEYS)
        .agg(
            *aliased_columns(
                samples="sum(copies)",
                **{name: f"coalesce({value}, 0)" for name, value in metrics.items()},
            )
        )
        .selectExpr("*", f"{limit_ms} AS sla_ms")
        .selectExpr(
            "*", f"if(round({limited}, 2) <= sla_ms, 'PASS', 'FAIL') AS sla_status"
        )
    )


def _percentile(quantile: float) -> str:
    """Build a SQL aggregate that interpolates ranked values at the zero-based position ``quantile * (n - 1)``."""
    position = f"{literal(quantile)} * (group_rows - 1)"
    lower = f"min(value) FILTER (WHERE rows_through > floor({position}))"
    upper = f"min(value) FILTER (WHERE rows_through > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def merge_run_index(index: DataFrame, samples: DataFrame) -> DataFrame:
    """Parse the run log across its schemas, dropping malformed lines, later duplicates and runs with no samples."""
    parsed = json_text.parse_object(
        "line_text", ["run_id", "timestamp", "n_requests", "requests_per_endpoint"]
    )
    request_counts = map(
        json_text.integer, ["line.n_requests", "line.requests_per_endpoint"]
    )
    lines = index.selectExpr("line_no", with_pushdown_barrier(line=parsed)).selectExpr(
        f"{json_text.as_string('line.run_id')} AS run_id",
        f"coalesce({json_text.as_string('line.timestamp')}, '') AS started",
        "line_no",
        "coalesce(nullif({}, 0), {}) AS n_requests".format(*request_counts),
    )
    logged_runs = first_per_key(lines, ["run_id", "started"], ["line_no"])
    return logged_runs.join(samples.select("run_id").distinct(), "run_id", "left_semi")


def logged_run_percentiles(index: DataFrame, samples: DataFrame) -> DataFrame:
    """Return ``run_percentiles`` for the runs recorded in the run log."""
    logged_run_ids = merge_run_index(index, samples).select("run_id").distinct()
    return run_percentiles(samples).join(logged_run_ids, "run_id")


def compare_runs(percentiles: DataFrame) -> DataFrame:
    """Report whether every run met the SLA, per endpoint and cache state. A run missing the series does not pass."""
    series = percentiles.groupBy("endpoint", "cache_state").agg(
        *aliased_columns(
            runs="count(*)",
            avg_p50="avg(p50)",
            avg_p99="avg(p99)",
            min_p99="min(p99)",
            max_p99="max(p99)",
            passes="count_if(sla_status = 'PASS')",
        )
    )
    return series.withColumn(
        "total_runs", percentiles.selectExpr("count(DISTINCT run_id)").scalar()
    ).selectExpr(
        "endpoint",
        "cache_state",
        "total_runs",
        *series.columns[2:],
        "100 * passes / total_runs AS pass_pct",
        "if(passes = total_runs, 'PASS', 'FAIL') AS verdict",
    )


def cache_speedup(percentiles: DataFrame) -> DataFrame:
    """Compute each endpoint's ratio of cold to warm median latency, and flag the largest speedup."""
    medians = {
        f"{state}_p50": f"avg(p50) FILTER (WHERE cache_state = '{state}')"
        for state in ("cold", "warm")
    }
    # The unpartitioned window processes only one row per endpoint.
    is_best = "speedup IS NOT NULL AND row_number() OVER (ORDER BY speedup DESC NULLS LAST, endpoint) = 1"
    return (
        percentiles.groupBy("endpoint")
        .agg(*aliased_columns(**medians))
        .selectExpr("*", "if(warm_p50 > 0, cold_p50 / warm_p50, NULL) AS speedup")
        .withColumn("is_best", expr(is_best))
    )
