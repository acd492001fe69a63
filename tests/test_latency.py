import numpy as np
import pytest

from centavo.jobs.reviews import review_latency_runs
from centavo.operators import latency
from tests.builders import NOW, collect_column, make_df, collect_tuples
from tests.compare import assert_same_rows


def make_latency_samples(run_id, durations, **overrides):
    sample = {
        "run_id": run_id,
        "endpoint": "summary",
        "cache_state": "warm",
        "taken_at": NOW,
        "status_code": 200,
    }
    return [sample | {"elapsed_ms": duration} | overrides for duration in durations]


@pytest.mark.usefixtures("either_way")
def test_percentiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(3)
    runs = {
        str(size): rng.lognormal(2, 1, size).round(1).tolist()
        for size in (1, 2, 100, 101, 3000)
    }
    samples = make_df(
        spark,
        [row for run in runs.items() for row in make_latency_samples(*run)],
        "latency_samples",
    )
    expected = [
        (run_id, *np.percentile(durations, [50, 95, 99]).tolist())
        for run_id, durations in runs.items()
    ]
    assert_same_rows(
        collect_tuples(latency.run_percentiles(samples), "run_id", "p50", "p95", "p99"),
        expected,
    )


def test_metrics_are_zero_when_all_requests_fail(spark):
    samples = make_df(
        spark,
        make_latency_samples("a", [900.0], status_code=500)
        + make_latency_samples("a", [None]),
        "latency_samples",
    )
    assert collect_tuples(latency.run_percentiles(samples))[0][3:] == (
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        20,
        "PASS",
    )


def test_sla_metric_and_limit_are_configurable(spark):
    samples = make_df(
        spark, make_latency_samples("a", [1.0, 1.0, 28.0]), "latency_samples"
    )
    assert collect_column(latency.run_percentiles(samples), "sla_status") == ["FAIL"]
    assert collect_column(
        latency.run_percentiles(samples, limit_ms="10", limited="avg_ms"), "sla_status"
    ) == ["PASS"]


def test_series_missing_from_indexed_run_counts_as_failure(spark, tmp_path):
    rows = (
        make_latency_samples("a", [5.0])
        + make_latency_samples("b", [5.0])
        + make_latency_samples("a", [5.0], cache_state="cold")
        + make_latency_samples("unlogged", [99.0])
    )
    lines = [
        '{"run_id": "a"}',
        '{"run_id": "b"}',
        '{"run_id": "without samples"}',
        '{"run_id": "unlogged"',
    ]
    run_index = make_df(
        spark,
        [{"line_no": line_no, "line_text": line} for line_no, line in enumerate(lines)],
        "run_index",
    )

    comparison = review_latency_runs(
        run_index, make_df(spark, rows, "latency_samples"), tmp_path
    )
    actual = collect_tuples(comparison, "cache_state", "pass_pct", "verdict")
    assert sorted(actual) == [("cold", 50, "FAIL"), ("warm", 100, "PASS")]
    assert spark.read.parquet(f"{tmp_path}/runs").count() == 3


def test_run_index_parsing_is_strict_and_type_aware(spark):
    lines = [
        '{"run_id":"a"}],"x":[1',
        '{"run_id":"b","n_requests":{"k":1,"k":2},"requests_per_endpoint":7,"timestamp":"[noon]"}',
        '{"run_id":1,"n_requests":5}',
        '{"run_id":"1","n_requests":"5","requests_per_endpoint":5.0,"timestamp":{}}',
    ]
    run_index = make_df(
        spark,
        [{"line_no": line_no, "line_text": line} for line_no, line in enumerate(lines)],
        "run_index",
    )
    samples = make_df(
        spark,
        [row for run_id in "ab1" for row in make_latency_samples(run_id, [1.0])],
        "latency_samples",
    )
    assert_same_rows(
        latency.merge_run_index(run_index, samples).collect(),
        [("b", "[noon]", 1, 7), ("1", "", 3, None)],
    )
