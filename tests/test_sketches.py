"""Check that sketch estimates match exact results within their documented error bounds."""

import pandas as pd
import pytest

from centavo.operators import sketches
from centavo.operators.latency import IS_USABLE, PERCENTILES
from centavo.sources.synthetic import generate_payments
from centavo.sources.tables import read_history, read_table
from tests.builders import NOW, collect_tuples


@pytest.fixture(params=["sample data", "many rows"])
def payments(request, spark, data_dir):
    if request.param == "sample data":
        return read_history(spark, data_dir)
    return generate_payments(spark, 400_000, NOW).replace(
        {"CO": "MX", "BR": "MX", "AR": "MX", "Travel": "Food"}
    )


def assert_ranks_are_close(estimates_df, source_df, group_keys, value_col):
    groups = source_df.toArrow().to_pandas().groupby(group_keys)[value_col]
    for estimate, (key, values) in zip(
        sorted(collect_tuples(estimates_df)), groups, strict=True
    ):
        assert estimate[:-3] == (*key, len(values))
        assert list(estimate[-3:]) == sorted(estimate[-3:])
        for quantile, estimated_value in zip(PERCENTILES.values(), estimate[-3:]):
            assert (values < estimated_value).mean() <= quantile + 0.002
            assert (values <= estimated_value).mean() >= quantile - 0.002


def test_amount_percentiles(payments):
    assert_ranks_are_close(
        sketches.amount_percentiles(payments),
        payments,
        ["country_code", "category"],
        "amount",
    )


def test_latency_percentiles(spark, data_dir):
    samples_df = read_table(spark, data_dir, "latency_samples")
    usable_df = samples_df.where(IS_USABLE).selectExpr("*", "date(taken_at) AS day")
    group_keys = ["day", "endpoint", "cache_state"]
    assert_ranks_are_close(
        sketches.latency_percentiles(samples_df), usable_df, group_keys, "elapsed_ms"
    )


def test_distinct_counts(payments):
    payments_pdf = (
        payments.selectExpr("string(date(timestamp)) AS day", "user_id", "merchant_id")
        .toArrow()
        .to_pandas()
    )
    periods = pd.concat(
        payments_pdf.assign(period=period)
        for period in (payments_pdf.day, payments_pdf.day.str[:7], "all")
    ).groupby("period")
    for estimate, (period, group) in zip(
        sorted(collect_tuples(sketches.approx_distinct_counts(payments))),
        periods,
        strict=True,
    ):
        assert estimate[:2] == (period, len(group))
        assert estimate[2:] == pytest.approx(
            (group.user_id.nunique(), group.merchant_id.nunique()), rel=0.05, abs=2
        )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    num_rows = 600_000
    # User -1 has a third of the rows, user -2 exactly 1% and user -3 just under 0.5%. Each merchant has exactly 1%.
    user_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 WHEN id < 4500 THEN -3 ELSE id END"
    payments_df = spark.range(num_rows, numPartitions=80).selectExpr(
        f"{user_id_expr} AS user_id", "id % 100 AS merchant_id"
    )
    estimated_counts = {
        (account_type, account_id): count
        for account_type, account_id, count in collect_tuples(
            sketches.find_heavy_hitters(payments_df)
        )
    }
    exact_counts = {("user", -1): num_rows / 3, ("user", -2): num_rows / 100} | {
        ("merchant", n): num_rows / 100 for n in range(100)
    }
    assert estimated_counts == pytest.approx(exact_counts, abs=0.005 * num_rows)
