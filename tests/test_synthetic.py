import pytest

from centavo.functions.rules import REJECTION_TYPES
from centavo.operators import cleaning, quality
from centavo.sources.synthetic import generate_dirty_batch, generate_payments
from tests.builders import NOW, collect_column, collect_tuples


def test_generated_payments_pass_all_quality_checks(spark):
    payments_df = generate_payments(spark, 20_000, NOW)
    assert (
        collect_column(
            quality.check_dataset(
                payments_df, expected_rows=20_000, share_tolerance=0.01
            ),
            "passed",
        )
        == [True] * 11
    )
    assert collect_tuples(
        payments_df.selectExpr("year(min(timestamp))", "year(max(timestamp))")
    ) == [(2025, 2025)]


def test_generated_rows_are_deterministic_per_seed(spark):
    baseline_rows = generate_payments(spark, 10, NOW).collect()
    assert generate_payments(spark, 1000, NOW).take(10) == baseline_rows
    assert not set(generate_payments(spark, 10, NOW, seed=43).collect()) & set(
        baseline_rows
    )


@pytest.mark.parametrize(("error_rate", "each"), [(0.0, 0), (0.1, 4), (1.0, 40)])
def test_dirty_batch_matches_error_rate_exactly(spark, error_rate, each):
    validated_df = cleaning.clean(generate_dirty_batch(spark, 200, NOW, error_rate))
    counts = dict(
        collect_tuples(
            validated_df.selectExpr("coalesce(rejection_type, outcome) AS kind")
            .groupBy("kind")
            .count()
        )
    )
    expected = {name: each for name in REJECTION_TYPES if name != "invalid_country"} | {
        "valid": 200 - 5 * each
    }
    assert counts == {name: count for name, count in expected.items() if count}


def test_rejects_out_of_range_error_rate(spark):
    with pytest.raises(ValueError, match="error rate"):
        generate_dirty_batch(spark, 10, NOW, error_rate=1.5)
