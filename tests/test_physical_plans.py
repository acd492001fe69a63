"""Check physical plans for performance regressions that small test datasets would not reveal."""

import re

import pytest

from centavo.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        ("country_counts", {"country_code"}, ""),
        ("top_merchants", {"merchant_id", "amount"}, ""),
        ("analytics_summary", {"country_code", "category", "amount"}, ""),
        ("attempt_velocity", {"user_id", "timestamp"}, ""),
        ("failed_by_hour", {"timestamp", "status"}, "EqualTo(status,failed)"),
        (
            "failed_user_anomalies",
            {"user_id", "timestamp", "status"},
            "GreaterThanOrEqual(timestamp,2025-12-02",
        ),
    ],
)
def test_single_scan_with_column_pruning_and_predicate_pushdown(
    plan_of, name, columns, pushed_filter
):
    plan = plan_of(name)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert pushed_filter in plan


@pytest.mark.parametrize(
    "name", ["last_transactions_per_user", "top_merchants_by_country"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["validate_rows", "parse_error_rows", "csv_upload_rows", "json_batch_rows"]
)
def test_parsing_avoids_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    ("name", "costly_call"),
    [
        ("rejection_profile", "substring_index("),
        ("json_batch_rows", "regexp_replace(body"),
        ("csv_upload_rejections", "regexp_extract_all(text"),
    ],
)
def test_filters_do_not_duplicate_parse_expressions(plan_of, name, costly_call):
    assert plan_of(name).count(costly_call) == 1
