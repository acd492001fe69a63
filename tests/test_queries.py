"""Compare catalog queries with their DuckDB reference SQL on sample data, edge cases and empty tables."""

import re

import pytest

from centavo.plans.catalog import QUERIES, duckdb_sql, has_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import make_data_dir
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]


def run_and_check_query(spark, data_dir, name):
    sql = duckdb_sql(name)
    is_ordered = sql.splitlines()[-1].startswith("ORDER BY")
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, sql, is_ordered)
    return result


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return make_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data(spark, data_dir, name, capsys):
    run_and_check_query(spark, data_dir, name).explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_cases_with_hot_key_splitting(spark, awkward_dir, name):
    run_and_check_query(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_empty_tables(spark, empty_dir, name):
    run_and_check_query(spark, empty_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_tables_without_reference_sql(spark, empty_dir, name):
    fixed_row_counts = {"business_report_run": 8, "storage_format_profile": 5}
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )
