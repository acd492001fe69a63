import json
import math
from datetime import datetime, timedelta

import pytest

from centavo.jobs import business_reports
from centavo.operators import backoffice, comparison, dashboard, quality, reports, users
from centavo.plans.catalog import duckdb_sql
from centavo.plans.users import most_active_user
from centavo.sources.tables import table_path
from tests.builders import (
    NOW,
    collect_column,
    make_failed_payment,
    make_df,
    make_payment,
    collect_tuples,
    uuid4,
    write_parquet,
)
from tests.compare import assert_matches_sql, connect_duckdb


def test_top_users_breaks_ties_by_lowest_id_despite_float_error(spark):
    rows = [
        make_payment(user_id=2, amount=0.1),
        make_payment(user_id=2, amount=0.2),
        make_payment(user_id=1, amount=0.3),
    ]
    assert collect_tuples(
        reports.top_users_by_amount(make_df(spark, rows), limit=1)
    ) == [(1, 1, 0.3, 1)]


def test_failure_count_threshold_is_exclusive(spark):
    rows = (
        [make_failed_payment(user_id=1)] * 5
        + [make_payment(user_id=1, status="FAILED")]
        + [make_failed_payment(user_id=2)] * 6
    )
    assert collect_tuples(reports.users_with_many_failures(make_df(spark, rows))) == [
        (2, 6)
    ]


def test_lookback_window_ends_at_global_max_timestamp(spark):
    cutoff = NOW - timedelta(days=30)
    rows = [
        make_payment(timestamp=ts, amount=600.0)
        for ts in (cutoff, cutoff - timedelta(microseconds=1))
    ]
    payments = make_df(spark, [*rows, make_payment(timestamp=NOW, country_code="BR")])
    assert collect_column(reports.recent_large_transactions(payments), "timestamp") == [
        cutoff
    ]


@pytest.mark.parametrize(
    "ranking", [dashboard.top_merchants, dashboard.top_merchants_by_country]
)
def test_merchant_rankings_filter_by_country_and_validate_limit(spark, ranking):
    payments = make_df(
        spark,
        [make_payment(merchant_id=1), make_payment(merchant_id=2, country_code="CO")],
    )
    assert collect_column(ranking(payments, country="co"), "merchant_id") == [2]
    for limit in (0, 101):
        with pytest.raises(ValueError, match="limit"):
            ranking(payments, limit)


def test_user_history_offset_pagination(spark):
    rows = [
        make_payment(transaction_id=uuid4(day), timestamp=datetime(2025, 1, day))
        for day in range(1, 8)
    ]
    payments = make_df(spark, [*rows, make_payment(user_id=8)])
    bounds = {"earliest": datetime(2025, 1, 2), "latest": datetime(2025, 1, 6)}
    pages = [
        collect_column(
            users.history_page(payments, 7, page, 3, **bounds), "day(timestamp)"
        )
        for page in (1, 2, 3)
    ]
    assert pages == [[6, 5, 4], [3, 2], []]
    with pytest.raises(ValueError, match="from 1"):
        users.history_page(payments, 7, page=0)


def test_user_history_keyset_pagination_handles_timestamp_ties(spark):
    rows = [
        make_payment(transaction_id=uuid4(i), timestamp=datetime(2025, 1, 9 - i // 3))
        for i in range(9)
    ]
    page = users.history_page(
        make_df(spark, rows), 7, page_size=3, after=(rows[4]["timestamp"], uuid4(4))
    )
    assert collect_column(page, "transaction_id") == [uuid4(5), uuid4(6), uuid4(7)]


def test_search_terms_are_literal_and_can_match_different_fields(spark):
    payments = make_df(
        spark,
        [
            make_payment(transaction_id="Ab%'c", user_id=1234),
            make_payment(transaction_id="abxc", user_id=5),
        ],
    )
    matches = [
        collect_column(backoffice.search(payments, query), "user_id")
        for query in ("23\taB", "b%'", "b_c", "c1", " ")
    ]
    assert matches == [[1234], [1234], [], [], [1234, 5]]


def test_listing_paginates_without_filters(spark):
    payments = make_df(
        spark, [make_payment(), make_failed_payment(), make_payment(country_code="CO")]
    )
    assert collect_tuples(
        backoffice.listing(payments, page_size=2), "page", "position"
    ) == [(1, 1), (1, 2), (2, 1)]


def test_most_active_user_matches_reference_sql(spark, data_dir):
    result = most_active_user(spark, data_dir)
    reference_sql = f"""SELECT *, max(last_ts) OVER () - INTERVAL 30 DAY AS month_ago
        FROM ({duckdb_sql('user_ordered_store')}) ORDER BY tx_count DESC, user_id LIMIT 1"""
    assert_matches_sql(result.drop("sample_transaction_id"), data_dir, reference_sql)
    stored_ids = (
        connect_duckdb(data_dir)
        .sql("SELECT transaction_id FROM txn_history")
        .fetchall()
    )
    assert collect_tuples(result, "sample_transaction_id")[0] in stored_ids


def test_run_reports_writes_and_reconciles_every_report(spark, data_dir, tmp_path):
    summary = business_reports.run_reports(
        spark, table_path(data_dir, "txn_history"), tmp_path
    ).collect()
    assert len(summary) == 8
    for entry in summary:
        saved_report = spark.read.parquet(str(tmp_path / entry.report))
        assert_matches_sql(saved_report, data_dir, duckdb_sql(entry.report))
        assert (entry.row_count, entry.equivalent) == (saved_report.count(), True)
    assert json.loads((tmp_path / "summary.json").read_text()) == [
        entry.asDict() for entry in summary
    ]


def test_run_reports_lists_mismatched_columns(spark, tmp_path, monkeypatch):
    mismatched_reference = {
        reports.country_counts: (
            ["country_code"],
            "SELECT country_code, 2L AS total FROM {payments}",
        )
    }
    monkeypatch.setattr(business_reports, "SECOND_ANSWERS", mismatched_reference)
    summary = business_reports.run_reports(
        spark, write_parquet(tmp_path / "in.parquet", [make_payment()]), tmp_path
    )
    assert collect_tuples(summary) == [("country_counts", 1, False, ["total"])]


def test_compare_rows_applies_float_tolerance(spark):
    pairs = [
        (1000.0, 1000.01),
        (1000.0, 1000.02),
        (None, None),
        (None, 0.0),
        (math.nan, math.nan),
        (1.0, math.inf),
    ]
    left, right = (
        make_df(
            spark,
            [{"id": i, "value": pair[side]} for i, pair in enumerate(pairs)],
            "id int, value double",
        )
        for side in (0, 1)
    )
    assert sorted(
        collect_column(comparison.compare_rows(left, right, ["id"]), "id")
    ) == [1, 3, 5]


def test_compare_columns_rejects_mismatched_column_names(spark):
    payments = make_df(spark, [make_payment()])
    with pytest.raises(ValueError, match="amount, total"):
        comparison.compare_columns(
            payments, payments.withColumnRenamed("amount", "total"), ["transaction_id"]
        )


def test_check_dataset_flags_unexpected_row_count(spark):
    checks = quality.check_dataset(make_df(spark, [make_payment()]), expected_rows=2)
    assert collect_tuples(checks.filter("check_name = 'row_count'")) == [
        ("row_count", 1.0, False)
    ]
