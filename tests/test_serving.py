"""Point lookups by transaction ID or user ID must return correct results while scanning few files."""

from dataclasses import replace
from pathlib import Path

import pytest

from centavo.jobs import ingest, live_table, serving
from centavo.operators import users
from tests.builders import (
    NOW,
    collect_column,
    make_df,
    make_payment,
    make_staged_rows,
    make_raw_row,
    collect_tuples,
    uuid4,
    write_parquet,
)
from tests.compare import assert_same_rows

PAYMENT_HISTORY = [
    make_payment(transaction_id=uuid4(i), user_id=i % 100 if i % 3 else 0)
    for i in range(600)
]


@pytest.fixture
def destination(spark, tmp_path):
    """Create a live table and a serving table keyed by user, each with 12 buckets."""
    destination = replace(
        ingest.Destination.under(tmp_path), by_user=f"{tmp_path}/by-user"
    )
    snapshot = write_parquet(tmp_path / "snapshot.parquet", PAYMENT_HISTORY)
    live_table.bootstrap(
        spark,
        snapshot,
        destination.table,
        layout=replace(live_table.ID_LAYOUT, rows_per_bucket=50),
    )
    table = live_table.open_table(spark, destination.table)
    serving.refresh_serving_table(
        table, destination.by_user, replace(serving.USER_LAYOUT, rows_per_bucket=50)
    )
    return destination


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_insert_and_lookup_prune_unrelated_buckets(spark, destination):
    new_payment = make_payment()
    table = live_table.open_table(spark, destination.table)
    scanned_files = table.read_keys(
        [new_payment["transaction_id"], uuid4(5)]
    ).inputFiles()
    pruned_files = [
        path
        for path in get_parquet_mtimes(destination.table)
        if not any(str(path) in uri for uri in scanned_files)
    ]
    assert len(pruned_files) > 3 * len(scanned_files)
    # Corrupt the pruned files so that any attempt to read them fails.
    for path in pruned_files:
        path.write_bytes(b"unreadable")

    request_df = make_df(
        spark,
        [
            {
                "request_id": 1,
                "received_at": NOW,
                "entries": [new_payment, PAYMENT_HISTORY[5]],
            }
        ],
        "batch_requests",
    )
    results = [
        collect_tuples(
            ingest.insert_requests(request_df, destination), "inserted", "duplicates"
        )
        for _ in range(2)
    ]
    assert results == [[(1, 1)], [(0, 2)]]
    table = live_table.open_table(spark, destination.table)
    for payment in (new_payment, PAYMENT_HISTORY[5]):
        assert_same_rows(
            live_table.find_payment(table, payment["transaction_id"]).collect(),
            [payment],
        )


def test_ingest_updates_serving_table_exactly_once_after_crash(
    spark, destination, crash_on_commit
):
    mtimes_before = get_parquet_mtimes(destination.by_user)
    raw_df = make_df(
        spark,
        make_staged_rows(
            [
                make_raw_row(user_id="41", timestamp="2025-12-24"),
                make_raw_row(amount="0"),
            ]
        ),
        "raw_rows",
    )
    with crash_on_commit("by-user"), pytest.raises(OSError):
        ingest.ingest_staged_rows(raw_df, destination, "night")
    for _ in ("restart", "replay"):
        ingest.ingest_staged_rows(raw_df, destination, "night")

    serving_table = serving.open_serving_table(spark, destination.by_user)
    payments_df = live_table.read_payments(spark, destination.table)
    assert mtimes_before.items() < get_parquet_mtimes(destination.by_user).items()
    assert_same_rows(serving_table.read().collect(), payments_df.collect())
    assert (
        serving.get_user_profile(serving_table, 41).collect()
        == users.user_stats(payments_df).filter("user_id = 41").collect()
    )
    page_df = serving.history_page(serving_table, 41, page_size=3)
    assert (
        page_df.collect() == users.history_page(payments_df, 41, page_size=3).collect()
    )
    assert len(page_df.inputFiles()) <= len(mtimes_before) / 4
    assert serving.get_user_profile(serving_table, 999).collect() == []


def test_live_and_serving_tables_reflect_edits_and_compaction(spark, destination):
    table = live_table.open_table(spark, destination.table)
    deletion = {
        "transaction_id": uuid4(41),
        "edit_type": "delete",
        "edit_id": 1,
        "edited_at": NOW,
    }
    edits_df = make_df(spark, [deletion], "txn_edits")
    for operation in (
        lambda: live_table.apply_edits(table, edits_df),
        lambda: live_table.compact(table),
    ):
        operation()
        assert collect_column(
            table.read_keys([uuid4(41), uuid4(42)]), "transaction_id"
        ) == [uuid4(42)]
        assert_same_rows(
            serving.refresh_serving_table(table, destination.by_user).read().collect(),
            PAYMENT_HISTORY[:41] + PAYMENT_HISTORY[42:],
        )


def test_lookup_in_empty_bucket_returns_no_rows(spark, tmp_path):
    snapshot = write_parquet(
        tmp_path / "snapshot.parquet", [make_payment(user_id=1) for _ in range(50)]
    )
    live_table.bootstrap(spark, snapshot, tmp_path / "table", copy=False)
    table = live_table.open_table(spark, tmp_path / "table")
    serving_table = serving.refresh_serving_table(
        table, tmp_path / "copy", replace(serving.USER_LAYOUT, rows_per_bucket=1)
    )
    assert serving_table.read_keys([2]).collect() == []
