import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from centavo.jobs import bulk_load, ingest, live_table, release
from centavo.jobs.inbox import ingest_pending_files
from centavo.operators import cleaning, intake
from centavo.plans.catalog import duckdb_sql
from centavo.plans.ingest import quarantine_rejected_rows
from centavo.schema import FIELDS, PAYMENT_SCHEMA
from centavo.sources.store import Store
from centavo.sources.synthetic import generate_dirty_batch
from centavo.sources.uploads import read_csv_uploads
from tests.builders import (
    NOW,
    collect_column,
    to_csv_text,
    make_df,
    make_payment,
    make_staged_rows,
    make_raw_row,
    collect_tuples,
    uuid4,
    write_parquet,
)
from tests.compare import assert_matches_sql, assert_same_rows

EXISTING_PAYMENT = make_payment(transaction_id=uuid4(0))


@pytest.fixture
def snapshot(spark, tmp_path):
    return write_parquet(tmp_path / "snapshot.parquet", [EXISTING_PAYMENT])


@pytest.fixture
def destination(spark, tmp_path, snapshot):
    destination = ingest.Destination.under(tmp_path)
    live_table.bootstrap(spark, snapshot, destination.table)
    return destination


@pytest.fixture
def mixed_rows(spark):
    """Return one row per ingest outcome: inserted, duplicate, rejected and parse error."""
    rows = [
        make_raw_row(),
        make_raw_row(transaction_id=uuid4(0)),
        make_raw_row(amount="-1"),
        make_raw_row(amount="?"),
    ]
    return intake.from_staged_rows(make_df(spark, make_staged_rows(rows), "raw_rows"))


def sizes(spark, destination):
    """Return the row counts of the live table, quarantine and report stores."""
    stores = (
        live_table.open_table(spark, destination.table),
        ingest.open_quarantine(spark, destination.quarantine),
        ingest.open_reports(spark, destination.reports),
    )
    return tuple(store.read().count() for store in stores)


def write_landing_files(directory: Path, contents: dict[str, str]) -> str:
    """Write test files with modification times one second apart, starting at 2026-01-01."""
    directory.mkdir()
    for offset_seconds, (name, text) in enumerate(contents.items()):
        (directory / name).write_bytes(text.encode())
        os.utime(directory / name, (0, 1767225600 + offset_seconds))
    return str(directory)


def test_csv_ingest_end_to_end_and_rerun_inserts_nothing(spark, tmp_path, destination):
    new_row = make_raw_row(amount="1.00")
    files = {
        "z.csv": to_csv_text(
            [
                new_row,
                make_raw_row(category="Pets"),
                make_raw_row(transaction_id=uuid4(0)),
            ]
        ),
        "headless.csv": "a,b\n1,2\n",
        "nothing.csv": "",
        "a b.csv": to_csv_text(
            [new_row | {"amount": "2.00"}, make_raw_row(timestamp="today")],
            reversed(FIELDS),
        ),
    }
    inbox = write_landing_files(tmp_path / "inbox", files)

    reports = ingest.ingest_csv_files(spark, inbox, destination).orderBy("received_at")
    assert collect_tuples(
        reports, "file_name", "verdict", *intake.COUNT_COLUMNS, "rejections"
    ) == [
        ("z.csv", "ok", 3, 0, 3, 1, 2, 1, 1, {"invalid_category": 1}),
        ("headless.csv", "missing_columns", 0, 0, 0, 0, 0, 0, 0, {}),
        ("nothing.csv", "empty", 0, 0, 0, 0, 0, 0, 0, {}),
        ("a b.csv", "ok", 2, 1, 1, 0, 1, 0, 1, {}),
    ]
    assert sorted(
        collect_column(live_table.read_payments(spark, destination.table), "amount")
    ) == [1.0, 12.5]
    (quarantine_file,) = Path(destination.quarantine).glob("*/day=2026-01-01/*.json")
    assert (
        json.loads(quarantine_file.read_text()).items()
        >= {"file_name": "z.csv", "row_id": 2, "category": "Pets"}.items()
    )

    assert collect_column(
        ingest.ingest_csv_files(spark, inbox, destination), "sum(inserted)"
    ) == [0]
    assert sizes(spark, destination) == (2, 2, 8)


EDGE_CASE_FILES = {
    **{
        name: to_csv_text([make_raw_row()])
        for name in ("a.csv", "_b.csv", ".c.csv", "_d=1.csv", "[e] 100%.csv")
    },
    **dict.fromkeys(["nothing 100%.csv", "_nothing.csv"], ""),
}


def test_ingest_reports_empty_files_and_special_file_names(
    spark, tmp_path, destination
):
    inbox = write_landing_files(tmp_path / "inbox", EDGE_CASE_FILES)
    reports = ingest.ingest_csv_files(spark, inbox, destination)
    expected = [
        (name, "ok", 1) if text else (name, "empty", 0)
        for name, text in EDGE_CASE_FILES.items()
    ]
    assert (
        collect_tuples(
            reports.orderBy("received_at"), "file_name", "verdict", "inserted"
        )
        == expected
    )
    assert sorted(
        collect_column(read_csv_uploads(spark, f"{inbox}/*[ab].csv"), "file_name")
    ) == ["_b.csv", "a.csv"]
    assert collect_column(read_csv_uploads(spark, f"{inbox}/.c.csv"), "file_name") == [
        ".c.csv"
    ]


@pytest.mark.parametrize(
    ("store", "after"), [("table", False), ("table", True), ("reports", True)]
)
def test_inbox_ingests_each_file_exactly_once_after_crash(
    spark, tmp_path, destination, crash_on_commit, store, after
):
    inbox = write_landing_files(tmp_path / "inbox", EDGE_CASE_FILES)

    def ingest_pending() -> int:
        return ingest_pending_files(
            spark, inbox, destination, tmp_path / "checkpoint", files_per_run=5
        )

    with crash_on_commit(store, after), pytest.raises(OSError):
        ingest_pending()
    ingest_pending()
    (tmp_path / "inbox" / "a.csv").write_text(
        to_csv_text([make_raw_row(timestamp="2020-01-01")])
    )
    assert (ingest_pending(), ingest_pending()) == (1, 0)

    reports = ingest.open_reports(spark, destination.reports).read()
    expected = [(name, int(bool(text))) for name, text in EDGE_CASE_FILES.items()] + [
        ("a.csv", 1)
    ]
    assert_same_rows(collect_tuples(reports, "file_name", "inserted"), expected)
    assert sizes(spark, destination)[0] == 7


def test_reprocess_quarantine_loads_newly_valid_rows_once(
    spark, destination, crash_on_commit
):
    refund = make_raw_row(amount="-5")
    rows = [refund, refund, make_raw_row(timestamp="2026-02-01")]
    rows += [make_raw_row(amount="-5", category="Pets"), make_raw_row(amount="0")]
    for _ in ("sent", "sent again"):
        ingest.ingest_staged_rows(
            make_df(spark, make_staged_rows(rows), "raw_rows"), destination
        )

    def reprocess(run_id: str, allow_refunds: bool) -> list[str]:
        options = {"allow_refunds": allow_refunds, "run_id": run_id}
        reprocessed = release.reprocess_quarantine(
            spark,
            destination.quarantine,
            destination.table,
            datetime(2026, 3, 1),
            **options,
        )
        return collect_column(
            reprocessed.orderBy("row_id"), "coalesce(new_type, outcome)"
        )

    out_of_range = "amount_out_of_range"
    assert reprocess("strict", False) == [
        out_of_range,
        out_of_range,
        "inserted",
        out_of_range,
        out_of_range,
    ]
    with crash_on_commit("releases"), pytest.raises(OSError):
        reprocess("lenient", True)
    assert reprocess("lenient", True) == [
        "inserted",
        "duplicate",
        "duplicate",
        "invalid_category",
        out_of_range,
    ]
    assert "inserted" not in reprocess("once more", True)
    assert sizes(spark, destination)[:2] == (3, 10)
    assert release.open_releases(spark, destination.quarantine).read().count() == 15


def test_apply_edits_preserves_lineage_and_skips_unaffected_files(spark, destination):
    rows = [make_raw_row(transaction_id=uuid4(i)) for i in (1, 2, 3)]
    ingest.ingest_staged_rows(
        make_df(spark, make_staged_rows(rows), "raw_rows"), destination
    )
    edits = [
        make_payment(
            transaction_id=uuid4(1),
            amount=99.0,
            edit_type="change",
            edit_id=1,
            edited_at=NOW,
        ),
        {
            "transaction_id": uuid4(2),
            "edit_type": "delete",
            "edit_id": 2,
            "edited_at": NOW,
        },
    ]
    for batch in ([], edits, edits):
        table = live_table.open_table(spark, destination.table)
        written = live_table.apply_edits(table, make_df(spark, batch, "txn_edits"))
        assert uuid4(0) not in collect_column(table.read([written]), "transaction_id")
    payments_with_lineage = live_table.open_table(spark, destination.table).read(
        schema=live_table.PAYMENT_WITH_LINEAGE
    )
    expected = [(uuid4(0), 12.5, None), (uuid4(1), 99.0, 1), (uuid4(3), 12.5, 3)]
    assert_same_rows(
        collect_tuples(payments_with_lineage, "transaction_id", "amount", "row_id"),
        expected,
    )


def test_json_ingest_end_to_end(spark, tmp_path, destination):
    body = json.dumps(
        [make_raw_row(timestamp=1750000000, amount=9.999), make_raw_row(user_id=None)]
    )
    inbox = write_landing_files(
        tmp_path / "inbox", {"a.json": body, "cut.json": body[:-5], "none.json": "[]"}
    )
    reports = ingest.ingest_json_files(spark, inbox, destination).orderBy("received_at")
    assert collect_tuples(reports, "verdict", "rows_in", "inserted", "rejections") == [
        ("ok", 2, 1, {"null_field": 1}),
        ("unreadable", 0, 0, {}),
        ("ok", 0, 0, {}),
    ]


def test_rejected_request_is_excluded_from_deduplication(spark, destination):
    entry = make_payment(
        country_code="co", timestamp=datetime(2030, 1, 1, 0, 0, 0, 999_999)
    )
    batches = [
        [entry | {"amount": 1.0}, make_payment(status="Failed")],
        [entry, entry, EXISTING_PAYMENT],
    ]
    requests = [
        {"request_id": i, "received_at": NOW, "entries": entries}
        for i, entries in enumerate(batches)
    ]

    reports = ingest.insert_requests(
        make_df(spark, requests, "batch_requests"), destination
    ).orderBy("batch_id")
    actual = collect_tuples(reports, "verdict", "received", "inserted", "duplicates")
    assert actual == [("bad_entry", 2, 0, 0), ("accepted", 3, 1, 2)]
    normalized_entry = entry | {"country_code": "CO", "timestamp": datetime(2030, 1, 1)}
    assert_same_rows(
        live_table.read_payments(spark, destination.table).collect(),
        [EXISTING_PAYMENT, normalized_entry],
    )


def test_interrupted_run_publishes_no_payments_until_restarted(
    spark, destination, mixed_rows
):
    ingest.IngestRun(spark, destination, "night").prepare(mixed_rows, intake.ROW_ORDER)
    assert sizes(spark, destination) == (1, 1, 0)
    for _ in ("restart", "replay"):
        assert collect_tuples(
            ingest.ingest(mixed_rows, destination, "night"), *intake.COUNT_COLUMNS
        ) == [(4, 1, 3, 1, 2, 1, 1)]
        assert sizes(spark, destination) == (2, 1, 1)


def test_retry_after_committed_load_reports_original_counts(
    spark, destination, mixed_rows, crash_on_commit
):
    with crash_on_commit("reports"), pytest.raises(OSError):
        ingest.ingest(mixed_rows, destination, "night")
    assert sizes(spark, destination) == (2, 1, 0)
    assert collect_tuples(
        ingest.ingest(mixed_rows, destination, "night"), "inserted", "duplicates"
    ) == [(1, 1)]
    assert sizes(spark, destination) == (2, 1, 1)


def test_count_mismatch_blocks_publish(spark, destination, mixed_rows, monkeypatch):
    monkeypatch.setattr(
        intake, "new_rows", lambda incoming, existing, order: incoming.union(incoming)
    )
    with pytest.raises(ingest.CountMismatchError):
        ingest.ingest(mixed_rows, destination)
    assert sizes(spark, destination) == (1, 1, 0)


def test_ingest_requires_existing_table(spark, tmp_path, mixed_rows):
    with pytest.raises(FileNotFoundError, match="no live table"):
        ingest.ingest(mixed_rows, ingest.Destination.under(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_standalone_load_is_idempotent(spark, destination):
    validated = cleaning.validate(
        cleaning.parse_fields(generate_dirty_batch(spark, 200, NOW))
    )
    table = live_table.open_table(spark, destination.table)
    loads = [
        live_table.load(table, cleaning.filter_valid_rows(validated)) for _ in range(2)
    ]
    assert [(load.inserted, load.duplicates) for load in loads] == [(180, 0), (0, 180)]


def test_compaction_preserves_rows_and_lineage(spark, destination, mixed_rows):
    ingest.ingest(mixed_rows, destination)
    table = live_table.open_table(spark, destination.table)
    rows_before = table.read(schema=live_table.PAYMENT_WITH_LINEAGE).collect()
    live_table.compact(table)
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(
        table.read(schema=live_table.PAYMENT_WITH_LINEAGE).collect(), rows_before
    )


def test_quarantined_sample_rows_round_trip_through_storage(spark, data_dir):
    rejected_sql = f"""SELECT row_id, batch_id, received_at::DATE AS day, {', '.join(FIELDS)}, rejection_type
        FROM ({duckdb_sql('staged_outcomes')}) WHERE outcome = 'rejected'"""
    assert_matches_sql(
        quarantine_rejected_rows(spark, data_dir).drop("rejection_reason"),
        data_dir,
        rejected_sql,
    )


def test_bootstrap_reruns_only_if_incomplete(spark, tmp_path, snapshot):
    Store(spark, tmp_path / "table", PAYMENT_SCHEMA).write(
        make_df(spark, [make_payment()]), "bootstrap"
    )
    assert live_table.bootstrap(spark, snapshot, tmp_path / "table")
    assert not live_table.bootstrap(
        spark, tmp_path / "gone", tmp_path / "table", view="live"
    )
    assert_same_rows(spark.sql("SELECT * FROM live").collect(), [EXISTING_PAYMENT])


@pytest.mark.parametrize("copy", [True, False])
def test_bootstrap_requires_existing_snapshot(spark, tmp_path, copy):
    with pytest.raises(FileNotFoundError, match="snapshot"):
        live_table.bootstrap(spark, tmp_path / "gone", tmp_path / "table", copy=copy)


def test_load_csv_reconciles_counts_and_records_history(spark, tmp_path):
    row = make_raw_row()
    exports = {
        "repeats.csv": to_csv_text([row, row, make_raw_row()]),
        "clean.csv": to_csv_text([row]),
    }
    export_dir = write_landing_files(tmp_path / "exports", exports)
    table_dir = tmp_path / "table"
    history_dir = tmp_path / "loads"
    first_report, second_report = (
        bulk_load.load_csv(spark, f"{export_dir}/{name}", table_dir, history_dir)
        for name in exports
    )
    metric_columns = (
        "csv_rows",
        "processed_rows",
        "table_rows",
        "integrity_ok",
        "total_amount",
    )
    assert collect_tuples(first_report.union(second_report), *metric_columns) == [
        (3, 3, 2, False, 25.0),
        (1, 1, 1, True, 12.5),
    ]
    assert bulk_load.open_load_history(spark, history_dir).read().count() == 2


def test_load_parquet_skips_duplicates_or_overwrites(spark, tmp_path, snapshot):
    high_precision_payment = make_payment(
        amount=2.675, timestamp=datetime(2025, 3, 9, 2, 0, 0, 7)
    )
    other_snapshot = write_parquet(
        tmp_path / "other.parquet", [high_precision_payment] * 2
    )
    target = tmp_path / "mirror"
    assert collect_tuples(bulk_load.load_parquet(spark, snapshot, target)) == [
        ("append", 1, 0, 1, 0, 1, 12.5)
    ]
    with pytest.raises(FileNotFoundError):
        bulk_load.load_parquet(spark, tmp_path / "gone", target, clear=True)
    assert collect_tuples(bulk_load.load_parquet(spark, snapshot, target)) == [
        ("append", 1, 0, 0, 1, 1, 12.5)
    ]
    assert collect_tuples(
        bulk_load.load_parquet(spark, other_snapshot, target, clear=True)
    ) == [("clear", 2, 1, 1, 1, 1, 2.68)]
    assert collect_tuples(
        bulk_load.open_mirror(spark, target).read(), "timestamp", "amount"
    ) == [("2025-03-09 02:00:00", 2.68)]
