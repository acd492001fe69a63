import csv
import json
import math
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from centavo.jobs import archive
from centavo.jobs.storage_profile import category_totals, profile_formats
from centavo.schema import FIELDS, PAYMENT_SCHEMA
from centavo.session import unless_set
from centavo.sources import files, workspace
from centavo.sources.formats import FORMATS, read_files, write_and_read, write_files
from centavo.sources.snapshots import read_snapshot
from centavo.sources.store import ConcurrentWriteError, Part, Store
from centavo.sources.tables import read_for_parsing
from tests.builders import (
    NOW,
    collect_column,
    to_csv_text,
    make_data_dir,
    make_df,
    make_payment,
    make_raw_row,
    collect_tuples,
)
from tests.compare import assert_same_rows

# Synthetic strings that commonly break file serialization.
EDGE_CASE_STRINGS = [
    "",
    None,
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "\0",
    "\xf1\t",
]
EDGE_CASE_STRINGS += ["\uffff"]


def users(spark, *user_ids):
    return make_df(spark, [make_payment(user_id=user_id) for user_id in user_ids])


def read_stored_user_ids(spark, path):
    return sorted(collect_column(Store(spark, path, PAYMENT_SCHEMA).read(), "user_id"))


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize("format_name", FORMATS)
def test_format_round_trip_preserves_values(spark, tmp_path, format_name):
    rng = random.Random(3)
    random_strings = [
        "".join(rng.choices(list(filter(None, EDGE_CASE_STRINGS)), k=3))
        for _ in range(300)
    ]
    rows = [
        make_payment(transaction_id=text, status=text)
        for text in EDGE_CASE_STRINGS + random_strings
    ]
    rows += [
        make_payment(amount=amount)
        for amount in (None, math.nan, -math.inf, 0.1 + 0.2, 1e-300)
    ]
    timestamps = (
        None,
        datetime.min,
        datetime.max,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1582, 10, 10),
    )
    rows += [
        make_payment(timestamp=timestamp, user_id=-(2**63)) for timestamp in timestamps
    ] + [dict.fromkeys(FIELDS)]
    result_df = write_and_read(make_df(spark, rows), tmp_path / "copy", format_name)
    assert_same_rows(result_df.collect(), rows)


def test_csv_output_is_compatible_with_stdlib_reader(spark, tmp_path):
    write_files(
        make_df(
            spark, [make_payment(status=text) for text in EDGE_CASE_STRINGS]
        ).coalesce(1),
        tmp_path / "copy",
        "csv",
    )
    (csv_path,) = (tmp_path / "copy").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [record["status"] for record in csv.DictReader(csv_file)] == [
            text or "" for text in EDGE_CASE_STRINGS
        ]


def test_reads_files_written_by_pandas(spark, tmp_path):
    rows = [make_payment(timestamp=datetime(2025, 3, 9, 2, 30, 0, 123_000))]
    payments_pdf = pd.DataFrame(rows).astype(
        {"timestamp": "datetime64[ns]", "user_id": "int32", "merchant_id": "int32"}
    )
    payments_pdf.assign(note="extra").to_parquet(tmp_path / "a.parquet")
    payments_pdf.to_csv(tmp_path / "a.csv", index=False)
    payments_pdf.to_json(
        tmp_path / "a.jsonl", orient="records", lines=True, date_format="iso"
    )
    assert_same_rows(read_snapshot(spark, tmp_path / "a.parquet").collect(), rows)
    for format_name in ("csv", "jsonl"):
        assert_same_rows(
            read_files(spark, tmp_path / f"a.{format_name}", format_name).collect(),
            rows,
        )


def test_rejects_snapshot_with_missing_column(spark, tmp_path):
    write_files(users(spark, 1).drop("amount"), tmp_path / "short", "parquet")
    with pytest.raises(ValueError, match="lacks amount"):
        read_snapshot(spark, tmp_path / "short")


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException):
        write_files(users(spark, 1), tmp_path, "csv")
    assert (tmp_path / "notes.txt").exists()


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        to_csv_text(
            [make_raw_row()], [*FIELDS[:2], "merchant_id", "user_id", *FIELDS[4:]]
        )
    )
    with pytest.raises(Exception, match="header"):
        read_files(spark, tmp_path, "csv").collect()


@pytest.fixture
def small_splits(spark):
    with unless_set(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.mark.parametrize(
    "categories",
    [
        ['The "Other", too'],
        ["two\nlines"],
        ["a\rb"],
        ["\n" * 9000, *EDGE_CASE_STRINGS[2:]],
    ],
)
def test_reads_large_csv_with_special_characters_in_parallel(
    spark, tmp_path, small_splits, categories
):
    rng = random.Random(4)
    rows = [
        make_payment(category=rng.choice(categories), status=rng.choice(categories))
        for _ in range(200)
    ]
    (tmp_path / "large export.csv").write_bytes(to_csv_text(rows[1:]).encode())
    (tmp_path / "small.csv").write_bytes(to_csv_text(rows[:1]).encode())
    result_df = read_files(spark, tmp_path, "csv")
    assert_same_rows(result_df.collect(), rows)
    assert len(set(collect_column(result_df, "spark_partition_id()"))) > 3


def test_unescaped_quotes_in_large_csv_do_not_merge_records(
    spark, tmp_path, small_splits
):
    rows = [make_payment(category="5 inch" if i % 7 else "Food") for i in range(200)]
    (tmp_path / "export.csv").write_bytes(
        to_csv_text(rows).replace(" inch", '"').encode()
    )
    expected = [
        row | {"category": row["category"].replace(" inch", '"')} for row in rows
    ]
    assert_same_rows(read_files(spark, tmp_path, "csv").collect(), expected)


def test_uploads_in_single_row_group_are_repartitioned_across_all_cores(
    spark, tmp_path
):
    rng = random.Random(8)
    uploads = [
        {"upload_id": i, "received_at": NOW, "content": rng.randbytes(1000)}
        for i in range(3000)
    ]
    uploads_df = read_for_parsing(
        spark, make_data_dir(tmp_path, csv_uploads=uploads), "csv_uploads"
    )
    partition_ids = collect_column(uploads_df, "spark_partition_id()")
    assert (len(partition_ids), len(set(partition_ids))) == (
        len(uploads),
        spark.sparkContext.defaultParallelism,
    )


def test_profile_reports_matching_content_and_actual_file_sizes(spark, tmp_path):
    payments_df = make_df(spark, [make_payment(amount=0.1) for _ in range(30)])
    profile = {
        row.format: row for row in profile_formats(payments_df, tmp_path).collect()
    }

    assert list(profile) == list(FORMATS)
    for name, row in profile.items():
        assert row[1:5] == (30, 30, 3.0, make_payment()["timestamp"])
        assert row.size_bytes == sum(
            path.stat().st_size for path in (tmp_path / name).glob("part-*")
        )
        assert row.ratio_to_csv == row.size_bytes / profile["csv"].size_bytes
    assert [
        entry["format"] for entry in json.loads((tmp_path / "profile.json").read_text())
    ] == list(FORMATS)
    totals_df = category_totals(spark, {name: tmp_path / name for name in FORMATS})
    assert_same_rows(totals_df.collect(), [(name, "Food", 30, 3.0) for name in FORMATS])


def test_write_is_not_visible_until_committed(spark, tmp_path):
    store = Store(spark, tmp_path, PAYMENT_SCHEMA)
    part = store.write(users(spark, 1, 2), "first")
    assert not Store(spark, tmp_path, PAYMENT_SCHEMA).exists
    assert read_stored_user_ids(spark, tmp_path) == []
    store.commit(part)
    assert (part.rows, read_stored_user_ids(spark, tmp_path)) == (2, [1, 2])


def test_append_is_idempotent_per_run_id_even_after_replace(spark, tmp_path):
    first_part = Store(spark, tmp_path, PAYMENT_SCHEMA).append(users(spark, 1), "first")
    assert (
        Store(spark, tmp_path, PAYMENT_SCHEMA).append(users(spark, 1), "first")
        == first_part
    )
    Store(spark, tmp_path, PAYMENT_SCHEMA).replace(users(spark, 2), "second")
    Store(spark, tmp_path, PAYMENT_SCHEMA).append(users(spark, 1), "first")
    assert read_stored_user_ids(spark, tmp_path) == [2]
    assert Store(spark, tmp_path, PAYMENT_SCHEMA).unused_folders() == [
        f"{tmp_path}/{first_part.folder}"
    ]


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    stale_store = Store(spark, tmp_path, PAYMENT_SCHEMA)
    Store(spark, tmp_path, PAYMENT_SCHEMA).append(users(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        stale_store.append(users(spark, 2))
    assert read_stored_user_ids(spark, tmp_path) == [1]


def test_append_is_idempotent_after_many_runs_and_compaction(spark, tmp_path):
    store = Store(spark, tmp_path, PAYMENT_SCHEMA)
    first_part = store.append(users(spark, 1), "first")
    store.parts += [Part(f"later {i}", "part=empty", 0) for i in range(1001)]
    store.replace(store.read())
    assert (
        Store(spark, tmp_path, PAYMENT_SCHEMA).append(users(spark, 1), "first")
        == first_part
    )
    assert read_stored_user_ids(spark, tmp_path) == [1]


@pytest.mark.parametrize("commits", [1, 2, 3, 4, 1000])
def test_store_finds_latest_manifest_in_logarithmic_probes(
    spark, tmp_path, monkeypatch, commits
):
    (tmp_path / "_manifests").mkdir()
    for version in range(1, commits + 1):
        manifest = {
            "parts": [{"run_id": str(version), "folder": "part=empty", "rows": 0}]
        }
        (tmp_path / "_manifests" / f"{version:010d}.json").write_text(
            json.dumps(manifest)
        )
    probes, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: probes.append(args) or original_exists(*args)
    )
    monkeypatch.delattr(files, "names_in")
    assert Store(spark, tmp_path, PAYMENT_SCHEMA).parts[0].run_id == str(commits)
    assert len(probes) <= 2 * commits.bit_length() + 1


def test_archive_appends_only_to_partitions_with_new_rows(spark, tmp_path):
    existing_rows = [make_payment(timestamp=datetime(2025, 1, day)) for day in (1, 2)]
    late_row = make_payment(timestamp=datetime(2025, 1, 2, 9))
    incomplete_row = make_payment(amount=None)
    messages = [
        late_row,
        late_row | {"timestamp": NOW},
        existing_rows[0] | {"timestamp": NOW},
        incomplete_row,
    ]
    feed_df = make_df(
        spark,
        [row | {"message_id": n, "received_at": NOW} for n, row in enumerate(messages)],
        "txn_feed",
    )
    archive_dir = tmp_path / "archive"
    archive.build_archive(make_df(spark, existing_rows), archive_dir)
    mtimes_before = get_parquet_mtimes(archive_dir)

    archive.add_to_archive(feed_df, archive_dir, "first")
    mtimes_after = get_parquet_mtimes(archive_dir)
    assert mtimes_before.items() < mtimes_after.items()
    assert {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"day=2025-01-02"}
    assert_same_rows(
        collect_tuples(archive.read_archived_day(spark, archive_dir, date(2025, 1, 2))),
        [existing_rows[1], late_row],
    )

    archive.add_to_archive(feed_df, archive_dir, "again")
    assert get_parquet_mtimes(archive_dir) == mtimes_after


def test_reconcile_detects_row_missing_from_archive(spark, tmp_path):
    history_df = users(spark, 1, 2)
    archive_dir = tmp_path / "archive"
    archive.build_archive(history_df.where("user_id = 1"), archive_dir)
    added = archive.add_to_archive(
        make_df(spark, [make_payment(message_id=1, received_at=NOW)], "txn_feed"),
        archive_dir,
        "feed",
    )
    assert collect_tuples(archive.reconcile(history_df, added, archive_dir)) == [
        (make_payment()["timestamp"].date(), 2, 1, 2)
    ]


def test_scratch_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace.scratch(
        spark, "test"
    ) as materialize:
        (file_uri,) = materialize(users(spark, 1)).inputFiles()
        assert Path(file_uri.removeprefix("file://")).exists()
        raise ZeroDivisionError
    assert not Path(file_uri.removeprefix("file://")).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert workspace.shared_root(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_root_does_not_require_checkpoint_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()
