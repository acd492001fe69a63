"""Streaming results must match batch results regardless of micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from centavo.jobs import ingest, live_table
from centavo.operators.monitoring import daily_upload_stats
from centavo.plans.catalog import duckdb_sql
from centavo.plans.destination import create_destination
from centavo.sources.tables import SCHEMAS, table_path
from centavo.streaming import feed, watermarked
from centavo.streaming.closing import FinalizedHourlyCounts
from centavo.streaming.ingest import start_row_ingest, start_upload_queue
from centavo.streaming.latency import LatencyMonitor
from centavo.streaming.replay import replay_in_order
from centavo.streaming.runner import AVAILABLE_NOW, Rollup, start_foreach_batch
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    NOW,
    collect_column,
    make_data_dir,
    make_failed_payment,
    collect_tuples,
    write_parquet,
)
from tests.compare import assert_matches_sql, assert_same_rows

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Reduce shuffle partitions, since every restart opens one state store per partition."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("tables"), **TABLES)


@pytest.fixture
def deliver(spark, tmp_path, crash_on_commit):
    """Stream rows to a job in three batches, injecting a crash after the second commits and before the third does."""

    def run(start_job, table, rows, crashing_store="result"):
        input_dir = tmp_path / "inbox"

        def process_available():
            start_job(
                spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
            ).awaitTermination()

        first_split = min(40, len(rows) // 3)
        second_split = min(150, 2 * len(rows) // 3)
        for batch_id, batch in enumerate(
            (rows[:first_split], rows[first_split:second_split], rows[second_split:])
        ):
            write_parquet(input_dir / f"{batch_id}.parquet", batch, table)
            if batch_id:
                with crash_on_commit(
                    crashing_store, after=batch_id == 1
                ), pytest.raises(StreamingQueryException):
                    process_available()
            process_available()

    return run


def get_sorted_rows(table, *keys):
    return sorted(TABLES[table], key=lambda row: [row[key] for key in keys])


@pytest.mark.parametrize(
    ("job_type", "table", "answer"),
    [
        (feed.HourlyFailures, "txn_feed", "stream_hourly_failed"),
        (feed.DailyCategoryAverages, "txn_feed", "stream_daily_category_average"),
        (feed.FailedUserWindows, "txn_feed", "stream_failed_users"),
        (feed.UserSessions, "txn_feed", "stream_user_sessions"),
        (LatencyMonitor, "latency_samples", "stream_latency_watch"),
    ],
)
def test_stream_matches_batch_despite_out_of_order_rows_and_crashes(
    spark, tmp_path, tables_dir, deliver, job_type, table, answer
):
    job = job_type(spark, tmp_path / "job")
    deliver(
        job.start, table, random.Random(0).sample(TABLES[table], len(TABLES[table]))
    )
    assert_matches_sql(job.read(), tables_dir, duckdb_sql(answer))


def test_deduplication_state_persists_across_crashes(
    spark, tmp_path, tables_dir, deliver
):
    job = feed.UniqueTransactions(spark, tmp_path / "job")
    deliver(
        job.start, "txn_feed", get_sorted_rows("txn_feed", "received_at", "message_id")
    )
    assert_matches_sql(job.read(), tables_dir, duckdb_sql("stream_dedup"))


def test_live_totals_count_each_payment_once_across_crashes(
    spark, tmp_path, tables_dir, deliver
):
    job = feed.LiveSummary(
        spark, tmp_path / "job", table_path(tables_dir, "txn_history")
    )
    deliver(
        job.start, "txn_feed", get_sorted_rows("txn_feed", "received_at", "message_id")
    )
    assert_matches_sql(job.read(), tables_dir, duckdb_sql("stream_live_summary"))


def test_ingest_loads_and_quarantines_once_across_crashes(
    spark, tmp_path, tables_dir, deliver
):
    destination = create_destination(spark, tables_dir, outcomes=True)
    rows = get_sorted_rows("raw_rows", "received_at", "row_id")
    deliver(
        lambda raw_df: start_row_ingest(raw_df, destination, tmp_path / "checkpoint"),
        "raw_rows",
        rows,
        "table",
    )

    outcomes_df = ingest.open_outcomes(spark, destination.outcomes).read()
    assert_matches_sql(outcomes_df, tables_dir, duckdb_sql("stream_ingest"))
    all_payments_sql = (
        f"FROM txn_history UNION ALL FROM ({duckdb_sql('idempotent_load')})"
    )
    assert_matches_sql(
        live_table.read_payments(spark, destination.table), tables_dir, all_payments_sql
    )
    quarantined_df = ingest.open_quarantine(spark, destination.quarantine).read()
    assert_same_rows(
        collect_tuples(quarantined_df, "row_id"),
        collect_tuples(outcomes_df.filter("outcome = 'rejected'"), "row_id"),
    )
    assert collect_column(
        ingest.open_reports(spark, destination.reports).read(), "sum(rows_in)"
    ) == [len(rows)]


def test_upload_queue_reports_each_file_once_across_crashes(
    spark, tmp_path, tables_dir, deliver
):
    destination = create_destination(spark, tables_dir)
    rows = get_sorted_rows("csv_uploads", "received_at", "upload_id")
    deliver(
        lambda uploads_df: start_upload_queue(
            uploads_df, destination, tmp_path / "checkpoint"
        ),
        "csv_uploads",
        rows,
        "table",
    )
    daily_stats_df = daily_upload_stats(
        ingest.open_reports(spark, destination.reports).read()
    )
    assert_matches_sql(daily_stats_df, tables_dir, duckdb_sql("stream_upload_queue"))


def test_hourly_windows_finalize_consistently_across_crashes(
    spark, tmp_path, tables_dir, deliver
):
    job = FinalizedHourlyCounts(spark, tmp_path / "job")
    deliver(
        job.start, "txn_feed", get_sorted_rows("txn_feed", "received_at", "message_id")
    )
    assert_matches_sql(job.read(), tables_dir, duckdb_sql("stream_watermarked_windows"))
    assert [job.dropped().read().count()] == collect_column(
        job.read(), "sum(dropped_messages)"
    )


def test_finalized_windows_are_evicted_from_state(spark, tmp_path):
    def make_message(message_id: int, event_hour: float, arrival_hour: float) -> dict:
        timestamps = {
            "timestamp": NOW + timedelta(hours=event_hour),
            "received_at": NOW + timedelta(hours=arrival_hour),
        }
        return make_failed_payment(message_id=message_id, **timestamps)

    job = FinalizedHourlyCounts(spark, tmp_path / "job")
    on_time_rows = [make_message(hour, hour, hour) for hour in range(100)]
    batches = [
        [*on_time_rows, make_message(100, 100.9, 99.9)],
        [make_message(101, 98, 99.99), make_message(102, 98.99, 100)],
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", rows, "txn_feed")
        query = job.start(
            spark.readStream.schema(SCHEMAS["txn_feed"]).parquet(f"{tmp_path}/inbox")
        )
        query.awaitTermination()
    hourly_counts = collect_tuples(
        job.read().orderBy("window_start"), "kept_messages", "dropped_messages"
    )
    assert hourly_counts[97:100] == [(1, 0), (2, 1), (1, 0)]
    assert query.lastProgress.stateOperators[0].numRowsTotal < 20


def test_failed_user_windows_reads_only_weeks_near_batch(spark, tmp_path):
    job = feed.FailedUserWindows(spark, tmp_path / "job")
    batches = [
        [make_failed_payment(timestamp=event_time) for _ in range(3)]
        for event_time in (datetime(2020, 1, 1), NOW, NOW)
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", rows, "txn_feed")
        job.start(
            spark.readStream.schema(SCHEMAS["txn_feed"]).parquet(f"{tmp_path}/inbox")
        ).awaitTermination()
        if not batch_id:
            # Corrupt the oldest week's file so that any attempt to reread it fails.
            (oldest_file,) = (tmp_path / "job" / "failures").rglob("*.parquet")
            oldest_file.write_bytes(b"unreadable")
    assert collect_column(job.read(), "failed_count") == [6] * 30


def test_replay_splits_batches_by_byte_size(spark, tmp_path):
    rows = [
        make_failed_payment(
            message_id=minute, received_at=NOW + timedelta(minutes=minute)
        )
        for minute in range(100)
    ]
    source_path = tmp_path / "feed.parquet"
    batches = []

    def start_job(stream_df):
        def record_batch(batch_df, _):
            batches.append(sorted(collect_column(batch_df, "message_id")))

        return start_foreach_batch(
            stream_df, record_batch, tmp_path / "checkpoint", AVAILABLE_NOW
        )

    feed_df = spark.read.parquet(write_parquet(source_path, rows[::-1], "txn_feed"))
    replay_in_order(
        feed_df, start_job, bytes_per_delivery=source_path.stat().st_size // 4 + 1
    )
    assert batches == [list(range(start, start + 25)) for start in range(0, 100, 25)]


def test_running_job_output_is_readable_after_each_batch(spark, tmp_path):
    def make_attempt(minute):
        return make_failed_payment(timestamp=NOW + timedelta(minutes=minute))

    (tmp_path / "inbox").mkdir()
    job = feed.UserSessions(spark, tmp_path / "job")
    first_attempt = make_attempt(0)
    results = []
    stream_df = spark.readStream.schema(SCHEMAS["txn_feed"]).parquet(
        f"{tmp_path}/inbox"
    )
    query = job.start(stream_df, trigger={"processingTime": "100 milliseconds"})
    try:
        for batch_id, rows in enumerate(
            [[first_attempt], [first_attempt, make_attempt(60)], [make_attempt(30)]]
        ):
            write_parquet(tmp_path / "arriving.parquet", rows, "txn_feed")
            (tmp_path / "arriving.parquet").rename(
                tmp_path / "inbox" / f"{batch_id}.parquet"
            )
            query.processAllAvailable()
            results.append(collect_column(job.read(), "attempts"))
    finally:
        query.stop()
    assert results == [[1], [1, 1], [3]]


def test_rollup_compacts_only_when_max_parts_is_exceeded(spark, tmp_path):
    rollup = Rollup(
        spark,
        tmp_path,
        "id bigint",
        lambda df: df.selectExpr("sum(id) AS id"),
        max_parts=2,
    )
    states = []
    for num_rows in (2, 3, 4, 5):
        rollup.append(spark.range(num_rows))
        states.append((len(rollup.parts), *collect_column(rollup.read(), "id")))
    assert states == [(1, 1), (2, 4), (1, 10), (2, 20)]


@pytest.mark.parametrize(
    ("windows", "figure", "expected"),
    [
        (
            watermarked.hourly_failures,
            "struct(unix_seconds(window.start), failed_count)",
            [(1767225600, 6)],
        ),
        (
            watermarked.daily_category_averages,
            "struct(tx_count, avg_amount)",
            [(6, 12.5)],
        ),
        (watermarked.failed_user_windows, "failed_count", [6] * 30),
        (watermarked.user_sessions, "attempts", [6]),
    ],
)
def test_windows_accept_late_rows_only_within_watermark(
    spark, tmp_path, windows, figure, expected
):
    on_time_rows = [
        make_failed_payment(timestamp=NOW + timedelta(minutes=minute))
        for minute in (10, 20, 30, 40, 50)
    ]
    future_row = make_failed_payment(timestamp=datetime(2026, 6, 1))
    batches = [
        on_time_rows,
        [make_failed_payment(timestamp=NOW), on_time_rows[0], future_row],
        [make_failed_payment(timestamp=NOW)],
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", rows, "txn_feed")
        stream_df = windows(
            spark.readStream.schema(SCHEMAS["txn_feed"]).parquet(f"{tmp_path}/inbox"),
            timedelta(hours=2),
        )
        query = stream_df.writeStream.trigger(availableNow=True).start(
            f"{tmp_path}/out", "parquet", checkpointLocation=f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
    assert collect_column(spark.read.parquet(f"{tmp_path}/out"), figure) == expected
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsDroppedByWatermark for operator in state_operators) == 1
