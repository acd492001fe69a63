"""Storage plans: format conversion, table loads, archiving and data layout."""

from pyspark.sql import DataFrame, SparkSession

from centavo.jobs import archive, bulk_load, live_table, serving
from centavo.jobs.storage_profile import profile_formats
from centavo.operators.users import activity_spans
from centavo.plans.destination import create_destination
from centavo.session import run_concurrently
from centavo.sources.formats import write_and_read
from centavo.sources.tables import create_local_df, read_history, read_table, table_path
from centavo.sources.workspace import new_folder


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV and read it back unchanged."""
    return write_and_read(
        read_history(spark, data_dir), new_folder(spark, "csv-export"), "csv"
    )


def jsonl_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as JSON Lines and read it back unchanged, preserving nulls and duplicates."""
    return write_and_read(
        read_table(spark, data_dir, "txn_feed"),
        new_folder(spark, "jsonl-export"),
        "jsonl",
    )


def storage_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history's content and size in each of five storage formats."""
    return profile_formats(
        read_history(spark, data_dir), new_folder(spark, "storage-profile")
    )


def bootstrap_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the live table twice to show idempotency: only the first run copies the history."""
    target = new_folder(spark, "live-table")
    results = []
    for attempt in (1, 2):
        copied = live_table.bootstrap(
            spark, table_path(data_dir, "txn_history"), target, view="transactions"
        )
        totals = live_table.control_totals(live_table.open_table(spark, target))
        results.append({"attempt": attempt, "copied": copied, **totals})
    return create_local_df(
        spark,
        results,
        "attempt int, copied boolean, rows_in_table bigint, total_amount double",
    )


def parquet_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the history into two clones of the mirror, appending to one and truncating the other first."""

    def load_mirror(truncate: bool) -> DataFrame:
        target = new_folder(spark, "mirror")
        bulk_load.open_mirror(spark, target).adopt(table_path(data_dir, "txn_mirror"))
        return bulk_load.load_parquet(
            spark,
            table_path(data_dir, "txn_history"),
            target,
            clear=truncate,
            unique_ids=True,
        )

    append_result, truncate_result = run_concurrently(
        spark, [lambda: load_mirror(False), lambda: load_mirror(True)]
    )
    return append_result.union(truncate_result)


def admin_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge back-office updates and deletes into the live table and return its contents."""
    table = live_table.open_table(spark, create_destination(spark, data_dir).table)
    live_table.apply_edits(table, read_table(spark, data_dir, "txn_edits"))
    return table.read()


def daily_incremental_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history by day, load the feed incrementally, and return daily row counts before and after."""
    history = read_history(spark, data_dir)
    archive_dir = new_folder(spark, "archive")
    archive.build_archive(history, archive_dir)
    added = archive.add_to_archive(
        read_table(spark, data_dir, "txn_feed"), archive_dir, load_id="feed"
    )
    return archive.reconcile(history, added, archive_dir)


def user_ordered_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a serving table organized by user and return each user's activity span."""
    table = live_table.open_table(spark, create_destination(spark, data_dir).table)
    return activity_spans(
        serving.refresh_serving_table(table, new_folder(spark, "by-user")).read()
    )
