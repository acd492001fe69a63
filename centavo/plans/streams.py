"""Streaming plans. Each processes all available data in a stored table and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from centavo.jobs.ingest import open_outcomes, open_reports
from centavo.operators.monitoring import daily_upload_stats
from centavo.plans.destination import create_destination
from centavo.sources.tables import read_for_parsing, read_table, table_path
from centavo.sources.workspace import new_folder
from centavo.streaming import feed
from centavo.streaming.closing import FinalizedHourlyCounts
from centavo.streaming.ingest import start_row_ingest, start_upload_queue
from centavo.streaming.latency import LatencyMonitor
from centavo.streaming.replay import replay_in_order, stream_table
from centavo.streaming.runner import StreamJob


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged rows in arrival order and return each row's outcome."""
    destination = create_destination(spark, data_dir, outcomes=True)
    work_dir = new_folder(spark, "row-stream")
    replay_in_order(
        read_for_parsing(spark, data_dir, "raw_rows"),
        lambda raw_df: start_row_ingest(raw_df, destination, f"{work_dir}/checkpoint"),
    )
    return open_outcomes(spark, destination.outcomes).read()


def stream_upload_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CSV uploads in arrival order and return daily upload statistics."""
    destination = create_destination(spark, data_dir)
    work_dir = new_folder(spark, "upload-queue")
    replay_in_order(
        read_for_parsing(spark, data_dir, "csv_uploads"),
        lambda uploads: start_upload_queue(
            uploads, destination, f"{work_dir}/checkpoint"
        ),
    )
    return daily_upload_stats(open_reports(spark, destination.reports).read())


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first message for each transaction."""
    return _run_on_ordered_feed(
        feed.UniqueTransactions(spark, new_folder(spark, "unique-transactions")),
        data_dir,
    )


def stream_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per country and category over the history and the feed's new payments."""
    job = feed.LiveSummary(
        spark, new_folder(spark, "live-summary"), table_path(data_dir, "txn_history")
    )
    return _run_on_ordered_feed(job, data_dir)


def stream_failed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the failed-payments alert on the feed in 30-day sliding windows starting each midnight."""
    return _run_on_table(
        feed.FailedUserWindows(spark, new_folder(spark, "failed-users")),
        data_dir,
        "txn_feed",
    )


def stream_hourly_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's failed transactions per clock hour."""
    return _run_on_table(
        feed.HourlyFailures(spark, new_folder(spark, "hourly-failures")),
        data_dir,
        "txn_feed",
    )


def stream_daily_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's mean amount per day and category."""
    return _run_on_table(
        feed.DailyCategoryAverages(spark, new_folder(spark, "daily-averages")),
        data_dir,
        "txn_feed",
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed's payment attempts per user, splitting on gaps longer than 30 minutes."""
    return _run_on_table(
        feed.UserSessions(spark, new_folder(spark, "user-sessions")),
        data_dir,
        "txn_feed",
    )


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's payments, failures and late messages in hourly windows with a one-hour watermark."""
    return _run_on_ordered_feed(
        FinalizedHourlyCounts(spark, new_folder(spark, "closing-hours")), data_dir
    )


def stream_latency_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each endpoint breached its latency limit for every hour with calls."""
    return _run_on_table(
        LatencyMonitor(spark, new_folder(spark, "latency-watch")),
        data_dir,
        "latency_samples",
    )


def _run_on_table(job: StreamJob, data_dir: str, name: str) -> DataFrame:
    job.start(stream_table(job.spark, data_dir, name)).awaitTermination()
    return job.read()


def _run_on_ordered_feed(job: StreamJob, data_dir: str) -> DataFrame:
    replay_in_order(read_table(job.spark, data_dir, "txn_feed"), job.start)
    return job.read()
