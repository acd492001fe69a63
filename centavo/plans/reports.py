"""Business reports, dashboard metrics and back-office views of the payment history."""

from pyspark.sql import DataFrame, SparkSession

from centavo.jobs.business_reports import run_reports
from centavo.operators import backoffice, dashboard, reports, sketches
from centavo.sources.tables import read_history, table_path
from centavo.sources.workspace import new_folder


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per country, highest count first."""
    return reports.country_counts(read_history(spark, data_dir))


def category_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum amount per category."""
    return reports.category_amount_stats(read_history(spark, data_dir))


def top_users_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by total amount."""
    return reports.top_users_by_amount(read_history(spark, data_dir))


def failed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed payments for each of the 24 hours of the day."""
    return reports.failed_by_hour(read_history(spark, data_dir))


def recent_large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments over 500 in Mexico and Colombia from the last 30 days of data."""
    return reports.recent_large_transactions(read_history(spark, data_dir))


def top_category_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent payment category in each country."""
    return reports.top_category_per_country(read_history(spark, data_dir))


def users_with_many_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with more than five failed payments."""
    return reports.users_with_many_failures(read_history(spark, data_dir))


def daily_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per day and category."""
    return reports.daily_category_average(read_history(spark, data_dir))


def business_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight reports above and cross-check each against a separately computed result."""
    summary = run_reports(
        spark,
        table_path(data_dir, "txn_history"),
        new_folder(spark, "business-reports"),
    )
    return summary.select("report", "row_count", "equivalent")


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard totals and their country and category breakdowns as a single row."""
    return dashboard.summary(read_history(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by total amount."""
    return dashboard.top_merchants(read_history(spark, data_dir))


def top_merchants_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by total amount in each country."""
    return dashboard.top_merchants_by_country(read_history(spark, data_dir))


def admin_filtered_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all failed payments in Mexico, newest first, in pages of 50."""
    return backoffice.listing(
        read_history(spark, data_dir), status="failed", country_code="MX"
    )


def transaction_search(
    spark: SparkSession, data_dir: str, text: str = "4A 17"
) -> DataFrame:
    """Return payments whose transaction id or user id contains each search term in ``text``."""
    return backoffice.search(read_history(spark, data_dir), text)


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per year, month and day for drill-down."""
    return backoffice.calendar_counts(read_history(spark, data_dir))


def approx_distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user and merchant counts per day, per month and overall."""
    return sketches.approx_distinct_counts(read_history(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per country and category."""
    return sketches.amount_percentiles(read_history(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users and merchants with at least 1% of all payments) without counting every account."""
    return sketches.find_heavy_hitters(read_history(spark, data_dir))
