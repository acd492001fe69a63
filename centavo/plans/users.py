"""User profiles, payment histories and responses to the service's lookup requests."""

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.sql import literal
from centavo.operators import lookups, sessions, users
from centavo.sources.tables import read_history, read_table


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most payments and the time range of those payments."""
    return users.most_active_user(read_history(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total amount, payment count, and top category and country."""
    return users.user_stats(read_history(spark, data_dir))


def last_transactions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 payments for each user."""
    return users.latest_payments(read_history(spark, data_dir))


def user_spend_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total spend over the last 30 days of data."""
    return users.spend_since(read_history(spark, data_dir))


def active_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, find the users with more than two payments in that country."""
    return users.active_users_by_country(read_history(spark, data_dir))


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user's full history, newest first, with 20 payments per page."""
    return users.history_pages(read_history(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's payment history, splitting on gaps longer than 30 minutes."""
    return sessions.user_sessions(read_history(spark, data_dir))


def transaction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested payment by transaction id."""
    return lookups.find_transactions(
        read_history(spark, data_dir), _read_requests(spark, data_dir, "transaction")
    )


def user_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the payments for each requested user and date range."""
    return lookups.find_ranges(
        read_history(spark, data_dir), _read_requests(spark, data_dir, "range")
    )


def history_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested page of a user's history."""
    return lookups.find_history_pages(
        read_history(spark, data_dir), _read_requests(spark, data_dir, "history")
    )


def user_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested user profile."""
    return lookups.find_user_stats(
        read_history(spark, data_dir), _read_requests(spark, data_dir, "stats")
    )


def user_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each user referenced by a request exists in the payment history."""
    return lookups.find_users(
        read_history(spark, data_dir), read_table(spark, data_dir, "lookup_requests")
    )


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests").filter(
        f"kind = {literal(kind)}"
    )
