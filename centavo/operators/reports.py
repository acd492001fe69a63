"""The eight standard business reports. Strings are grouped as stored, and all statuses are included unless noted."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from centavo.functions import money
from centavo.functions.rules import IS_FAILED
from centavo.functions.sql import literal, aliased_columns, is_in
from centavo.functions.times import day_of, interval
from centavo.operators.ordering import top_n
from centavo.operators.skew import first_per_key


def lookback_cutoff(payments: DataFrame, days: int) -> Column:
    """Return the timestamp ``days`` days before the latest payment, as a scalar subquery."""
    return payments.selectExpr(
        f"max(timestamp) - {interval(timedelta(days=days))}"
    ).scalar()


def country_counts(payments: DataFrame) -> DataFrame:
    """Count payments per country, sorted by count descending."""
    return (
        payments.groupBy("country_code")
        .agg(*aliased_columns(total="count(*)"))
        .orderBy(desc("total"), "country_code")
    )


def category_amount_stats(payments: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum amount per category."""
    # Clamp the mean to [min, max]: floating-point error can push the mean of equal amounts just outside that range.
    clamped_mean = "greatest(min(amount), least(max(amount), avg(amount)))"
    stats = aliased_columns(
        avg_amount=clamped_mean, min_amount="min(amount)", max_amount="max(amount)"
    )
    return payments.groupBy("category").agg(*stats).orderBy("category")


def top_users_by_amount(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top users by total amount, breaking ties by lowest user id."""
    totals_df = payments.groupBy("user_id").agg(
        *aliased_columns(total_amount=money.total(), tx_count="count(*)")
    )
    return top_n(totals_df, "total_amount", "user_id", limit).select(
        "user_id", "position", "total_amount", "tx_count"
    )


def failed_by_hour(payments: DataFrame) -> DataFrame:
    """Count failed payments for each of the 24 hours of the day, including hours with no failures."""
    counts_df = (
        payments.filter(IS_FAILED)
        .groupBy(*aliased_columns(hour="hour(timestamp)"))
        .count()
    )
    return counts_df.selectExpr(
        "map_from_entries(collect_list(struct(hour, count))) AS counts"
    ).selectExpr(
        "posexplode(transform(sequence(0, 23), hour -> coalesce(counts[hour], 0))) AS (hour, failed_count)"
    )


def recent_large_transactions(
    payments: DataFrame,
    above: float = 500.0,
    countries: Sequence[str] = ("MX", "CO"),
    window_days: int = 30,
) -> DataFrame:
    """Return large payments in ``countries`` within ``window_days`` of the table's latest payment, oldest first."""
    return (
        payments.filter(
            f"amount > {literal(above)} AND {is_in('country_code', countries)}"
        )
        .filter(col("timestamp") >= lookback_cutoff(payments, window_days))
        # A global sort samples its input first. Rebalancing lets it sample shuffle output instead of rescanning the table.
        .hint("rebalance")
        .orderBy("timestamp", "transaction_id")
    )


def top_category_per_country(payments: DataFrame) -> DataFrame:
    """Return each country's most frequent category with its count and mean amount, breaking ties alphabetically."""
    stats_df = payments.groupBy("country_code", "category").agg(
        *aliased_columns(tx_count="count(*)", avg_amount="avg(amount)")
    )
    return first_per_key(
        stats_df, ["country_code"], ["tx_count DESC", "category"]
    ).orderBy("country_code")


def users_with_many_failures(payments: DataFrame, more_than: int = 5) -> DataFrame:
    """Return users with more than ``more_than`` failed payments in total."""
    failures_df = (
        payments.filter(IS_FAILED)
        .groupBy("user_id")
        .agg(*aliased_columns(failed_count="count(*)"))
    )
    return failures_df.filter(f"failed_count > {more_than:d}").orderBy("user_id")


def daily_category_average(payments: DataFrame) -> DataFrame:
    """Return the mean amount per day and category. The day is cast to a string only after aggregation."""
    return (
        payments.groupBy(*aliased_columns(day=day_of("timestamp")), "category")
        .agg(*aliased_columns(avg_amount="avg(amount)"))
        .selectExpr("string(day) AS day", "category", "avg_amount")
        .orderBy("day", "category")
    )
