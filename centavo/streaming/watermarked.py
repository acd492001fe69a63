"""Windowed aggregations over the feed with bounded state, for any sink in append mode.

Spark evicts a window's state once event time is ``max_lateness`` past its end and drops rows that arrive after that.
Each progress report counts them as ``numRowsDroppedByWatermark``. The feed lateness profile shows how much data a given
threshold would drop. Watermarks require time-zone-aware timestamps, so the window bounds here are instants.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import session_window, window

from centavo.functions import money
from centavo.functions.rules import IS_FAILED
from centavo.functions.sql import aliased_columns
from centavo.functions.times import as_utc_timestamp
from centavo.operators.anomalies import Alert
from centavo.operators.sessions import DEFAULT_GAP
from centavo.schema import KEY


def deduplicate_transactions(feed: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Keep one message per transaction, provided duplicates arrive within ``max_lateness``, and add ``event_time``."""
    return (
        feed.filter(f"{KEY} IS NOT NULL AND timestamp IS NOT NULL")
        .selectExpr("*", f"{as_utc_timestamp('timestamp')} AS event_time")
        .withWatermark("event_time", _format_duration(max_lateness))
        .dropDuplicatesWithinWatermark([KEY])
    )


def hourly_failures(feed: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Count failed transactions in one-hour tumbling windows."""
    failures = deduplicate_transactions(feed.filter(IS_FAILED), max_lateness)
    return failures.groupBy(window("event_time", "1 hour")).agg(
        *aliased_columns(failed_count="count(*)")
    )


def daily_category_averages(feed: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Compute the transaction count and average amount per day and category."""
    payments = deduplicate_transactions(
        feed.filter(f"category IS NOT NULL AND {money.is_finite('amount')}"),
        max_lateness,
    )
    aggregates = aliased_columns(tx_count="count(*)", avg_amount="avg(amount)")
    return payments.groupBy(window("event_time", "24 hours"), "category").agg(
        *aggregates
    )


def failed_user_windows(
    feed: DataFrame, max_lateness: timedelta, alert: Alert = Alert()
) -> DataFrame:
    """Find users whose failed payments exceed the alert threshold, using sliding windows with a one-day slide."""
    return (
        deduplicate_transactions(
            feed.filter(f"{IS_FAILED} AND user_id IS NOT NULL"), max_lateness
        )
        .groupBy(
            window(
                "event_time",
                _format_duration(timedelta(days=alert.window_days)),
                "24 hours",
            ),
            "user_id",
        )
        .agg(*aliased_columns(failed_count="count(*)"))
        .filter(f"failed_count > {alert.threshold:d}")
    )


def user_sessions(
    feed: DataFrame, max_lateness: timedelta, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Count attempts per user session. A session window ends ``gap`` after its last attempt."""
    attempts = deduplicate_transactions(
        feed.filter("user_id IS NOT NULL"), max_lateness
    )
    return attempts.groupBy(
        session_window("event_time", _format_duration(gap)), "user_id"
    ).agg(*aliased_columns(attempts="count(*)"))


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(seconds=1)} seconds"
