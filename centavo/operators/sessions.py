"""Sessionization: a user's consecutive attempts share a session if they are at most an inactivity gap apart."""

from datetime import timedelta

from pyspark.sql import DataFrame

from centavo.functions.sql import aliased_columns
from centavo.functions.times import interval, time_bucket

DEFAULT_GAP = timedelta(minutes=30)


def user_sessions(attempts: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Return one row per session with its user, start time, end time and attempt count."""
    return merge_sessions(to_single_attempt_sessions(attempts), gap)


def to_single_attempt_sessions(attempts: DataFrame) -> DataFrame:
    """Convert each attempt into its own session."""
    return attempts.selectExpr(
        "user_id",
        "timestamp AS session_start",
        "timestamp AS session_end",
        "1L AS attempts",
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` always merge. Pre-aggregating them leaves only one
    row per bucket for the window to sort, even for the most active user.
    """
    merge_aggs = aliased_columns(
        session_start="min(session_start)",
        session_end="max(session_end)",
        attempts="sum(attempts)",
    )
    window_spec = "PARTITION BY user_id ORDER BY session_start"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.groupBy(
            "user_id", *aliased_columns(slot=time_bucket("session_start", gap))
        )
        .agg(*merge_aggs)
        .selectExpr(
            "*",
            f"(session_start <= {max_previous_end} + {interval(gap)}) IS NOT TRUE AS is_new",
        )
        .selectExpr("*", f"count_if(is_new) OVER ({window_spec}) AS session")
        .groupBy("user_id", "session")
        .agg(*merge_aggs)
        .drop("session")
    )
