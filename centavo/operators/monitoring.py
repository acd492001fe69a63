"""Daily data health metrics: volume growth, rejections and late arrivals.

Each report aggregates its input by day first, so any subsequent window processes only one row per day.
"""

from pyspark.sql import DataFrame

from centavo.functions import money
from centavo.functions.sql import aliased_columns, rate_exceeds
from centavo.functions.times import day_of

BASELINE_DAYS = 7

_BASELINE_WINDOW = f"OVER (ORDER BY unix_date(day) RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"


def volume_growth(payments: DataFrame) -> DataFrame:
    """Count rows added per day, zero-filling gaps. Flag days below half the prior week's mean as ``stalled``."""
    daily_counts = payments.groupBy(
        *aliased_columns(busy_day=day_of("timestamp"))
    ).count()
    gap_end = "coalesce(lead(busy_day) OVER (ORDER BY busy_day) - 1, busy_day)"
    filled_counts = (
        daily_counts.selectExpr("*", f"{gap_end} AS last_day")
        .selectExpr("*", "explode(sequence(busy_day, last_day)) AS day")
        .selectExpr("day", "if(day = busy_day, count, 0) AS rows_added")
    )
    return filled_counts.selectExpr(
        "*",
        "sum(rows_added) OVER (ORDER BY unix_date(day)) AS rows_total",
        f"if(count(*) {_BASELINE_WINDOW} = {BASELINE_DAYS}, avg(rows_added) {_BASELINE_WINDOW}, NULL) AS expected_rows",
    ).selectExpr("*", "(rows_added < expected_rows / 2) IS TRUE AS stalled")


def rejection_rate_alerts(validated: DataFrame, factor: int = 2) -> DataFrame:
    """Compute the daily rejection rate and set ``alert`` when it exceeds ``factor`` times the prior week's rate."""
    daily_counts = validated.groupBy(*aliased_columns(day=day_of("received_at"))).agg(
        *aliased_columns(
            rows_in="count(*)",
            parse_errors="count_if(outcome = 'parse_error')",
            rejected="count_if(outcome = 'rejected')",
        )
    )
    return daily_counts.selectExpr(
        "*",
        f"sum(rejected) {_BASELINE_WINDOW} AS rejected_before",
        f"sum(rows_in) {_BASELINE_WINDOW} AS rows_before",
    ).selectExpr(
        *daily_counts.columns,
        "rejected / rows_in AS rejection_rate",
        "rejected_before / rows_before AS baseline_rate",
        f"({rate_exceeds('rejected', 'rows_in', factor, 'rejected_before', 'rows_before')}) IS TRUE AS alert",
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Count messages and redeliveries per day of receipt, bucketed by the delay between payment and arrival."""
    lateness = """CASE
        WHEN timestamp IS NULL THEN 'unknown'
        WHEN timestamp > received_at THEN 'early'
        WHEN timestamp >= received_at - INTERVAL 1 MINUTE THEN 'minute'
        WHEN timestamp >= received_at - INTERVAL 1 HOUR THEN 'hour'
        WHEN timestamp >= received_at - INTERVAL 24 HOURS THEN 'day'
        ELSE 'older' END"""
    return feed.groupBy(
        *aliased_columns(day=day_of("received_at"), lateness=lateness)
    ).agg(
        *aliased_columns(
            messages="count(DISTINCT message_id)",
            redeliveries="count(*) - count(DISTINCT message_id)",
        )
    )


def daily_upload_stats(reports: DataFrame) -> DataFrame:
    """Aggregate ingest reports into daily counts of received files, rejected files and rows by outcome."""
    row_counts = {
        name: f"sum({name})"
        for name in ("rows_in", "parse_errors", "rejected", "inserted", "duplicates")
    }
    metrics = aliased_columns(
        files="count(*)", refused_files="count_if(verdict != 'ok')", **row_counts
    )
    return reports.groupBy(*aliased_columns(day=day_of("received_at"))).agg(*metrics)


def daily_intake(
    received: DataFrame, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return the loaded count, loaded amount and quarantined count actually stored for each day of receipt."""
    day = f"{day_of('received_at')} AS day"
    entries = (
        received.selectExpr(day, "0 AS loaded", "0D AS amount", "0 AS quarantined")
        .union(
            loaded.filter("received_at IS NOT NULL").selectExpr(day, "1", "amount", "0")
        )
        .union(quarantined.selectExpr("day", "0", "0D", "1"))
    )
    return entries.groupBy("day").agg(
        *aliased_columns(
            loaded="sum(loaded)",
            loaded_amount=money.total(),
            quarantined="sum(quarantined)",
        )
    )
