"""Fraud and merchant anomaly detection. The current time is always passed in, never read from the system clock."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, least

from centavo.functions.rules import IS_FAILED
from centavo.functions.sql import literal, aliased_columns, rate_exceeds
from centavo.functions.times import day_of, interval, time_bucket
from centavo.operators.users import enrich_users
from centavo.sources.workspace import materialize

MAX_WINDOW_DAYS = 365

# Time bucket width, in spans, for counting attempts. Wider buckets duplicate fewer rows; narrower ones reduce skew.
_SPANS_PER_SLOT = 12


@dataclass(frozen=True)
class Alert:
    """An alert rule that fires when a user has more than ``threshold`` failed payments within ``window_days``."""

    threshold: int = 5
    window_days: int = 30

    def __post_init__(self):
        if self.threshold < 0:
            raise ValueError(f"threshold must not be negative, got {self.threshold}")
        if not 1 <= self.window_days <= MAX_WINDOW_DAYS:
            raise ValueError(
                f"window_days must be from 1 to {MAX_WINDOW_DAYS}, not {self.window_days}"
            )

    def covers(self, now: datetime) -> str:
        """Return a SQL predicate for the window ending at ``now``. Later payments also match, to allow for clock skew."""
        return f"timestamp >= {literal(now - timedelta(days=self.window_days))}"


def flagged_users(
    payments: DataFrame, now: datetime, alerts: Sequence[Alert] = (Alert(),)
) -> DataFrame:
    """Return one row per user and triggered alert. All alerts share one scan and one shuffle."""
    widest_alert = max(alerts, key=lambda alert: alert.window_days)
    count_exprs = {
        f"in_{alert.window_days}_days": f"count_if({alert.covers(now)})"
        for alert in alerts
    }
    stack_args = ", ".join(
        f"in_{alert.window_days}_days, {alert.window_days:d}, {alert.threshold:d}"
        for alert in alerts
    )
    return (
        payments.filter(f"{IS_FAILED} AND {widest_alert.covers(now)}")
        .groupBy("user_id")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr(
            "user_id",
            f"stack({len(alerts)}, {stack_args}) AS (failed_count, window_days, threshold)",
        )
        .filter("failed_count > threshold")
    )


def failed_user_anomalies(
    payments: DataFrame, now: datetime, alert: Alert = Alert()
) -> DataFrame:
    """Return the users who trigger ``alert``, ordered by descending failure count."""
    return flagged_users(payments, now, [alert]).orderBy(
        desc("failed_count"), "user_id"
    )


def flagged_totals(flagged_df: DataFrame, alerts: Sequence[Alert]) -> DataFrame:
    """Count the ``flagged_users`` rows per alert, including alerts with no matches."""
    stack_args = ", ".join(
        f"{alert.threshold:d}, {alert.window_days:d},"
        f" count_if(threshold = {alert.threshold:d} AND window_days = {alert.window_days:d})"
        for alert in alerts
    )
    return flagged_df.selectExpr(
        f"stack({len(alerts)}, {stack_args}) AS (threshold, window_days, total_flagged)"
    )


def build_case_reports(
    payments: DataFrame, now: datetime, alert: Alert = Alert(), num_latest: int = 20
) -> DataFrame:
    """Return each flagged user's failure count in the alert window, lifetime profile and latest payment ids."""
    flagged_df = materialize(
        flagged_users(payments, now, [alert]).select("user_id", "failed_count"),
        "flagged-users",
    )
    profile_cols = (
        "transaction_count",
        "total_amount",
        "top_category",
        "top_country",
        "latest_ids",
    )
    return enrich_users(payments, flagged_df, num_latest).select(
        *flagged_df.columns, *profile_cols
    )


def failure_rate_shifts(
    payments: DataFrame,
    now: datetime,
    window_days: int = 30,
    factor: int = 2,
    min_recent_failed: int = 3,
    min_baseline_count: int = 5,
) -> DataFrame:
    """Return users whose recent failure rate exceeds ``factor`` times their own historical rate."""
    is_recent = Alert(window_days=window_days).covers(now)
    counts_df = payments.groupBy("user_id").agg(
        *aliased_columns(
            recent_count=f"count_if({is_recent})",
            recent_failed=f"count_if({is_recent} AND {IS_FAILED})",
            earlier_count=f"count_if(NOT {is_recent})",
            earlier_failed=f"count_if(NOT {is_recent} AND {IS_FAILED})",
        )
    )
    has_rate_increase = rate_exceeds(
        "recent_failed", "recent_count", factor, "earlier_failed", "earlier_count"
    )
    has_min_samples = f"recent_failed >= {min_recent_failed:d} AND earlier_count >= {min_baseline_count:d}"
    return counts_df.filter(f"{has_min_samples} AND {has_rate_increase}").selectExpr(
        "*",
        "recent_failed / recent_count AS recent_rate",
        "earlier_failed / earlier_count AS earlier_rate",
    )


def merchant_concentration(payments: DataFrame, threshold: int = 5) -> DataFrame:
    """Return users with more than ``threshold`` failed payments, over half of them at a single merchant."""
    failure_counts = (
        payments.filter(IS_FAILED).groupBy("user_id", "merchant_id").count()
    )
    agg_exprs = aliased_columns(
        failed_count="sum(count)",
        merchant_id="max_by(merchant_id, count)",
        merchant_failed="max(count)",
    )
    return (
        failure_counts.groupBy("user_id")
        .agg(*agg_exprs)
        .filter(f"failed_count > {threshold:d} AND 2 * merchant_failed > failed_count")
        .selectExpr("*", "merchant_failed / failed_count AS share")
    )


def attempt_velocity(
    payments: DataFrame, threshold: int = 5, span: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return users with more than ``threshold`` attempts within any ``span``, with the peak count and its timestamp.

    Each user's attempts are partitioned into time buckets that are counted independently; attempts near the end of a
    bucket are duplicated into the next as lookback context. The count is the difference of two running sums, because
    Spark recomputes a sliding window frame for every row, which is quadratic in the size of a burst.
    """
    start_bucket = time_bucket("timestamp", span * _SPANS_PER_SLOT)
    end_bucket = time_bucket(f"timestamp + {interval(span)}", span * _SPANS_PER_SLOT)
    running_sum_prefix = "sum(count) OVER (PARTITION BY user_id, slot ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND"
    before_span_bound = f"{interval(span + timedelta(microseconds=1))} PRECEDING"
    high_velocity_df = (
        payments.groupBy("user_id", "timestamp")
        .count()
        .selectExpr(
            "*",
            f"posexplode(sequence({start_bucket}, {end_bucket})) AS (slots_ahead, slot)",
        )
        .selectExpr(
            "*",
            f"{running_sum_prefix} CURRENT ROW) - coalesce({running_sum_prefix} {before_span_bound}), 0) AS attempts",
        )
        .filter(f"slots_ahead = 0 AND attempts > {threshold:d}")
    )
    return high_velocity_df.groupBy("user_id").agg(
        *aliased_columns(
            peak_attempts="max(attempts)",
            peak_at="min(struct(-attempts, timestamp)).timestamp",
            fast_rows="sum(count)",
        )
    )


def merchant_failure_spikes(
    payments: DataFrame, threshold: int = 5, factor: int = 3
) -> DataFrame:
    """Return days when a merchant had over ``threshold`` failures, at over ``factor`` times its rate on all other days."""
    daily_df = payments.groupBy(
        "merchant_id", *aliased_columns(day=day_of("timestamp"))
    ).agg(
        *aliased_columns(
            tx_count="count(*)",
            failed_count=f"count_if({IS_FAILED})",
            failed_users=f"count(DISTINCT if({IS_FAILED}, user_id, NULL))",
        )
    )
    is_spike = rate_exceeds(
        "failed_count", "tx_count", factor, "other_failed", "other_rows"
    )
    return (
        daily_df.selectExpr(
            "*",
            "sum(failed_count) OVER (PARTITION BY merchant_id) - failed_count AS other_failed",
            "sum(tx_count) OVER (PARTITION BY merchant_id) - tx_count AS other_rows",
        )
        .filter(f"failed_count > {threshold:d} AND {is_spike}")
        .selectExpr(
            "*",
            "failed_count / tx_count AS failure_rate",
            "other_failed / other_rows AS usual_rate",
        )
        .drop("other_failed", "other_rows")
    )


def alert_episodes(payments: DataFrame, alert: Alert = Alert()) -> DataFrame:
    """Backtest the alert daily and return each user's runs of consecutive flagged days, with peak failure counts."""
    max_date = payments.selectExpr(day_of("max(timestamp)")).scalar()
    failures = (
        payments.filter(IS_FAILED)
        .selectExpr("user_id", f"{day_of('timestamp')} AS first_day")
        .selectExpr("*", f"first_day + {alert.window_days - 1:d} AS last_day")
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY first_day)"
    return (
        _flagged_intervals(failures, alert.threshold)
        .selectExpr("*", f"NOT lag(last_day) {user_window} + 1 <=> first_day AS is_new")
        .selectExpr("*", f"count_if(is_new) {user_window} AS episode")
        .groupBy("user_id", "episode")
        .agg(
            *aliased_columns(
                first_day="min(first_day)",
                last_day="max(last_day)",
                peak_failed="max(failed_count)",
            )
        )
        .select(
            "user_id",
            "first_day",
            least("last_day", max_date).alias("last_day"),
            "peak_failed",
        )
    )


def alert_windows(failures: DataFrame, alert: Alert = Alert()) -> DataFrame:
    """Return the sliding windows in which a user's count of distinct failed transactions exceeds the threshold.

    A window starts at every midnight. ``failures`` must contain distinct ``user_id, transaction_id, day`` rows. A
    transaction that failed on several days is counted once per window.
    """
    previous_day = "lag(day) OVER (PARTITION BY user_id, transaction_id ORDER BY day)"
    window_starts = failures.selectExpr(
        "user_id",
        f"greatest(day - {alert.window_days - 1:d}, {previous_day} + 1) AS first_day",
        "day AS last_day",
    )
    return (
        _flagged_intervals(window_starts, alert.threshold)
        .selectExpr(
            "explode(sequence(first_day, last_day)) AS day", "user_id", "failed_count"
        )
        .selectExpr(
            "cast(day AS timestamp_ntz) AS window_start",
            f"cast(day + {alert.window_days:d} AS timestamp_ntz) AS window_end",
            "user_id",
            "failed_count",
        )
    )


def _flagged_intervals(failures: DataFrame, threshold: int) -> DataFrame:
    """Return the date intervals in which a user's failure count is constant and above ``threshold``.

    Each failure counts from ``first_day`` through ``last_day``. It is encoded as +1 and -1 deltas instead of one row
    per day. The deltas are pre-aggregated by day, so even the most active user has at most one row per day.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY day)"
    return (
        failures.selectExpr(
            "user_id", "stack(2, first_day, 1, last_day + 1, -1) AS (day, step)"
        )
        .groupBy("user_id", "day")
        .agg(*aliased_columns(step="sum(step)"))
        .selectExpr(
            "user_id",
            "day AS first_day",
            f"lead(day) {user_window} - 1 AS last_day",
            f"sum(step) {user_window} AS failed_count",
        )
        .filter(f"failed_count > {threshold:d}")
    )
