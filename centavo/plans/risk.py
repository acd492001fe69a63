"""Fraud signals and risk models over the payment history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.rules import IS_FAILED
from centavo.functions.sql import literal
from centavo.jobs.reviews import review_alert_settings
from centavo.models import behaviour, segments
from centavo.models.failure import FailureModel
from centavo.operators import anomalies, graph
from centavo.sources.tables import read_history
from centavo.sources.workspace import new_folder

# Default as-of time: the end of the year covered by the history. Pass ``now`` to override it.
YEAR_END = datetime(2026, 1, 1)


def failed_user_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = YEAR_END
) -> DataFrame:
    """Flag users with more than five failed payments in the last 30 days, most failures first."""
    return anomalies.failed_user_anomalies(read_history(spark, data_dir), now)


def anomaly_threshold_report(
    spark: SparkSession, data_dir: str, now: datetime = YEAR_END
) -> DataFrame:
    """Count the users the failed-payments alert would flag under each of nine configurations."""
    return review_alert_settings(
        read_history(spark, data_dir), now, new_folder(spark, "alert-settings")
    )


def flagged_user_case_file(
    spark: SparkSession, data_dir: str, now: datetime = YEAR_END
) -> DataFrame:
    """Build an analyst case report for each flagged user: alert details, profile and latest payments."""
    return anomalies.build_case_reports(read_history(spark, data_dir), now)


def failed_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily failed-payments alert and return the date ranges when each user would have been flagged."""
    return anomalies.alert_episodes(read_history(spark, data_dir))


def user_failure_rate_shift(
    spark: SparkSession, data_dir: str, now: datetime = YEAR_END
) -> DataFrame:
    """Flag users whose recent failure rate is more than twice their historical rate."""
    return anomalies.failure_rate_shifts(read_history(spark, data_dir), now)


def failure_merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with frequent failures concentrated at a single merchant."""
    return anomalies.merchant_concentration(read_history(spark, data_dir))


def attempt_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with more than five payment attempts in a ten-minute window."""
    return anomalies.attempt_velocity(read_history(spark, data_dir))


def merchant_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a merchant's failure rate exceeds three times its baseline, suggesting a merchant-side issue."""
    return anomalies.merchant_failure_spikes(read_history(spark, data_dir))


def failure_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users and merchants connected by repeated payment failures."""
    return graph.failure_rings(read_history(spark, data_dir))


def failure_risk_propagation(
    spark: SparkSession, data_dir: str, now: datetime = YEAR_END
) -> DataFrame:
    """Compute a risk score for each user and merchant from their proximity to flagged users in the failure graph."""
    return graph.propagate_risk(read_history(spark, data_dir), now)


def failure_probability_model(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Train the failure model on payments before ``train_until``; return predictions and labels for the rest."""
    history = read_history(spark, data_dir)
    train_filter = f"timestamp < {literal(train_until)}"
    model = FailureModel.train(
        history.filter(train_filter), new_folder(spark, "failure-model")
    )
    scored_df = model.score(history.filter(f"NOT {train_filter}"))
    return scored_df.selectExpr(
        "transaction_id", f"{IS_FAILED} AS failed", "failure_probability"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by spending category."""
    return segments.segment_users(read_history(spark, data_dir))


def unusual_behaviour_scores(
    spark: SparkSession, data_dir: str, now: datetime = YEAR_END
) -> DataFrame:
    """Rank payments from the last 30 days by deviation from the user's usual amount, hour, country and merchant."""
    return behaviour.score_recent_payments(read_history(spark, data_dir), now)
