"""Summary reports that persist their underlying detail for later analysis."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from centavo.operators import anomalies, latency
from centavo.sources.formats import write_and_read


def review_alert_settings(
    payments_df: DataFrame,
    as_of: datetime,
    output_dir: str,
    thresholds: Sequence[int] = (5, 7, 10),
    windows: Sequence[int] = (7, 30, 365),
) -> DataFrame:
    """Count the users each threshold and window would flag, and write those users to ``flagged_users``."""
    alerts = list(
        dict.fromkeys(
            anomalies.Alert(threshold, days)
            for threshold in thresholds
            for days in windows
        )
    )
    flagged_df = write_and_read(
        anomalies.flagged_users(payments_df, as_of, alerts),
        f"{output_dir}/flagged_users",
    )
    return anomalies.flagged_totals(flagged_df, alerts)


def review_latency_runs(
    index_df: DataFrame, samples_df: DataFrame, output_dir: str
) -> DataFrame:
    """Compare all logged runs, writing the result to ``comparison`` and per-run percentiles to ``runs``."""
    runs_df = write_and_read(
        latency.logged_run_percentiles(index_df, samples_df), f"{output_dir}/runs"
    )
    return write_and_read(latency.compare_runs(runs_df), f"{output_dir}/comparison")
