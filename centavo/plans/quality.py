"""Data quality plans: table validation, reconciliation against the mirror, and daily monitoring."""

from pyspark.sql import DataFrame, SparkSession

from centavo.models import volume
from centavo.operators import cleaning, comparison, intake, monitoring, quality
from centavo.schema import KEY
from centavo.sources.tables import read_for_parsing, read_history, read_table


def dataset_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eleven data contract checks (ids, ranges, domains and status distribution) on the history and the feed."""
    history_checks, feed_checks = (
        quality.check_dataset(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name in ("txn_history", "txn_feed")
    )
    return history_checks.union(feed_checks)


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history as a single row of control totals."""
    return quality.ingestion_summary(read_history(spark, data_dir))


def table_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the history and the mirror column by column."""
    column_diff = comparison.compare_columns(
        *_read_history_and_mirror(spark, data_dir), [KEY]
    )
    return column_diff.withColumnsRenamed(
        {"only_in_left": "only_in_history", "only_in_right": "only_in_mirror"}
    )


def mirror_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that are missing, extra or mismatched in the mirror."""
    return comparison.compare_rows(*_read_history_and_mirror(spark, data_dir), [KEY])


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and total amounts between the history and the mirror."""
    return comparison.reconcile_daily_totals(
        read_history(spark, data_dir), read_table(spark, data_dir, "txn_mirror")
    )


def rejection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected staged rows by rule and field, with the number of affected batches."""
    return quality.rejection_profile(
        cleaning.clean(read_for_parsing(spark, data_dir, "raw_rows"))
    )


def csv_upload_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV upload's rejected rows by type. This is a dry run: nothing is loaded."""
    validated_df = intake.from_csv_uploads(
        read_for_parsing(spark, data_dir, "csv_uploads")
    )
    return quality.rejections_by_batch(validated_df).withColumnRenamed(
        "batch_id", "upload_id"
    )


def strict_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows each rule would reject independently, including the optional strict rules."""
    return quality.rule_audit(
        cleaning.parse_fields(read_for_parsing(spark, data_dir, "raw_rows"))
    )


def rejection_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rejection rate and flag days when it more than doubles."""
    return monitoring.rejection_rate_alerts(
        cleaning.clean(read_for_parsing(spark, data_dir, "raw_rows"))
    )


def row_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history's daily row growth and flag days when it stalled."""
    return monitoring.volume_growth(read_history(spark, data_dir))


def expected_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily payment volume over the last 28 days with a trend and weekday forecast."""
    return volume.expected_daily_volume(read_history(spark, data_dir))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's arrival delays and duplicate messages per day."""
    return monitoring.feed_lateness(read_table(spark, data_dir, "txn_feed"))


def _read_history_and_mirror(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return comparison.with_string_timestamp(read_history(spark, data_dir)), read_table(
        spark, data_dir, "txn_mirror"
    )
