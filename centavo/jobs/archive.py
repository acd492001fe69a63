"""A plain Parquet payment archive, partitioned so that each day can be read or appended to independently."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.rules import IS_COMPLETE
from centavo.functions.sql import literal, aliased_columns
from centavo.functions.times import day_of
from centavo.operators.intake import FEED_ORDER, new_rows
from centavo.schema import FIELDS, PAYMENT_SCHEMA
from centavo.sources.formats import read_files, write_files
from centavo.sources.workspace import materialize, scratch

_PARTITION_COLUMNS = ["month", "day"]


def build_archive(payments: DataFrame, path: str) -> None:
    """Create a Parquet archive partitioned by payment month and day. The input must have unique ids."""
    write_files(
        _partition_by_day(payments, "initial"),
        path,
        "parquet_snappy",
        partition_by=_PARTITION_COLUMNS,
    )


def add_to_archive(
    batch: DataFrame, path: str, load_id: str, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Append the first complete row for each id not yet in any partition, and return daily counts of the added rows.

    Late-arriving rows are partitioned by their own timestamp. Writes are append-only and touch only partitions with new
    rows. The load is idempotent: rerunning a batch after success or failure adds only the missing rows.
    """
    archived = read_archive(batch.sparkSession, path)
    with scratch(batch.sparkSession, "increment") as materialize_temp:
        new_payments = materialize_temp(
            new_rows(batch.filter(IS_COMPLETE), archived, order_by)
        )
        _partition_by_day(new_payments, load_id).write.parquet(
            str(path), mode="append", partitionBy=_PARTITION_COLUMNS
        )
        return materialize(_daily_counts(new_payments), "added-rows")


def reconcile(
    initial_payments: DataFrame, added_counts: DataFrame, path: str
) -> DataFrame:
    """Return daily row counts for the initial load, the additions reported by ``add_to_archive`` and the archive.

    Each count comes from an independent source, so a lost or duplicated row shows up as a mismatch for that day.
    """
    archived_counts = (
        read_archive(initial_payments.sparkSession, path).groupBy("day").count()
    )
    counts = (
        _daily_counts(initial_payments)
        .join(added_counts, "day", "full")
        .join(archived_counts, "day", "full")
    )
    return counts.toDF("day", "rows_before", "rows_added", "rows_after").fillna(0)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived payments, including their ``month``, ``day`` and ``load_id`` columns."""
    return read_files(
        spark,
        path,
        "parquet",
        schema=f"{PAYMENT_SCHEMA}, load_id string, month string, day date",
    )


def read_archived_day(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one day's partition directly, without listing the other partitions."""
    return read_files(
        spark, f"{path}/month={day.isoformat()[:7]}/day={day.isoformat()}", "parquet"
    )


def _daily_counts(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*aliased_columns(day=day_of("timestamp"))).count()


def _partition_by_day(payments: DataFrame, load_id: str) -> DataFrame:
    """Add the archive columns and rebalance by day to avoid small files. Adaptive execution splits oversized days."""
    with_day = payments.selectExpr(
        *FIELDS, f"{literal(load_id)} AS load_id", f"{day_of('timestamp')} AS day"
    )
    return with_day.hint("rebalance", "day").selectExpr(
        "*", "left(string(day), 7) AS month"
    )
