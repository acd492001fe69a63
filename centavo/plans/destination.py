"""Ingestion destination setup for the predefined queries."""

from pyspark.sql import SparkSession

from centavo.jobs.ingest import Destination
from centavo.jobs.live_table import bootstrap
from centavo.sources.tables import table_path
from centavo.sources.workspace import new_folder


def create_destination(
    spark: SparkSession, data_dir: str, *, outcomes: bool = False
) -> Destination:
    """Create a destination and bootstrap its live table from the history in ``data_dir`` without copying the data."""
    destination = Destination.under(new_folder(spark, "service"), outcomes=outcomes)
    bootstrap(spark, table_path(data_dir, "txn_history"), destination.table, copy=False)
    return destination
