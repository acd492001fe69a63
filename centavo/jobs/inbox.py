"""Incremental ingestion of a directory of CSV uploads, processing each file exactly once.

Spark's file stream source is unsuitable: it identifies files by path alone and skips empty files and some file names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from centavo.jobs.ingest import Destination, ingest, open_reports
from centavo.operators import intake
from centavo.sources.store import Store
from centavo.sources.uploads import UploadListing


def ingest_pending_files(
    spark: SparkSession,
    inbox: str,
    destination: Destination,
    checkpoint: str,
    files_per_run: int = 10_000,
) -> int:
    """Ingest the files in ``inbox`` that have no ingestion report yet, oldest first, and return the file count.

    Each run's file list is saved to ``checkpoint`` before it starts, so an interrupted run is resumed first with the
    same files. Only move fully written files into the directory, and leave them there until their report exists.
    """
    uploads = UploadListing(spark, inbox)
    plans = Store(spark, checkpoint, "file_id bigint, modified_ms bigint")
    file_count = 0
    while True:
        reports = open_reports(spark, destination.reports)
        if not plans.exists or reports.part_of(plans.parts[-1].run_id):
            processed_files = (
                reports.read()
                .filter("channel = 'csv'")
                .selectExpr("batch_id AS file_id")
            )
            pending_files = uploads.listing().join(
                processed_files, "file_id", "left_anti"
            )
            if pending_files.isEmpty():
                return file_count
            plans.replace(
                pending_files.orderBy("modified_ms", "file_id").limit(files_per_run)
            )
        ingest(
            intake.from_csv_uploads(_read_planned_uploads(uploads, plans.read())),
            destination,
            plans.parts[-1].run_id,
        )
        file_count += plans.parts[-1].rows


def _read_planned_uploads(uploads: UploadListing, plan: DataFrame) -> DataFrame:
    start_ms, end_ms = plan.agg(F.min("modified_ms"), F.max("modified_ms")).first()
    planned_uploads = uploads.read(range(start_ms, end_ms + 1)).join(
        broadcast(plan), "file_id", "left_semi"
    )
    return planned_uploads.withColumnRenamed("file_id", "upload_id")
