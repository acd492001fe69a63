"""End-to-end and per-stage ingestion queries for every channel. Each run bootstraps its own live table from history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.rules import REJECTION_TYPES
from centavo.functions.sql import literal
from centavo.jobs import ingest, live_table, release
from centavo.operators import (
    admission,
    cleaning,
    csv_uploads,
    dashboard,
    intake,
    json_batches,
    monitoring,
)
from centavo.plans.destination import create_destination
from centavo.schema import FIELDS
from centavo.sources.tables import read_for_parsing, read_history, read_table
from centavo.sources.workspace import materialize, new_folder


def csv_structure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each uploaded CSV file and return one verdict per file."""
    return csv_uploads.validate_structure(
        read_for_parsing(spark, data_dir, "csv_uploads")
    )


def csv_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the accepted CSV uploads as raw strings."""
    return csv_uploads.extract_upload_rows(
        read_for_parsing(spark, data_dir, "csv_uploads")
    )


def json_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract normalized records from the parseable JSON batch files."""
    return json_batches.extract_batch_rows(
        read_for_parsing(spark, data_dir, "json_batches")
    )


def normalize_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged rows into typed values and list the fields that failed to parse."""
    return cleaning.parse_fields(
        read_for_parsing(spark, data_dir, "raw_rows").select("row_id", *FIELDS)
    )


def parse_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that failed to parse, with their raw values and error reasons."""
    return cleaning.parse_errors(
        read_for_parsing(spark, data_dir, "raw_rows").drop("received_at")
    )


def file_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV upload and JSON batch records that failed to parse, with file, position and error reasons."""
    uploads_df, batches_df = (
        read_for_parsing(spark, data_dir, name)
        for name in ("csv_uploads", "json_batches")
    )
    return intake.find_parse_errors(uploads_df, batches_df)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each parseable staged row and report the first business rule it violates, if any."""
    validated_df = cleaning.clean(read_for_parsing(spark, data_dir, "raw_rows")).filter(
        "error_fields IS NULL"
    )
    return validated_df.selectExpr(
        "row_id", "outcome = 'valid' AS is_valid", "rejection_type", "failed_field"
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected staged rows and return the contents of the quarantine table."""
    entries_df = intake.quarantine_entries(
        intake.from_staged_rows(read_for_parsing(spark, data_dir, "raw_rows"))
    )
    quarantine = ingest.open_quarantine(spark, new_folder(spark, "quarantine"))
    quarantine.append(entries_df)
    return quarantine.read().select(
        "row_id", "batch_id", "day", *FIELDS, "rejection_type", "rejection_reason"
    )


def idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid staged rows and return the newly inserted ones."""
    table = live_table.open_table(spark, create_destination(spark, data_dir).table)
    load_result = live_table.load(
        table,
        cleaning.filter_valid_rows(
            cleaning.clean(read_for_parsing(spark, data_dir, "raw_rows"))
        ),
    )
    return table.read([load_result.part])


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged duplicates that differ from the retained payment. A load would skip them, losing any corrections."""
    valid_df = cleaning.filter_valid_rows(
        cleaning.clean(read_for_parsing(spark, data_dir, "raw_rows"))
    )
    incoming_df = materialize(valid_df.select(*intake.ROW_ORDER, *FIELDS), "valid-rows")
    return intake.find_duplicate_conflicts(incoming_df, read_history(spark, data_dir))


def batch_request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field-level admission rule violation in the batch request entries."""
    return admission.find_violations(read_table(spark, data_dir, "batch_requests"))


def raw_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all staged batches and return one report per batch, with rejection counts by type."""
    raw_df = read_for_parsing(spark, data_dir, "raw_rows")
    reports_df = ingest.ingest_staged_rows(raw_df, create_destination(spark, data_dir))
    rejection_counts = (
        f"coalesce(rejections['{name}'], 0) AS {name}" for name in REJECTION_TYPES
    )
    return reports_df.selectExpr(
        "batch_id", "received_at", *intake.COUNT_COLUMNS, *rejection_counts
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Ingest the staged rows, reprocess the quarantine with refunds allowed, and return each entry's outcome."""
    destination = create_destination(spark, data_dir)
    ingest.ingest_staged_rows(
        read_for_parsing(spark, data_dir, "raw_rows"), destination
    )
    outcomes_df = release.reprocess_quarantine(
        spark, destination.quarantine, destination.table, clock, allow_refunds=True
    )
    return outcomes_df.select("row_id", "batch_id", "old_type", "new_type", "outcome")


def csv_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV uploads and return one report per file."""
    incoming_df = intake.from_csv_uploads(
        read_for_parsing(spark, data_dir, "csv_uploads")
    )
    reports_df = ingest.ingest(incoming_df, create_destination(spark, data_dir))
    return reports_df.selectExpr(
        "batch_id AS upload_id", "verdict", *intake.COUNT_COLUMNS
    )


def json_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all JSON batch files and return one report per file."""
    incoming_df = intake.from_json_batches(
        read_for_parsing(spark, data_dir, "json_batches")
    )
    reports_df = ingest.ingest(incoming_df, create_destination(spark, data_dir))
    return reports_df.selectExpr(
        "batch_id AS file_id", "verdict = 'ok' AS readable", *intake.COUNT_COLUMNS
    )


def batch_request_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all batch requests, insert the accepted ones, and return one response per request."""
    reports_df = ingest.insert_requests(
        read_table(spark, data_dir, "batch_requests"),
        create_destination(spark, data_dir),
    )
    return reports_df.selectExpr(
        "batch_id AS request_id",
        "verdict",
        "received",
        "inserted",
        "duplicates AS duplicates_skipped",
    )


def live_system_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads and batch requests into one live table and compute the dashboard totals from it."""
    destination = create_destination(spark, data_dir)
    uploads_df = intake.from_csv_uploads(
        read_for_parsing(spark, data_dir, "csv_uploads")
    )
    requests_df = intake.from_requests(read_table(spark, data_dir, "batch_requests"))
    ingest.ingest(uploads_df.union(requests_df), destination)
    return dashboard.totals_by_scope(
        live_table.open_table(spark, destination.table).read()
    )


def ingest_restart_replay(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Simulate a crash, a restart and a replay of all runs, then return daily live table and quarantine counts."""
    raw_df = read_for_parsing(spark, data_dir, "raw_rows")
    destination = create_destination(spark, data_dir)
    incoming_df = intake.from_staged_rows(raw_df)
    is_early = f"received_at < {literal(split_at)}"
    run_inputs = {
        "early": incoming_df.filter(is_early),
        "late": incoming_df.filter(f"NOT {is_early}"),
    }

    ingest.ingest(run_inputs["early"], destination, "early", intake.ROW_ORDER)
    # Simulate a crash after the quarantine is written but before the load is committed.
    ingest.IngestRun(spark, destination, "late").prepare(
        run_inputs["late"], intake.ROW_ORDER
    )
    for run_id in ("late", "early", "late"):
        ingest.ingest(run_inputs[run_id], destination, run_id, intake.ROW_ORDER)

    loaded_df = live_table.open_table(spark, destination.table).read(
        schema=live_table.PAYMENT_WITH_LINEAGE
    )
    return monitoring.daily_intake(
        raw_df, loaded_df, ingest.open_quarantine(spark, destination.quarantine).read()
    )
