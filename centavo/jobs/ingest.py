"""End-to-end ingestion: clean, quarantine, deduplicate and insert rows, then reconcile counts and write reports.

A run can ingest any number of batches. Runs are idempotent by ``run_id``: retrying an interrupted run with the same id
and input completes it, and rerunning a completed run only returns its reports.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from centavo.functions.sql import aliased_columns
from centavo.jobs import live_table, serving
from centavo.operators import intake
from centavo.operators.cleaning import filter_valid_rows
from centavo.schema import FIELDS, PAYMENT_SCHEMA, to_ddl
from centavo.session import run_concurrently
from centavo.sources import uploads
from centavo.sources.store import Part, Store, new_run_id
from centavo.sources.workspace import scratch

_QUARANTINE_SCHEMA = (
    f"channel string, batch_id bigint, row_id bigint, file_name string, {PAYMENT_SCHEMA},"
    " rejection_type string, rejection_reason string, received_at timestamp_ntz, day date"
)
_REPORT_SCHEMA = (
    "run_id string, channel string, batch_id bigint, file_name string, verdict string, received_at timestamp_ntz,"
    f" received bigint, {to_ddl(dict.fromkeys(intake.COUNT_COLUMNS, 'bigint'))}, rejections map<string, bigint>"
)
_ROW_OUTCOME_SCHEMA = (
    "row_id bigint, batch_id bigint, outcome string, rejection_type string"
)


class CountMismatchError(RuntimeError):
    """Raised when a run's row counts do not reconcile. Neither its rows nor its reports are published."""


@dataclass(frozen=True)
class Destination:
    """Output directories for an ingest run.

    If ``outcomes`` is set, per-row outcomes are written there. If ``by_user`` is set, every run refreshes the serving
    table at that path.
    """

    table: str
    quarantine: str
    reports: str
    outcomes: str | None = None
    by_user: str | None = None

    @classmethod
    def under(cls, base_dir: str, *, outcomes: bool = False) -> "Destination":
        """Create a destination whose outputs are subdirectories of ``base_dir``."""
        outcomes_path = f"{base_dir}/outcomes" if outcomes else None
        return cls(
            f"{base_dir}/table",
            f"{base_dir}/quarantine",
            f"{base_dir}/reports",
            outcomes_path,
        )


def open_quarantine(spark: SparkSession, path: str) -> Store:
    """Open the store of rejected rows and rejection reasons (JSON Lines, partitioned by day received)."""
    return Store(spark, path, _QUARANTINE_SCHEMA, "jsonl", partition_by=["day"])


def open_reports(spark: SparkSession, path: str) -> Store:
    """Open the store of batch reports for all runs (JSON Lines)."""
    return Store(spark, path, _REPORT_SCHEMA, "jsonl")


def open_outcomes(spark: SparkSession, path: str) -> Store:
    """Open the store of per-row outcomes."""
    return Store(spark, path, _ROW_OUTCOME_SCHEMA)


class IngestRun:
    """A two-phase ingest run: ``prepare`` writes the output and ``publish`` commits it."""

    def __init__(self, spark: SparkSession, destination: Destination, run_id: str):
        self._spark = spark
        self._run_id = run_id
        self._table = live_table.open_table(spark, destination.table)
        self._quarantine = open_quarantine(spark, destination.quarantine)
        self._reports = open_reports(spark, destination.reports)
        self._outcomes = (
            open_outcomes(spark, destination.outcomes) if destination.outcomes else None
        )
        self._by_user = destination.by_user
        self._unpublished: list[tuple[Store, Part]] = []

    def prepare(self, intake_df: DataFrame, order_by: Sequence[str]) -> None:
        """Quarantine rejected rows, and write the new rows and batch reports without committing them."""
        if self._reports.part_of(self._run_id):
            return
        with scratch(self._spark, "ingest") as materialize:
            # Parsing is the expensive step, so materialize it once; later steps read only the columns they need.
            input_metrics = Observation()
            staged_df = materialize(
                intake_df.observe(input_metrics, *aliased_columns(rows="count(row_id)"))
            )
            valid_df = filter_valid_rows(staged_df).select(
                *FIELDS, *intake.LINEAGE_COLUMNS, "received_at"
            )
            existing_df = live_table.find_duplicate_candidates(
                self._table, valid_df, input_metrics.get["rows"]
            )
            quarantine_part, inserted_part = run_concurrently(
                self._spark,
                [
                    lambda: self._quarantine.append(
                        intake.quarantine_entries(staged_df), self._run_id
                    ),
                    lambda: self._table.write(
                        intake.new_rows(valid_df, existing_df, order_by), self._run_id
                    ),
                ],
            )
            status_df = intake.with_insert_status(
                staged_df,
                self._table.read([inserted_part], live_table.PAYMENT_WITH_LINEAGE),
            )
            pending = [(self._table, inserted_part)]
            if self._outcomes:
                pending.append(
                    (
                        self._outcomes,
                        self._outcomes.write(
                            intake.row_outcomes(status_df), self._run_id
                        ),
                    )
                )
            row_counts = {
                "rows_in": input_metrics.get["rows"],
                "rejected": quarantine_part.rows,
                "inserted": inserted_part.rows,
            }
            # Commit the reports last, since they mark the run as complete.
            self._unpublished = [
                *pending,
                (self._reports, self._write_reports(status_df, row_counts)),
            ]

    def publish(self) -> DataFrame:
        """Commit the prepared writes and return the run's reports."""
        for store, part in self._unpublished:
            store.commit(part)
        if self._by_user:
            serving.refresh_serving_table(self._table, self._by_user)
        return self._reports.read([self._reports.part_of(self._run_id)])

    def _write_reports(
        self, status_df: DataFrame, row_counts: Mapping[str, int]
    ) -> Part:
        """Write the reports, check each one's count invariants and reconcile their totals with the rows written."""
        checks = {
            invariant: f"count_if(NOT ({invariant})) = 0"
            for invariant in intake.COUNT_INVARIANTS
        }
        for column, expected in row_counts.items():
            checks[f"{column} adds up to the {expected} rows written"] = (
                f"coalesce(sum({column}), 0) = {expected}"
            )
        check_results = Observation()
        reports_df = intake.batch_reports(status_df, self._run_id).observe(
            check_results, *aliased_columns(**checks)
        )
        part = self._reports.write(reports_df, self._run_id)
        if failed_checks := [
            check for check, passed in check_results.get.items() if not passed
        ]:
            raise CountMismatchError(
                f"run {self._run_id} breaks: {'; '.join(failed_checks)}"
            )
        return part


def ingest(
    intake_df: DataFrame,
    destination: Destination,
    run_id: str | None = None,
    order_by: Sequence[str] = intake.BATCH_ORDER,
) -> DataFrame:
    """Ingest intake rows from one channel or a union of channels, and return one report per batch."""
    run = IngestRun(intake_df.sparkSession, destination, run_id or new_run_id())
    run.prepare(intake_df, order_by)
    return run.publish()


def ingest_staged_rows(
    raw_df: DataFrame, destination: Destination, run_id: str | None = None
) -> DataFrame:
    """Ingest staged text rows, keeping the first row per id ordered by ``(received_at, row_id)``."""
    return ingest(
        intake.from_staged_rows(raw_df), destination, run_id, intake.ROW_ORDER
    )


def ingest_csv_files(
    spark: SparkSession, path: str, destination: Destination, run_id: str | None = None
) -> DataFrame:
    """Ingest the CSV uploads at ``path``, oldest first. Rejected files are reported and do not fail the run."""
    return ingest(
        intake.from_csv_uploads(uploads.read_csv_uploads(spark, path)),
        destination,
        run_id,
    )


def ingest_json_files(
    spark: SparkSession, path: str, destination: Destination, run_id: str | None = None
) -> DataFrame:
    """Ingest the JSON batch files at ``path``, oldest first. Unreadable files do not fail the run."""
    return ingest(
        intake.from_json_batches(uploads.read_json_batches(spark, path)),
        destination,
        run_id,
    )


def insert_requests(
    requests_df: DataFrame, destination: Destination, run_id: str | None = None
) -> DataFrame:
    """Accept or reject each posted batch as a whole, and insert the new payments from accepted batches."""
    return ingest(intake.from_requests(requests_df), destination, run_id)
