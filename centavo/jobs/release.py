"""Reprocess quarantined rows after a rule is relaxed or their timestamps are no longer in the future."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.rules import BUSINESS_RULES, RULES_WITH_REFUNDS
from centavo.functions.sql import literal
from centavo.jobs import live_table
from centavo.jobs.ingest import open_quarantine
from centavo.operators import cleaning, intake
from centavo.schema import FIELDS
from centavo.sources import files
from centavo.sources.store import Store, new_run_id
from centavo.sources.workspace import scratch

_OUTCOME_SCHEMA = "run_id string, channel string, batch_id bigint, row_id bigint, old_type string, new_type string, outcome string"
# Row ids are unique across batches for staged rows but not for file rows, so channel and batch_id break ties.
_DEDUP_ORDER = (*intake.ROW_ORDER, "channel", "batch_id")


def open_releases(spark: SparkSession, quarantine: str) -> Store:
    """Open the store that records each quarantine entry's outcome for every release run."""
    return Store(spark, f"{quarantine}/releases", _OUTCOME_SCHEMA)


def reprocess_quarantine(
    spark: SparkSession,
    quarantine: str,
    table_path: str,
    as_of: datetime,
    *,
    allow_refunds: bool = False,
    run_id: str | None = None,
    order: Sequence[str] = _DEDUP_ORDER,
) -> DataFrame:
    """Revalidate all quarantined rows as if they were received at ``as_of``, and load those that now pass.

    Returns each entry's lineage, its ``old_type`` and ``new_type`` of rejection, and its ``outcome``: 'rejected',
    'inserted', or 'duplicate' if its id is already in the table or was inserted by an entry earlier in ``order``. The
    quarantine is left unchanged for auditing, and the outcomes are stored alongside it. Retry with the same ``run_id``
    to complete an interrupted release; repeating a completed release inserts nothing.
    """
    files.require_path(spark, quarantine, "quarantine")
    table = live_table.open_table(spark, table_path)
    releases = open_releases(spark, quarantine)
    run_id = run_id or new_run_id()
    # A batch ingested twice is quarantined twice, so deduplicate to get one entry per row.
    entries_df = open_quarantine(spark, quarantine).read().distinct()
    candidates_df = entries_df.selectExpr(
        *intake.LINEAGE_COLUMNS,
        *FIELDS,
        "rejection_type AS old_type",
        "received_at AS first_received_at",
        f"{literal(as_of)} AS received_at",
        "string(NULL) AS error_fields",
    )
    with scratch(spark, "release") as materialize:
        revalidated_df = materialize(
            cleaning.validate(
                candidates_df, RULES_WITH_REFUNDS if allow_refunds else BUSINESS_RULES
            )
        )
        valid_df = cleaning.filter_valid_rows(revalidated_df).selectExpr(
            *FIELDS, *intake.LINEAGE_COLUMNS, "first_received_at AS received_at"
        )
        existing_df = live_table.find_duplicate_candidates(
            table, valid_df, valid_df.count()
        )
        inserted_part = table.append(
            intake.new_rows(valid_df, existing_df, order), run_id
        )
        outcomes_df = intake.with_insert_status(
            revalidated_df, table.read([inserted_part], live_table.PAYMENT_WITH_LINEAGE)
        ).selectExpr(
            f"{literal(run_id)} AS run_id",
            *intake.LINEAGE_COLUMNS,
            "old_type",
            "rejection_type AS new_type",
            f"{intake.FINAL_OUTCOME} AS outcome",
        )
        return releases.read([releases.append(outcomes_df, run_id)])
