"""Streaming ingestion. Each micro-batch runs the batch ingest job, with the same rules, checks and reports.

Rows are deduplicated against the live table, so there is no streaming state and duplicates are detected no matter
how late they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from centavo.jobs.ingest import Destination, ingest
from centavo.operators import intake
from centavo.streaming.runner import AVAILABLE_NOW, Trigger, start_foreach_batch


def start_row_ingest(
    raw_df: DataFrame,
    destination: Destination,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest a stream of staged text rows."""
    return start_foreach_batch(
        intake.from_staged_rows(raw_df),
        lambda batch_df, run_id: ingest(
            batch_df, destination, run_id, intake.ROW_ORDER
        ),
        checkpoint_dir,
        trigger,
    )


def start_upload_queue(
    uploads_df: DataFrame,
    destination: Destination,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest a stream with one row per uploaded CSV file. For a folder of files, see ``centavo.jobs.inbox``."""
    parsed_df = intake.from_csv_uploads(uploads_df)
    return start_foreach_batch(
        parsed_df,
        lambda batch_df, run_id: ingest(batch_df, destination, run_id),
        checkpoint_dir,
        trigger,
    )
