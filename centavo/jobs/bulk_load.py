"""Bulk loads for large trusted exports. Business rules are skipped, but rows are still deduplicated by id."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from centavo.functions import money
from centavo.functions.sql import literal, aliased_columns
from centavo.jobs.live_table import control_totals
from centavo.operators.comparison import with_string_timestamp
from centavo.operators.quality import ingestion_summary
from centavo.operators.skew import first_per_key
from centavo.schema import NON_KEY_FIELDS, KEY, MIRRORED_PAYMENT_SCHEMA, PAYMENT_SCHEMA
from centavo.session import run_concurrently
from centavo.sources import files
from centavo.sources.formats import read_files
from centavo.sources.snapshots import read_snapshot
from centavo.sources.store import Store, new_run_id
from centavo.sources.tables import create_local_df
from centavo.sources.workspace import scratch

_CSV_LOAD_SCHEMA = (
    "run_id string, source string, csv_rows bigint, processed_rows bigint, table_rows bigint, integrity_ok boolean,"
    " unique_users bigint, unique_merchants bigint, unique_countries bigint,"
    " earliest_ts timestamp_ntz, latest_ts timestamp_ntz, total_amount double, avg_amount double,"
    " completed_count bigint, failed_count bigint, pending_count bigint"
)
_PARQUET_LOAD_SCHEMA = (
    "mode string, rows_in_source bigint, deleted bigint, inserted bigint, skipped bigint,"
    " rows_in_table bigint, total_amount double"
)


def open_load_history(spark: SparkSession, path: str) -> Store:
    """Open the JSON Lines store that records the result of every CSV load."""
    return Store(spark, path, _CSV_LOAD_SCHEMA, "jsonl")


def load_csv(
    spark: SparkSession, source: str, target: str, history_path: str
) -> DataFrame:
    """Overwrite the table at ``target`` with a CSV export and append the result to the load history.

    Returns one row with the source, processed and table row counts, ``integrity_ok`` (whether all three match) and the
    table's ingestion summary. Duplicate ids are stored once, which shows up as a count mismatch but does not fail the
    load.
    """
    files.require_path(spark, source, "CSV export")
    table = Store(spark, target, PAYMENT_SCHEMA)
    run_id = new_run_id()
    observation = Observation()
    with scratch(spark, "csv-load") as materialize_temp:
        # Materialize so the CSV is parsed only once. The source row count comes from the materialized records.
        records = materialize_temp(read_files(spark, source, "csv"))
        # Observe the row count after the shuffle, so a retried map stage cannot double-count rows.
        deduplicated = (
            records.groupBy(KEY)
            .agg(
                *aliased_columns(
                    copies="count(*)", kept=f"min(struct({', '.join(NON_KEY_FIELDS)}))"
                )
            )
            .observe(observation, *aliased_columns(rows="coalesce(sum(copies), 0)"))
            .select(KEY, "kept.*")
        )
        csv_rows, _ = run_concurrently(
            spark, [records.count, lambda: table.replace(deduplicated, run_id)]
        )
    processed_rows = observation.get["rows"]
    result = ingestion_summary(table.read()).selectExpr(
        f"{literal(run_id)} AS run_id",
        f"{literal(str(source))} AS source",
        f"{csv_rows}L AS csv_rows",
        f"{processed_rows}L AS processed_rows",
        "total_rows AS table_rows",
        f"total_rows = {csv_rows} AND total_rows = {processed_rows} AS integrity_ok",
        "* EXCEPT (total_rows)",
    )
    load_history = open_load_history(spark, history_path)
    return load_history.read([load_history.append(result, run_id)])


def open_mirror(spark: SparkSession, path: str) -> Store:
    """Open the second service's mirror table."""
    return Store(spark, path, MIRRORED_PAYMENT_SCHEMA)


def load_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    clear: bool = False,
    unique_ids: bool = False,
) -> DataFrame:
    """Load a Parquet snapshot into the mirror table and return the load metrics as one row.

    Existing ids are skipped, unless ``clear`` is set to overwrite the table. The overwrite is a single atomic commit, so
    readers never see an empty table mid-load. Set ``unique_ids`` if the snapshot comes from a keyed table, to skip the
    sort needed for deduplication.
    """
    snapshot = with_string_timestamp(read_snapshot(spark, source)).withColumn(
        "amount", expr(money.round_to_cents("amount"))
    )
    table = open_mirror(spark, target)
    deduplicated = (
        snapshot if unique_ids else first_per_key(snapshot, [KEY], NON_KEY_FIELDS)
    )
    if clear:
        deleted = table.read().count()
        inserted = table.replace(deduplicated).rows
    else:
        deleted = 0
        inserted = table.append(deduplicated.join(table.read(), KEY, "left_anti")).rows
    rows_in_source = snapshot.count()
    counts = {
        "mode": "clear" if clear else "append",
        "rows_in_source": rows_in_source,
        "deleted": deleted,
        "inserted": inserted,
        "skipped": rows_in_source - inserted,
    }
    return create_local_df(
        spark, [counts | control_totals(table)], _PARQUET_LOAD_SCHEMA
    )
