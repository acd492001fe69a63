"""Operations on the live payments table, which holds exactly one row per transaction id."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from centavo.functions import money
from centavo.functions.sql import literal
from centavo.operators import backoffice
from centavo.operators.admission import MAX_ENTRIES
from centavo.operators.intake import ROW_ORDER, new_rows
from centavo.schema import FIELDS, KEY, PAYMENT_SCHEMA
from centavo.sources import files
from centavo.sources.keyed import KeyedStore, BucketLayout, open_store
from centavo.sources.snapshots import read_snapshot
from centavo.sources.store import Part, Store
from centavo.sources.workspace import scratch

# Ingested rows are stored with their lineage columns. Read the table with this schema to include them.
PAYMENT_WITH_LINEAGE = f"{PAYMENT_SCHEMA}, channel string, batch_id bigint, row_id bigint, received_at timestamp_ntz"

ID_LAYOUT = BucketLayout(KEY)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. Use ``part`` with ``Store.read`` to read the inserted rows."""

    inserted: int
    duplicates: int
    part: Part


def bootstrap(
    spark: SparkSession,
    snapshot_path: str,
    table_path: str,
    *,
    copy: bool = True,
    layout: BucketLayout | None = None,
    view: str | None = None,
) -> bool:
    """Create the live table from a Parquet snapshot with unique ids. Return True if this call created it.

    An existing table is left unchanged; an interrupted copy is redone. With ``copy=False``, the snapshot's files are
    registered in place at no cost; they must match the table's column types and must not change afterwards. With
    ``layout=ID_LAYOUT``, every write requires a sort, but point lookups and small inserts avoid a full scan. ``view``
    registers the table's current state as a temporary view for SQL queries.
    """
    if layout and (layout.key != KEY or not copy):
        raise ValueError(
            f"a live table can only be laid out by {KEY}, and only as a copy"
        )
    table = open_store(spark, table_path, PAYMENT_SCHEMA)
    is_new = not table.exists
    if is_new and layout:
        table = KeyedStore.create(spark, table_path, PAYMENT_SCHEMA, layout)
        table.commit(table.write_copy(read_snapshot(spark, snapshot_path), "bootstrap"))
    elif is_new and copy:
        table.append(read_snapshot(spark, snapshot_path), "bootstrap")
    elif is_new:
        table.adopt(snapshot_path)
    if view:
        table.read().createOrReplaceTempView(view)
    return is_new


def open_table(spark: SparkSession, path: str) -> Store:
    """Open the live table. Raise if it is missing, so that a mistyped path cannot create a second table."""
    table = open_store(spark, path, PAYMENT_SCHEMA)
    if not table.exists:
        raise FileNotFoundError(
            f"there is no live table at {path}; create it with bootstrap first"
        )
    return table


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read payments from a live table or plain Parquet files at ``path``."""
    files.require_path(spark, path, "payments table")
    table = open_store(spark, path, PAYMENT_SCHEMA)
    return table.read() if table.exists else read_snapshot(spark, path)


def find_payment(table: Store, transaction_id: str) -> DataFrame:
    """Return the payment with the given id, if any. Avoids a full scan if the table is bucketed by id."""
    if isinstance(table, KeyedStore):
        return table.read_keys([transaction_id])
    return table.read().filter(f"{KEY} = {literal(transaction_id)}")


def find_duplicate_candidates(
    table: Store, incoming_df: DataFrame, incoming_count: int
) -> DataFrame:
    """Return payments matching the incoming ids for a small batch on a bucketed table, otherwise all payments."""
    if isinstance(table, KeyedStore) and incoming_count <= MAX_ENTRIES:
        return table.read_keys(
            [key for (key,) in incoming_df.select(KEY).dropna().collect()]
        )
    return table.read()


def load(
    table: Store,
    valid: DataFrame,
    order_by: Sequence[str] = ROW_ORDER,
    run_id: str | None = None,
) -> LoadResult:
    """Atomically insert the first row, by ``order_by``, for each new id. Existing rows are never updated."""
    with scratch(table.spark, "load") as materialize:
        incoming_df = materialize(valid.select(*dict.fromkeys([*FIELDS, *order_by])))
        count = incoming_df.count()
        part = table.append(
            new_rows(
                incoming_df,
                find_duplicate_candidates(table, incoming_df, count),
                order_by,
            ),
            run_id,
        )
        return LoadResult(part.rows, count - part.rows, part)


def apply_edits(table: Store, edits_df: DataFrame, run_id: str | None = None) -> Part:
    """Atomically apply back-office edits, rewriting only the files that contain an edited payment."""
    edited_keys_df = backoffice.effective_edits(edits_df).select(KEY)
    return table.rewrite(
        edited_keys_df,
        lambda df: backoffice.apply_edits(df, edits_df),
        run_id,
        PAYMENT_WITH_LINEAGE,
    )


def compact(table: Store) -> Part:
    """Compact the small files left by repeated loads, without changing the data."""
    return table.replace(table.read(schema=PAYMENT_WITH_LINEAGE).hint("rebalance"))


def control_totals(table: Store) -> dict[str, int | float]:
    """Compute ``rows_in_table`` and ``total_amount`` from the table's data files."""
    totals_df = table.read().selectExpr(
        "count(*) AS rows_in_table", f"coalesce({money.total()}, 0) AS total_amount"
    )
    return totals_df.first().asDict()
