"""Serving live table lookups by transaction id and by user during ingestion."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from centavo.functions.sql import literal, is_in
from centavo.jobs import ingest, live_table, serving
from centavo.operators import admission, users
from centavo.operators.skew import prefilter_by_keys
from centavo.plans.destination import create_destination
from centavo.schema import NON_KEY_FIELDS, KEY
from centavo.sources.tables import read_for_parsing, read_table, table_path
from centavo.sources.workspace import new_folder


def live_id_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the posted batches into a table organized by id, then look up every posted or requested id."""
    requests = read_table(spark, data_dir, "batch_requests")
    destination = ingest.Destination.under(new_folder(spark, "service"))
    live_table.bootstrap(
        spark,
        table_path(data_dir, "txn_history"),
        destination.table,
        layout=live_table.ID_LAYOUT,
    )

    # Bulk load the backlog, then insert the latest request separately, as the running service would.
    accepted_df = (
        admission.validate_and_explode(requests)
        .filter("position = 1")
        .select("received_at", "request_id")
    )
    latest_requests = accepted_df.orderBy(desc("received_at"), desc("request_id")).take(
        1
    )
    is_latest = is_in("request_id", [request.request_id for request in latest_requests])
    for batch_df in (requests.filter(f"NOT {is_latest}"), requests.filter(is_latest)):
        ingest.insert_requests(batch_df, destination)

    requested_ids = (
        read_table(spark, data_dir, "lookup_requests")
        .filter("kind = 'transaction'")
        .select(KEY)
    )
    ids = (
        requested_ids.union(requests.selectExpr(f"explode(entries.{KEY})"))
        .dropna()
        .distinct()
    )
    live_df = live_table.open_table(spark, destination.table).read(
        schema=live_table.PAYMENT_WITH_LINEAGE
    )
    matched_df = prefilter_by_keys(live_df, ids, KEY).selectExpr(
        "*", "if(channel IS NULL, 'history', 'posted') AS origin"
    )
    return ids.join(matched_df, KEY, "left").selectExpr(
        KEY,
        "coalesce(origin, 'absent') AS origin",
        "batch_id AS request_id",
        *NON_KEY_FIELDS,
    )


def live_user_serving(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Look up the requested users in the serving table before ingestion and after each of two ingest runs."""
    destination = replace(
        create_destination(spark, data_dir), by_user=new_folder(spark, "by-user")
    )
    requests = read_table(spark, data_dir, "lookup_requests").filter(
        "kind IN ('history', 'stats')"
    )
    requested_users = requests.select("user_id").dropna().distinct()

    def read_user_snapshot(stage: int) -> DataFrame:
        serving_table = serving.open_serving_table(spark, destination.by_user)
        return users.enrich_users(serving_table.read(), requested_users).selectExpr(
            f"{stage} AS stage", "*"
        )

    serving.refresh_serving_table(
        live_table.open_table(spark, destination.table), destination.by_user
    )
    snapshots = read_user_snapshot(0)
    raw_df = read_for_parsing(spark, data_dir, "raw_rows")
    for stage, operator in enumerate(("<", ">="), 1):
        ingest.ingest_staged_rows(
            raw_df.filter(f"received_at {operator} {literal(split_at)}"), destination
        )
        snapshots = snapshots.union(read_user_snapshot(stage))
    return snapshots
