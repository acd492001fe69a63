"""Command-line interface with one subcommand per job."""

import argparse
import sys
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centavo.jobs import (
    bulk_load,
    business_reports,
    inbox,
    ingest,
    live_table,
    release,
    serving,
    storage_profile,
)
from centavo.operators.anomalies import Alert, failed_user_anomalies
from centavo.operators.users import DEFAULT_PAGE_SIZE
from centavo.plans.catalog import QUERIES
from centavo.session import build_session
from centavo.sources import files, synthetic
from centavo.sources.formats import FORMATS, read_files, write_files
from centavo.sources.tables import SCHEMAS

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, show the first rows of its result and return the exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return 0
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"centavo: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """run a predefined query on a data directory"""
    result = QUERIES[args.name](spark, args.data_dir)
    return write_files(result, args.output, args.format) if args.output else result


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a Spark SQL statement with the payments registered as the view 'transactions'"""
    live_table.read_payments(spark, args.payments).createOrReplaceTempView(
        "transactions"
    )
    return spark.sql(args.statement)


def _generate(spark: SparkSession, args: Arguments) -> None:
    """write synthetic payments or, given an error rate, a dirty batch of staged rows"""
    if args.error_rate is None:
        df = synthetic.generate_payments(spark, args.rows, args.until, args.seed)
    else:
        df = synthetic.generate_dirty_batch(
            spark, args.rows, args.until, args.error_rate, args.seed
        )
    write_files(df, args.output, args.format)


def _bootstrap(spark: SparkSession, args: Arguments) -> None:
    """create the live table from a Parquet snapshot, unless it exists"""
    created = live_table.bootstrap(
        spark,
        args.snapshot,
        args.table,
        layout=live_table.ID_LAYOUT if args.by_id else None,
    )
    print("created" if created else "already there:", args.table)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """ingest CSV or JSON files, or a Parquet table of staged rows or batch requests"""
    files.require_path(spark, args.source, "input")
    destination = ingest.Destination(
        args.table, args.quarantine, args.reports, by_user=args.by_user
    )
    if args.channel == "csv":
        return ingest.ingest_csv_files(spark, args.source, destination, args.run_id)
    if args.channel == "json":
        return ingest.ingest_json_files(spark, args.source, destination, args.run_id)
    if args.channel == "staged":
        raw = read_files(spark, args.source, "parquet", schema=SCHEMAS["raw_rows"])
        return ingest.ingest_staged_rows(raw, destination, args.run_id)
    requests = read_files(
        spark, args.source, "parquet", schema=SCHEMAS["batch_requests"]
    )
    return ingest.insert_requests(requests, destination, args.run_id)


def _watch_uploads(spark: SparkSession, args: Arguments) -> None:
    """incrementally ingest new CSV files from a directory"""
    destination = ingest.Destination(
        args.table, args.quarantine, args.reports, by_user=args.by_user
    )
    while True:
        print(
            inbox.ingest_pending_files(spark, args.inbox, destination, args.checkpoint),
            "files taken in",
            flush=True,
        )
        if args.every is None:
            return
        time.sleep(args.every)


def _release(spark: SparkSession, args: Arguments) -> DataFrame:
    """revalidate quarantined rows and load those that now pass"""
    options = {"allow_refunds": args.allow_refunds, "run_id": args.run_id}
    outcomes = release.reprocess_quarantine(
        spark, args.quarantine, args.table, args.now, **options
    )
    return (
        outcomes.groupBy("old_type", "outcome").count().orderBy("old_type", "outcome")
    )


def _find(spark: SparkSession, args: Arguments) -> DataFrame:
    """look up one payment by its id"""
    return live_table.find_payment(
        live_table.open_table(spark, args.table), args.transaction_id
    )


def _copy_by_user(spark: SparkSession, args: Arguments) -> None:
    """create or refresh the per-user serving table from the live table"""
    serving.refresh_serving_table(
        live_table.open_table(spark, args.table), args.by_user
    )


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """show one page of a user's payments from the serving table"""
    serving_table = serving.open_serving_table(spark, args.by_user)
    return serving.history_page(
        serving_table, args.user_id, page=args.page, page_size=args.page_size
    )


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """show a user's totals and favourites from the serving table"""
    return serving.get_user_profile(
        serving.open_serving_table(spark, args.by_user), args.user_id
    )


def _apply_edits(spark: SparkSession, args: Arguments) -> None:
    """apply a Parquet table of back-office updates and deletes to the live table"""
    files.require_path(spark, args.edits, "table of edits")
    edits = read_files(spark, args.edits, "parquet", schema=SCHEMAS["txn_edits"])
    table = live_table.open_table(spark, args.table)
    live_table.apply_edits(table, edits)
    print(table.read().count(), "payments remain")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """compact the live table's small files and print its unreferenced directories"""
    table = live_table.open_table(spark, args.table)
    live_table.compact(table)
    print(*table.unused_folders(), sep="\n")


def _load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """load a trusted CSV export into a fresh table and reconcile the row counts"""
    return bulk_load.load_csv(spark, args.source, args.table, args.history)


def _load_parquet(spark: SparkSession, args: Arguments) -> DataFrame:
    """load a Parquet snapshot into the second service's mirror table"""
    return bulk_load.load_parquet(spark, args.source, args.table, clear=args.clear)


def _reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """write and validate the eight business reports"""
    return business_reports.run_reports(spark, args.payments, args.output)


def _storage_profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """compare storage formats on the same payments"""
    return storage_profile.profile_formats(
        live_table.read_payments(spark, args.payments), args.output, args.formats
    )


def _anomalies(spark: SparkSession, args: Arguments) -> DataFrame:
    """flag users with too many recent failed payments"""
    alert = Alert(args.threshold, args.window_days)
    return failed_user_anomalies(
        live_table.read_payments(spark, args.payments), args.now, alert
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="centavo", description="Payment ingest, reports and monitoring on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output", help="write the whole result into this new folder"
    )

    generate_cmd = add_command("generate", _generate, "output")
    generate_cmd.add_argument("--rows", type=int, required=True)
    generate_cmd.add_argument(
        "--until",
        type=datetime.fromisoformat,
        required=True,
        help="the end of the invented year",
    )
    generate_cmd.add_argument("--seed", type=int, default=42)
    generate_cmd.add_argument("--error-rate", type=float)
    for output_cmd in (query_cmd, generate_cmd):
        output_cmd.add_argument("--format", choices=FORMATS, default="parquet_snappy")

    ingest_cmd = add_command("ingest", _ingest)
    ingest_cmd.add_argument("channel", choices=("csv", "json", "staged", "requests"))
    ingest_cmd.add_argument("source")
    ingest_cmd.add_argument(
        "--run-id", help="give the same id again to finish a run that stopped"
    )

    watch_cmd = add_command("watch-uploads", _watch_uploads, "inbox")
    watch_cmd.add_argument("--checkpoint", required=True)
    watch_cmd.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running and look this often",
    )
    for cmd in (ingest_cmd, watch_cmd):
        for path_option in ("--table", "--quarantine", "--reports"):
            cmd.add_argument(path_option, required=True)
        cmd.add_argument(
            "--by-user", help="keep the copy by user in this folder up to date"
        )

    release_cmd = add_command("release", _release, "quarantine", "table")
    release_cmd.add_argument("--now", type=datetime.fromisoformat, required=True)
    release_cmd.add_argument("--allow-refunds", action="store_true")
    release_cmd.add_argument(
        "--run-id", help="give the same id again to finish a release that stopped"
    )

    history_cmd = add_command("history", _history, "by_user")
    profile_cmd = add_command("profile", _profile, "by_user")
    history_cmd.add_argument("--page", type=int, default=1)
    history_cmd.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    for user_cmd in (history_cmd, profile_cmd):
        user_cmd.add_argument("user_id", type=int)

    load_csv_cmd = add_command("load-csv", _load_csv, "source", "table")
    load_csv_cmd.add_argument(
        "--history",
        required=True,
        help="the folder that keeps the result of every load",
    )

    load_parquet_cmd = add_command("load-parquet", _load_parquet, "source", "table")
    load_parquet_cmd.add_argument(
        "--clear", action="store_true", help="drop the table's rows first"
    )

    storage_profile_cmd = add_command(
        "storage-profile", _storage_profile, "payments", "output"
    )
    storage_profile_cmd.add_argument(
        "--formats", nargs="+", choices=FORMATS, default=list(FORMATS)
    )

    anomalies_cmd = add_command("anomalies", _anomalies, "payments")
    anomalies_cmd.add_argument("--now", type=datetime.fromisoformat, required=True)
    anomalies_cmd.add_argument("--threshold", type=int, default=Alert.threshold)
    anomalies_cmd.add_argument("--window-days", type=int, default=Alert.window_days)

    bootstrap_cmd = add_command("bootstrap", _bootstrap, "snapshot", "table")
    bootstrap_cmd.add_argument(
        "--by-id",
        action="store_true",
        help="lay it out so that one id is found without a scan",
    )

    add_command("find", _find, "table", "transaction_id")
    add_command("copy-by-user", _copy_by_user, "table", "by_user")
    add_command("apply-edits", _apply_edits, "edits", "table")
    add_command("compact", _compact, "table")
    add_command("reports", _reports, "payments", "output")
    add_command("sql", _sql, "payments", "statement")
    return parser
