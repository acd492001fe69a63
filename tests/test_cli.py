import shlex

import pytest

from centavo.cli import main
from centavo.plans.catalog import QUERIES, duckdb_sql
from centavo.sources.tables import table_path
from tests.builders import to_csv_text, make_raw_row
from tests.compare import connect_duckdb


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns stdout with spaces removed to ignore table padding."""

    def run_command(command: str) -> str:
        assert main(shlex.split(command)) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_generate_ingest_and_query_end_to_end(run, tmp_path):
    path_args = f"--table {tmp_path}/table --quarantine {tmp_path}/quarantine --reports {tmp_path}/reports"
    (tmp_path / "inbox").mkdir()
    run(f"generate {tmp_path}/history --rows 100 --until 2026-01-01")
    run(
        f"generate {tmp_path}/staged --rows 200 --until 2026-01-01 --error-rate 0.1 --seed 1"
    )
    assert run(f"bootstrap {tmp_path}/history {tmp_path}/table").startswith("created")
    assert "|200|0|200|20|180|180|0|" in run(
        f"ingest staged {tmp_path}/staged {path_args}"
    )
    for name in ("first", "second"):
        (tmp_path / "inbox" / f"{name}.csv").write_text(
            to_csv_text([make_raw_row(timestamp="2020-01-01")])
        )
        run(
            f"watch-uploads {tmp_path}/inbox --checkpoint {tmp_path}/checkpoint {path_args}"
        )
    assert "|282|" in run(f"sql {tmp_path}/table 'SELECT count(*) FROM transactions'")
    assert "|1|365|0|" in run(
        f"anomalies {tmp_path}/table --now 2026-01-01 --threshold 0 --window-days 365"
    )


def test_payment_and_user_lookup_commands(run, tmp_path):
    path_args = f"--table {tmp_path}/table --quarantine {tmp_path}/quarantine --reports {tmp_path}/reports"
    refund = make_raw_row(user_id="123456", amount="-2.50", timestamp="2020-01-02")
    (tmp_path / "upload.csv").write_text(
        to_csv_text([make_raw_row(user_id="123456", timestamp="2020-01-01"), refund])
    )
    run(f"generate {tmp_path}/history --rows 100 --until 2026-01-01")
    run(f"bootstrap {tmp_path}/history {tmp_path}/table --by-id")
    run(f"ingest csv {tmp_path}/upload.csv {path_args} --by-user {tmp_path}/users")
    assert "|123456|12.5|1|Food|MX|" in run(f"profile {tmp_path}/users 123456")
    assert "|inserted|1|" in run(
        f"release {tmp_path}/quarantine {tmp_path}/table --now 2026-01-01 --allow-refunds"
    )
    assert "|-2.5|" in run(f"find {tmp_path}/table {refund['transaction_id']}")
    run(f"copy-by-user {tmp_path}/table {tmp_path}/users")
    assert "|12.5|" in run(f"history {tmp_path}/users 123456 --page 2 --page-size 1")


def test_table_maintenance_commands(run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    history_path = table_path(data_dir, "txn_history")
    target_path = tmp_path / "table"
    expected_count = len(
        connect_duckdb(data_dir).sql(duckdb_sql("admin_edits_merge")).fetchall()
    )
    run(f"bootstrap {history_path} {target_path}")
    assert run(
        f"apply-edits {table_path(data_dir, 'txn_edits')} {target_path}"
    ).startswith(f"{expected_count}payments")
    assert len(run(f"compact {target_path}").splitlines()) == 2
    assert f"|csv|{expected_count}|" in run(
        f"storage-profile {target_path} {tmp_path}/copies --formats csv parquet"
    )
    assert f"|{expected_count}|true|" in run(
        f"load-csv {tmp_path}/copies/csv {tmp_path}/fresh --history {tmp_path}/loads"
    )
    assert f"|clear|{expected_count}|0|" in run(
        f"load-parquet {tmp_path}/copies/parquet {tmp_path}/mirror --clear"
    )


def test_lists_queries_and_saves_query_results(run, data_dir, tmp_path):
    assert len(run("list").splitlines()) == len(QUERIES)
    run(f"query failed_by_hour {data_dir} --output {tmp_path}/hours --format csv")
    (output_file,) = (tmp_path / "hours").glob("*.csv")
    assert len(output_file.read_text().splitlines()) == 25


def test_missing_input_reports_single_line_error(spark, tmp_path, capsys):
    assert main(["reports", f"{tmp_path}/nothing", f"{tmp_path}/out"]) == 1
    assert (
        capsys.readouterr().err
        == f"centavo: the payments table does not exist: {tmp_path}/nothing\n"
    )
