"""Generate the eight standard reports in one run and validate each against an independent reference query."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from centavo.jobs.live_table import read_payments
from centavo.operators import reports
from centavo.operators.comparison import compare_columns
from centavo.session import run_concurrently
from centavo.sources import files
from centavo.sources.formats import write_and_read
from centavo.sources.tables import create_local_df

# Maps each report to its join keys and an equivalent reference query that shares no expressions with the report.
SECOND_ANSWERS = {
    reports.country_counts: (
        ["country_code"],
        "SELECT country_code, sum(1) AS total FROM {payments} GROUP BY ALL",
    ),
    reports.category_amount_stats: (
        ["category"],
        """SELECT category, sum(amount) / count(*) AS avg_amount,
            -max(-amount) AS min_amount, -min(-amount) AS max_amount
        FROM {payments} GROUP BY ALL""",
    ),
    reports.top_users_by_amount: (
        ["user_id"],
        """SELECT user_id, rank() OVER (ORDER BY paid DESC, user_id) AS position, double(paid) AS total_amount, tx_count
        FROM (
            SELECT user_id, sum(cast(amount AS decimal(38, 2))) AS paid, sum(1) AS tx_count
            FROM {payments} GROUP BY ALL ORDER BY paid DESC, user_id LIMIT 10
        )""",
    ),
    reports.failed_by_hour: (
        ["hour"],
        """SELECT hour, sum(failed) AS failed_count
        FROM (
            SELECT extract(HOUR FROM timestamp) AS hour, int(status = 'failed') AS failed FROM {payments}
            UNION ALL SELECT int(id), 0 FROM range(24)
        ) GROUP BY ALL""",
    ),
    reports.recent_large_transactions: (
        ["transaction_id"],
        """SELECT * FROM {payments}
        WHERE amount > 500 AND (country_code = 'MX' OR country_code = 'CO')
            AND (SELECT max(timestamp) FROM {payments}) - timestamp <= INTERVAL 720 HOURS""",
    ),
    reports.top_category_per_country: (
        ["country_code"],
        """SELECT country_code, top.category, top.tx_count, top.avg_amount
        FROM (
            SELECT country_code, min(struct(-tx_count, category, tx_count, avg_amount)) AS top
            FROM (
                SELECT country_code, category, sum(1) AS tx_count, sum(amount) / count(*) AS avg_amount
                FROM {payments} GROUP BY ALL
            ) GROUP BY ALL
        )""",
    ),
    reports.users_with_many_failures: (
        ["user_id"],
        """SELECT user_id, count_if(status = 'failed') AS failed_count
        FROM {payments} GROUP BY user_id HAVING failed_count >= 6""",
    ),
    reports.daily_category_average: (
        ["day", "category"],
        """SELECT left(string(timestamp), 10) AS day, category, sum(amount) / count(*) AS avg_amount
        FROM {payments} GROUP BY ALL""",
    ),
}

_SUMMARY_SCHEMA = "report string, row_count bigint, equivalent boolean, differing_columns array<string>"


def run_reports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run each report on the payments at ``source`` and write it to its own directory under ``output``.

    Returns a summary, also saved as ``summary.json``, with each written report's row count, whether it matches its
    reference query, and any mismatched columns.
    """
    payments = read_payments(spark, source)
    tasks = [
        functools.partial(_store_and_check, report, payments, output)
        for report in SECOND_ANSWERS
    ]
    summary = run_concurrently(spark, tasks)
    files.create_json(spark, f"{output}/summary.json", summary)
    return create_local_df(spark, summary, _SUMMARY_SCHEMA)


def _store_and_check(
    report: Callable[[DataFrame], DataFrame], payments: DataFrame, output: str
) -> dict:
    join_keys, reference_sql = SECOND_ANSWERS[report]
    actual = write_and_read(report(payments), f"{output}/{report.__name__}")
    # One row per column of the report.
    comparison = compare_columns(
        actual, payments.sparkSession.sql(reference_sql, payments=payments), join_keys
    ).collect()
    differing_columns = [row.column_name for row in comparison if not row.equivalent]
    return {
        "report": report.__name__,
        "row_count": comparison[0].paired_rows + comparison[0].only_in_left,
        "equivalent": not differing_columns,
        "differing_columns": differing_columns,
    }
