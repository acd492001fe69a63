"""Synthetic payments for demos and load tests.

Every value is derived from a hash of the row number and the seed. Unlike ``rand``, this is deterministic regardless
of partitioning and task retries.
"""

import itertools
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.sql import literal
from centavo.schema import (
    CATEGORIES,
    COUNTRIES,
    FIELDS,
    MAX_AMOUNT,
    MAX_MERCHANT_ID,
    MAX_USER_ID,
    STATUS_SHARES,
)

_YEAR_SECONDS = 365 * 24 * 3600

# Faults injected round-robin into a dirty batch, as (field, SQL expression for the invalid value).
_FAULTS = (
    ("amount", "-amount"),
    ("category", "'Unlisted'"),
    ("timestamp", "received_at + INTERVAL 1 DAY"),
    ("user_id", "NULL"),
    ("transaction_id", "replace(transaction_id, '-', '')"),
)


def generate_payments(
    spark: SparkSession, row_count: int, end_time: datetime, seed: int = 42
) -> DataFrame:
    """Generate valid payments uniformly over the year before ``end_time``, with statuses per ``STATUS_SHARES``."""
    return _generate_indexed_payments(spark, row_count, end_time, seed).drop("id")


def generate_dirty_batch(
    spark: SparkSession,
    row_count: int,
    now: datetime,
    error_rate: float = 0.10,
    seed: int = 42,
    batch_id: int = 1,
) -> DataFrame:
    """Generate staged text rows, of which exactly ``round(row_count * error_rate)`` violate one business rule each."""
    if row_count < 1 or not 0 <= error_rate <= 1:
        raise ValueError(
            f"need at least one row and an error rate from 0 to 1, got {row_count} and {error_rate}"
        )

    def count_faults_before(position: str) -> str:
        return f"(cast({position} AS decimal(19, 0)) * {round(row_count * error_rate)}) div {row_count:d}"

    # Space faults evenly by injecting one wherever the cumulative fault count increases.
    fault_index_expr = f"if({count_faults_before('id + 1')} > {count_faults_before('id')}, {count_faults_before('id')} % {len(_FAULTS)}, NULL)"
    field_exprs = {field: field for field in FIELDS}
    field_exprs |= {
        field: f"if(fault = {index}, {invalid_expr}, {field})"
        for index, (field, invalid_expr) in enumerate(_FAULTS)
    }
    return (
        _generate_indexed_payments(spark, row_count, now, seed)
        .selectExpr(
            "*", f"{literal(now)} AS received_at", f"{fault_index_expr} AS fault"
        )
        .selectExpr(
            "id + 1 AS row_id",
            f"{batch_id:d}L AS batch_id",
            "received_at",
            *(f"string({expr}) AS {field}" for field, expr in field_exprs.items()),
        )
    )


def _generate_indexed_payments(
    spark: SparkSession, row_count: int, end_time: datetime, seed: int
) -> DataFrame:
    def sample_int(salt: str, max_value: int) -> str:
        return f"(pmod(xxhash64({seed:d}, '{salt}', id), {max_value}) + 1)"

    def sample_from(salt: str, values: Sequence[str]) -> str:
        return f"elt(int{sample_int(salt, len(values))}, {', '.join(map(literal, values))})"

    uuid4_expr = f"""concat_ws('-', substr(digits, 1, 8), substr(digits, 9, 4), concat('4', substr(digits, 14, 3)),
        concat({sample_from('variant', '89ab')}, substr(digits, 18, 3)), substr(digits, 21))"""
    thresholds = zip(STATUS_SHARES, itertools.accumulate(STATUS_SHARES.values()))
    status_cases = " ".join(
        f"WHEN {sample_int('status', 1000)} <= {round(1000 * threshold)} THEN '{status}'"
        for status, threshold in thresholds
    )
    indexed_df = spark.range(row_count).selectExpr(
        "id", f"md5(concat('{seed:d}:', id)) AS digits"
    )
    return indexed_df.selectExpr(
        "id",
        f"{uuid4_expr} AS transaction_id",
        f"{literal(end_time.replace(microsecond=0))} - {sample_int('time', _YEAR_SECONDS)} * INTERVAL 1 SECOND AS timestamp",
        f"{sample_int('user', MAX_USER_ID)} AS user_id",
        f"{sample_int('merchant', MAX_MERCHANT_ID)} AS merchant_id",
        f"{sample_int('amount', round(MAX_AMOUNT * 100))} / 100 AS amount",
        f"{sample_from('category', CATEGORIES)} AS category",
        f"{sample_from('country', COUNTRIES)} AS country_code",
        f"CASE {status_cases} END AS status",
    )
