"""The service's input tables, each stored as ``NAME.parquet`` in one data folder."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.sql import literal
from centavo.schema import MIRRORED_PAYMENT_SCHEMA, PAYMENT_SCHEMA, RAW_PAYMENT_SCHEMA
from centavo.session import estimated_bytes

SCHEMAS = {
    "txn_history": PAYMENT_SCHEMA,
    "txn_mirror": MIRRORED_PAYMENT_SCHEMA,
    "txn_edits": f"edit_id bigint, edited_at timestamp_ntz, edit_type string, {PAYMENT_SCHEMA}",
    "txn_feed": f"message_id bigint, received_at timestamp_ntz, {PAYMENT_SCHEMA}",
    "raw_rows": f"row_id bigint, batch_id bigint, received_at timestamp_ntz, {RAW_PAYMENT_SCHEMA}",
    "csv_uploads": "upload_id bigint, received_at timestamp_ntz, file_name string, content binary",
    "json_batches": "file_id bigint, received_at timestamp_ntz, body string",
    "batch_requests": f"request_id bigint, received_at timestamp_ntz, entries array<struct<{PAYMENT_SCHEMA}>>",
    "lookup_requests": (
        "lookup_id bigint, kind string, transaction_id string, user_id bigint,"
        " page int, page_size int, date_from string, date_to string"
    ),
    "latency_samples": (
        "run_id string, endpoint string, cache_state string, taken_at timestamp_ntz, status_code int, elapsed_ms double"
    ),
    "run_index": "line_no bigint, line_text string",
    "bench_timings": (
        "suite_id bigint, task string, variant_name string, n_rows bigint, elapsed_s double, size_bytes bigint"
    ),
}

_ROW_GROUP_BYTES = 128 << 20
_REPARTITION_THRESHOLD_BYTES = 2 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its explicit schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment history table."""
    return read_table(spark, data_dir, "txn_history")


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of text that is expensive to parse, repartitioning if needed to use every core.

    A Parquet row group is not splittable and can hold thousands of uploaded files. A table with fewer files than
    cores is therefore repartitioned, unless it is large enough to use all cores anyway or too small to benefit.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    is_medium_sized = (
        _REPARTITION_THRESHOLD_BYTES
        < estimated_bytes(df)
        < num_cores * _ROW_GROUP_BYTES
    )
    return (
        df.repartition(num_cores, df.columns[0])
        if is_medium_sized and len(df.inputFiles()) < num_cores
        else df
    )


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records`` in the JVM, to avoid starting a Python worker."""
    json_literal = literal(json.dumps(list(records), default=str))
    return spark.sql(
        f"SELECT inline(from_json({json_literal}, 'array<struct<{schema}>>'))"
    )
