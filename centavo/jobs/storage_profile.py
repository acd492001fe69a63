"""Compare storage formats on the same payments dataset."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from centavo.functions import money
from centavo.functions.sql import literal, aliased_columns
from centavo.session import run_concurrently
from centavo.sources import files
from centavo.sources.formats import FORMATS, get_file_format, read_files, write_files
from centavo.sources.tables import create_local_df

_PROFILE_SCHEMA = (
    "format string, row_count bigint, distinct_ids bigint, total_amount double, latest_ts timestamp_ntz,"
    " size_bytes bigint, ratio_to_csv double"
)


def profile_formats(
    payments: DataFrame, output_dir: str, formats: Sequence[str] = tuple(FORMATS)
) -> DataFrame:
    """Write a full copy per format under ``output_dir``, read it back, and return content and size stats per format.

    The profile is also saved as ``profile.json``. ``ratio_to_csv`` is null unless 'csv' is among the formats.
    """
    spark = payments.sparkSession
    for name in formats:
        get_file_format(name)
    profile = run_concurrently(
        spark,
        [
            functools.partial(_profile_format, payments, f"{output_dir}/{name}", name)
            for name in formats
        ],
    )
    csv_bytes = next(
        (entry["size_bytes"] for entry in profile if entry["format"] == "csv"), None
    )
    for entry in profile:
        entry["ratio_to_csv"] = entry["size_bytes"] / csv_bytes if csv_bytes else None
    files.create_json(spark, f"{output_dir}/profile.json", profile)
    return create_local_df(spark, profile, _PROFILE_SCHEMA)


def category_totals(
    spark: SparkSession, paths_by_format: Mapping[str, str]
) -> DataFrame:
    """Return the row count and total amount per format and category, reading only ``amount`` and ``category``."""
    format_dfs = (
        read_files(spark, path, name, ["amount", "category"]).selectExpr(
            "*", f"{literal(name)} AS format"
        )
        for name, path in paths_by_format.items()
    )
    aggregations = aliased_columns(row_count="count(*)", total_amount=money.total())
    return (
        functools.reduce(DataFrame.union, format_dfs)
        .groupBy("format", "category")
        .agg(*aggregations)
    )


def _profile_format(payments: DataFrame, folder: str, format_name: str) -> dict:
    spark = payments.sparkSession
    write_files(payments, folder, format_name)
    stats_df = read_files(spark, folder, format_name).selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT transaction_id) AS distinct_ids",
        f"coalesce({money.total()}, 0) AS total_amount",
        "max(timestamp) AS latest_ts",
    )
    return {
        "format": format_name,
        **stats_df.first().asDict(),
        "size_bytes": files.data_bytes(spark, folder),
    }
