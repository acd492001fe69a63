"""Parallel reader for CSV files of any size, including those with newlines in quoted fields.

Spark's built-in reader can either split a file on line boundaries or parse multiline records in a single task.
"""

import functools
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline, lit, replace

from centavo.functions.sql import literal, aliased_columns, is_in
from centavo.session import estimated_bytes, max_partition_bytes
from centavo.sources.workspace import materialize, scratch

_FILE_PATH_EXPR = "_metadata.file_path"
_HAS_ODD_QUOTES = """contains(value, '"') AND regexp_count(value, '"') % 2 = 1"""
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_VALID_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Read CSV files with a header, choosing a read strategy for each file.

    Files that fit in one partition are read in multiline mode. Larger files are scanned for lines with an odd quote
    count, which indicates an embedded newline. If there are none, the file is split on line boundaries; otherwise its
    records are reassembled from its lines. Large files with malformed quoting fall back to a single task, because
    quote counts cannot identify their record boundaries.
    """

    def scan(condition: str, multiline: bool) -> DataFrame:
        return spark.read.load(
            paths, "csv", schema, **options, multiLine=multiline
        ).filter(condition)

    full_df = scan("true", multiline=True)
    is_large = f"_metadata.file_size > {max_partition_bytes(spark)}"
    if estimated_bytes(full_df) <= max_partition_bytes(spark):
        return full_df
    multiline_files = _collect_file_paths(
        spark.read.text(paths)
        .filter(f"{is_large} AND {_HAS_ODD_QUOTES}")
        .selectExpr(f"{_FILE_PATH_EXPR} AS file")
    )
    dfs = [
        scan(
            f"{is_large} AND NOT {is_in(_FILE_PATH_EXPR, multiline_files)}",
            multiline=False,
        )
    ]
    malformed_files = []
    if multiline_files:
        records = _assemble_records(
            spark.read.text(paths, lineSep="\n").filter(
                is_in(_FILE_PATH_EXPR, multiline_files)
            )
        )
        header = literal(",".join(full_df.columns))
        record_pattern = literal(_VALID_RECORD_PATTERN)
        malformed_files = _collect_file_paths(
            records.filter(
                f"NOT if(is_header, record = {header}, record RLIKE {record_pattern})"
            )
        )
        valid_records = records.filter(
            f"NOT is_header AND record != '' AND NOT {is_in('file', malformed_files)}"
        )
        dfs.append(_parse_records(valid_records, schema, options))
    return functools.reduce(
        DataFrame.union,
        dfs,
        scan(f"NOT {is_large} OR {is_in(_FILE_PATH_EXPR, malformed_files)}", True),
    )


def _parse_records(
    records: DataFrame, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Parse CSV records, masking U+FFFF with a unique placeholder because ``from_csv`` treats it as end of record."""
    terminator = lit("\uffff")
    placeholder = lit(uuid.uuid4().hex)
    df = records.select(
        inline(
            array(from_csv(replace("record", terminator, placeholder), schema, options))
        )
    )
    return df.withColumns(
        {
            name: replace(name, placeholder, terminator)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def _collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct ``file`` values. Only large files are included, so there are fewer paths than scan tasks."""
    return [path for (path,) in df.select("file").distinct().collect()]


def _assemble_records(text_df: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records. A multiline record spans from one line with an odd quote count to the next.

    The running count of these lines is computed within each file split, then offset by the total of preceding splits.
    """
    position_exprs = (
        f"{_FILE_PATH_EXPR} AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    with scratch(text_df.sparkSession, "csv-lines") as materialize_temp:
        lines = materialize_temp(
            text_df.selectExpr(
                *position_exprs, "value", f"int({_HAS_ODD_QUOTES}) AS odd"
            )
        )
        splits = lines.groupBy("file", "split").agg(*aliased_columns(odd="sum(odd)"))
        splits = splits.selectExpr(
            "file",
            "split",
            "sum(odd) OVER (PARTITION BY file ORDER BY split) - odd AS before",
        )
        split_window = (
            "OVER (PARTITION BY file, split ORDER BY line ROWS UNBOUNDED PRECEDING)"
        )
        lines_with_counts = lines.join(splits, ["file", "split"]).selectExpr(
            "*",
            f"before + sum(odd) {split_window} AS through",
            f"split = 0 AND row_number() {split_window} = 1 AS is_header",
        )
        is_single_line = "odd = 0 AND through % 2 = 0"
        concat_expr = r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n')"
        grouped_lines = lines_with_counts.filter(f"NOT ({is_single_line})").groupBy(
            "file", *aliased_columns(number="(through + 1) div 2")
        )
        records = grouped_lines.agg(
            *aliased_columns(is_header="any(is_header)", value=concat_expr)
        ).drop("number")
        records = records.union(
            lines_with_counts.filter(is_single_line).select(*records.columns)
        )
        records = records.selectExpr(
            "file", "is_header", r"trim(TRAILING '\r' FROM value) AS record"
        )
        return materialize(records, "csv-records")
