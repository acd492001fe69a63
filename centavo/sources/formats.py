"""CSV, JSON Lines and Parquet readers and writers configured for lossless round trips."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from centavo.schema import PAYMENT_SCHEMA
from centavo.sources.csv_records import read_csv


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its write and read options."""

    source: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str] = field(default_factory=dict)


# By default, Spark truncates timestamps to milliseconds, trims CSV values and escapes quotes with a backslash.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
# An unquoted empty field is always read as null. A unique null sentinel preserves "" as an empty string.
_PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": uuid.uuid4().hex}

FORMATS = {
    "csv": FileFormat(
        "csv",
        _CSV_DIALECT | _PRESERVE_WHITESPACE_OPTIONS | _TIMESTAMP_OPTIONS,
        _CSV_DIALECT
        | _PRESERVE_EMPTY_STRING_OPTIONS
        | {"enforceSchema": "false", "mode": "FAILFAST"},
    ),
    "jsonl": FileFormat(
        "json", _TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}, {"mode": "FAILFAST"}
    ),
    "parquet": FileFormat("parquet", {"compression": "none"}),
    "parquet_snappy": FileFormat("parquet", {"compression": "snappy"}),
    "parquet_gzip": FileFormat("parquet", {"compression": "gzip"}),
}


def get_file_format(name: str) -> FileFormat:
    """Look up a file format by name."""
    if name not in FORMATS:
        raise ValueError(f"unknown format {name!r}; choose from {', '.join(FORMATS)}")
    return FORMATS[name]


def write_files(
    df: DataFrame, path: str, format_name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory, failing if the path already exists."""
    file_format = get_file_format(format_name)
    df.write.save(
        str(path),
        file_format.source,
        partitionBy=list(partition_by) or None,
        **file_format.write_options,
    )


def read_files(
    spark: SparkSession,
    path: str | list[str],
    format_name: str,
    columns: Sequence[str] | None = None,
    schema: str = PAYMENT_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema, selecting only ``columns`` if given.

    The read fails on a type mismatch or a CSV header that does not match the schema. CSV values may contain newlines.
    """
    file_format = get_file_format(format_name)
    paths = path if isinstance(path, list) else str(path)
    options = {**file_format.read_options, **options}
    if file_format.source == "csv":
        df = read_csv(spark, paths, schema, options)
    else:
        df = spark.read.load(paths, file_format.source, schema, **options)
    return df.select(*columns) if columns else df


def write_and_read(
    df: DataFrame, path: str, format_name: str = "parquet_snappy"
) -> DataFrame:
    """Write ``df`` to a new directory and read it back with the same schema."""
    write_files(df, path, format_name)
    return read_files(df.sparkSession, path, format_name, schema=df.schema.toDDL())
