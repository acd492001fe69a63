"""Validate and parse uploaded CSV files stored in a table, one file per row.

Spark's CSV reader assumes one header for all files and cannot reject an entire file. Each upload has its own header,
so uploads are split into records and fields with string functions instead, which still run in the JVM.
"""

from pyspark.sql import DataFrame

from centavo.functions.parsing import strip
from centavo.functions.sql import literal
from centavo.schema import FIELDS

# Maximum number of records per upload. Larger files should use the bulk load.
MAX_RECORDS = 100_000

# A field is an optional quoted part, which runs to the end of the file if it is never closed, followed by plain text.
# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def validate_structure(uploads: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Validate the structure of each file before any row-level validation.

    ``verdict`` is the first match among 'bad_extension', 'not_utf8', 'empty', 'missing_columns' (listed in
    ``missing_columns``), 'too_many_rows', 'no_rows' and 'ok' (which also sets ``record_count``).
    """
    return _with_structure_checks(uploads, max_records).selectExpr(
        "upload_id",
        "verdict",
        "if(verdict = 'missing_columns', array_join(missing, ','), NULL) AS missing_columns",
        "if(verdict = 'ok', bigint(size(records)), NULL) AS record_count",
    )


def explode_records(uploads: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Return one row per record of an accepted file, and one row with a null ``record_no`` per rejected file.

    The eight fields are mapped by each file's header and kept as untrimmed text. Fields missing from a record are null.
    """
    # If the header has duplicate column names, use the last occurrence.
    column_indexes = ", ".join(
        f"size(header) - int(array_position(reverse(header), '{field}'))"
        for field in FIELDS
    )
    validated = _with_structure_checks(uploads, max_records).selectExpr(
        "upload_id",
        "received_at",
        "file_name",
        "verdict",
        "if(verdict = 'ok', bigint(size(records)), 0) AS record_count",
        f"array({column_indexes}) AS columns",
        "if(verdict = 'ok', records, NULL) AS records",
    )
    return (
        validated.selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (index, record)"
        )
        .selectExpr(
            "* EXCEPT (index, record)",
            "index + 1L AS record_no",
            f"{_split_fields('record')} AS fields",
        )
        .selectExpr(
            "* EXCEPT (columns, fields)",
            *(
                f"get(fields, columns[{index}]) AS {field}"
                for index, field in enumerate(FIELDS)
            ),
        )
    )


def extract_upload_rows(
    uploads: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return the records of accepted files as raw text rows with their upload id and record number."""
    return (
        explode_records(uploads, max_records)
        .filter("record_no IS NOT NULL")
        .select("upload_id", "record_no", *FIELDS)
    )


def _with_structure_checks(uploads: DataFrame, max_records: int) -> DataFrame:
    """Add each file's ``header`` names, non-empty ``records``, ``missing`` columns and ``verdict``."""
    plain_lines = r"split(replace(text, '\r\n', '\n'), '\n')"
    lines = f"""if(contains(text, '"'), regexp_extract_all(text, {literal(_RECORD_PATTERN)}), {plain_lines})"""
    required_columns = ", ".join(map(literal, sorted(FIELDS)))
    verdict = f"""CASE
        WHEN (file_name ILIKE '%.csv') IS NOT TRUE THEN 'bad_extension'
        WHEN text IS NULL AND content IS NOT NULL THEN 'not_utf8'
        WHEN text IS NULL OR {strip('text')} = '' THEN 'empty'
        WHEN size(missing) > 0 THEN 'missing_columns'
        WHEN size(records) > {max_records:d} THEN 'too_many_rows'
        WHEN size(records) = 0 THEN 'no_rows'
        ELSE 'ok' END"""
    return (
        uploads.selectExpr("*", "try_validate_utf8(string(content)) AS text")
        .selectExpr("*", f"{lines} AS lines")
        .selectExpr(
            "*",
            f"transform({_split_fields('lines[0]')}, name -> {strip('name')}) AS header",
            "array_remove(slice(lines, 2, size(lines)), '') AS records",
        )
        .selectExpr("*", f"array_except(array({required_columns}), header) AS missing")
        .selectExpr("*", f"{verdict} AS verdict")
    )


def _split_fields(record: str) -> str:
    """Build SQL that splits a record into values. Most records have no quotes and only need a split on commas."""
    quoted, suffix = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), concat(replace({quoted}, '""', '"'), {suffix}), field)"""
    fields = (
        f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD_PATTERN})')})"
    )
    return f"""if(contains({record}, '"'), transform({fields}, field -> {unquoted}), split({record}, ','))"""
