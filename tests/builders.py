"""Builders for small test inputs. All payments, files and log lines in the tests are synthetic."""

import csv
import io
import itertools
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centavo.schema import FIELDS, PAYMENT_SCHEMA
from centavo.sources.tables import SCHEMAS, table_path

NOW = datetime(2026, 1, 1)

_id_counter = itertools.count(1_000_000)


def uuid4(index: int) -> str:
    """Return a valid, deterministic UUID that sorts by ``index``."""
    return f"abcdef00-0000-4000-8000-{index:012d}"


def make_payment(**overrides) -> dict:
    """Build a valid payment with a unique id, then apply ``overrides``."""
    values = (
        uuid4(next(_id_counter)),
        datetime(2025, 6, 1, 12),
        7,
        70,
        12.5,
        "Food",
        "MX",
        "completed",
    )
    return dict(zip(FIELDS, values)) | overrides


def make_failed_payment(**overrides) -> dict:
    """Build a failed payment, then apply ``overrides``."""
    return make_payment(status="failed") | overrides


def make_raw_row(**overrides) -> dict:
    """Build a valid payment with all fields as strings, then apply ``overrides``."""
    return {field: str(value) for field, value in make_payment().items()} | overrides


def make_staged_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Add staging defaults to raw rows: a 1-based ``row_id``, ``batch_id=1`` and ``received_at=NOW``."""
    return [
        {"row_id": row_id, "batch_id": 1, "received_at": NOW, **row}
        for row_id, row in enumerate(rows, 1)
    ]


def to_csv_text(rows: Iterable[Mapping], columns: Iterable[str] = FIELDS) -> str:
    """Serialize the rows as CSV with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(columns), extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _to_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str = PAYMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows. ``schema`` is a DDL string or a table name; missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_parquet(
    path: Path, rows: Iterable[Mapping], schema: str = PAYMENT_SCHEMA
) -> str:
    """Write the rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def make_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to ``folder`` and return its path. All other tables are written empty."""
    for name in SCHEMAS:
        write_parquet(Path(table_path(folder, name)), tables.get(name, []), name)
    return str(folder)


def collect_column(df: DataFrame, expression: str) -> list:
    """Collect the values of a SQL expression in row order."""
    return [value for (value,) in df.selectExpr(expression).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
