"""Helpers for running NumPy and Arrow code on record batches on the executors."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centavo.functions.sql import temp_column_name
from centavo.sources import files
from centavo.sources.workspace import new_folder

Columns = Mapping[str, Any]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use roughly 30 times the memory of the input batch.
_BATCH_BYTES = 2 << 20

_contexts_with_code = weakref.WeakSet()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors once, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive has already been distributed via --py-files.
    if spark.sparkContext not in _contexts_with_code and package_dir.is_dir():
        spark.sparkContext.addPyFile(_build_package_archive(spark, package_dir))
        _contexts_with_code.add(spark.sparkContext)


def _build_package_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.absolute(spark, f"{new_folder(spark, 'code')}.zip")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return path


def with_batch_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: str | Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``input_cols``, one value per row."""
    arrow_schema = _arrow_schema(df, schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    result_col = temp_column_name("results")
    # Wrap the UDF in explode so that a downstream filter on its output does not evaluate it twice.
    result_df = df.withColumn(
        result_col, explode(F.array(arrow_udf(process_batch, schema)(*input_cols)))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each record batch to zero or more rows matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's record batches through ``func``, which may keep bounded state across batches."""
    arrow_schema = _arrow_schema(df, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to zero or more rows matching ``schema``. Each group must fit in memory."""
    arrow_schema = _arrow_schema(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    prepare(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = (columns[name] for name in arrow_schema.names)
    contiguous_arrays = [
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        for array in arrays
    ]
    return pa.record_batch(contiguous_arrays, schema=arrow_schema)
