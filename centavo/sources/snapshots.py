"""Reader for Parquet snapshots of payments, including those written by other tools."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from centavo.functions.times import EPOCH
from centavo.schema import FIELD_TYPES, FIELDS, to_ddl
from centavo.session import unless_set
from centavo.sources import files
from centavo.sources.formats import read_files

# Spark has no type for nanosecond timestamps, the pandas default. This setting reads them as longs.
_NANOS_AS_LONG_SETTINGS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}
_settings_lock = threading.Lock()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot's eight fields with their standard types. A missing field raises instead of reading as null."""
    files.require_path(spark, path, "snapshot")
    with _settings_lock, unless_set(spark, _NANOS_AS_LONG_SETTINGS):
        stored_types = dict(spark.read.parquet(str(path)).dtypes)
    if missing_fields := [field for field in FIELDS if field not in stored_types]:
        raise ValueError(f"the snapshot at {path} lacks {', '.join(missing_fields)}")
    if stored_types["timestamp"] != "bigint":
        return read_files(spark, path, "parquet", FIELDS)
    nanos_df = read_files(
        spark, path, "parquet", FIELDS, to_ddl(FIELD_TYPES | {"timestamp": "bigint"})
    )
    return nanos_df.withColumn(
        "timestamp", expr(f"{EPOCH} + (timestamp div 1000) * INTERVAL 1 MICROSECOND")
    )
