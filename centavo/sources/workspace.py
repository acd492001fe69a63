"""Working folders under ``spark.checkpoint.dir``, which every executor can reach and none can take with it."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from centavo.session import is_local_mode, unless_set
from centavo.sources import files

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a result is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@functools.cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="centavo-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return _local_temp_root().name
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, computing it once and truncating its lineage."""
    return _write_and_read(df, new_folder(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results in a new folder, which is deleted on exit."""
    folder = new_folder(spark, purpose)

    def materialize_to_scratch(df: DataFrame) -> DataFrame:
        with unless_set(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _write_and_read(df, f"{folder}/{uuid.uuid4().hex}")

    try:
        yield materialize_to_scratch
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
