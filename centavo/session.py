"""Spark session helpers for setup, configuration, size estimation and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Static settings that Spark reads only at startup.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Defaults that the cluster configuration can override.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Sketch aggregations have a few hundred groups; above the default of 128, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it.

    Results do not depend on these settings, so an existing session can be used instead.
    """
    builder = SparkSession.builder.appName("centavo").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, default in _DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. Useful for tuning, but not a bound."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results in input order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
