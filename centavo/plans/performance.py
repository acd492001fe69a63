"""Performance reports on service latency and on format and engine benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from centavo.jobs.reviews import review_latency_runs
from centavo.operators import latency, sketches, timings
from centavo.sources.tables import read_table
from centavo.sources.workspace import new_folder


def latency_run_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and a pass/fail result per run, endpoint and cache state."""
    return latency.run_percentiles(read_table(spark, data_dir, "latency_samples"))


def run_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the run log to one schema, dropping malformed lines, duplicates and runs without samples."""
    return latency.merge_run_index(*_read_index_and_samples(spark, data_dir))


def latency_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each endpoint stayed within its latency limit in all logged runs."""
    return review_latency_runs(
        *_read_index_and_samples(spark, data_dir), new_folder(spark, "latency-runs")
    )


def cache_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speedup from caching for each endpoint."""
    return latency.cache_speedup(latency_run_percentiles(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per endpoint and cache state."""
    return sketches.latency_percentiles(read_table(spark, data_dir, "latency_samples"))


def fastest_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest and slowest format or engine for each benchmark case."""
    return timings.fastest_variant(read_table(spark, data_dir, "bench_timings"))


def scale_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runtime and size growth per format or engine for a tenfold increase in row count."""
    return timings.scale_growth(read_table(spark, data_dir, "bench_timings"))


def _read_index_and_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_index"), read_table(
        spark, data_dir, "latency_samples"
    )
