"""Analysis of repeated benchmark timings for storage formats and query engines."""

from pyspark.sql import DataFrame

from centavo.functions.sql import aliased_columns


def fastest_variant(timings: DataFrame) -> DataFrame:
    """Return the fastest and slowest variants, and the speedup between them, per suite, task and input size.

    A variant's time is its mean rounded to four decimal places. The mean uses decimal arithmetic so that summation
    order cannot affect rounding. Ties are broken alphabetically by variant name.
    """
    group_keys = ("suite_id", "task", "n_rows")
    # To avoid decimal overflow, split each timing exactly into a multiple of 1e12 seconds and a remainder.
    remainder = "elapsed_s % 1e12"
    mean = f"double(round(avg(cast({remainder} AS decimal(30, 18))), 4)) + round(avg(elapsed_s - {remainder}), 4)"
    variants_df = (
        timings.filter("elapsed_s IS NOT NULL")
        .groupBy(*group_keys, "variant_name")
        .agg(*aliased_columns(seconds=mean))
    )
    return variants_df.groupBy(*group_keys).agg(
        *aliased_columns(
            variants="count(*)",
            fastest="min(struct(seconds, variant_name)).variant_name",
            fastest_s="min(seconds)",
            slowest="min(struct(-seconds, variant_name)).variant_name",
            slowest_s="max(seconds)",
            speedup="if(min(seconds) > 0, max(seconds) / min(seconds), 0)",
        )
    )


def scale_growth(
    timings: DataFrame, small_rows: int = 100_000, large_rows: int = 1_000_000
) -> DataFrame:
    """Return each variant's growth factor in elapsed time and storage size from the small input to the large one."""

    def mean_expr(measure: str, row_count: int) -> str:
        return f"avg({measure}) FILTER (WHERE n_rows = {row_count:d})"

    def growth_expr(measure: str) -> str:
        return f"try_divide({mean_expr(measure, large_rows)}, {mean_expr(measure, small_rows)})"

    return timings.groupBy("suite_id", "task", "variant_name").agg(
        *aliased_columns(
            small_s=mean_expr("elapsed_s", small_rows),
            large_s=mean_expr("elapsed_s", large_rows),
            time_growth=growth_expr("elapsed_s"),
            size_growth=growth_expr("size_bytes"),
        )
    )
