"""Streaming monitor for request latency."""

from pyspark.sql import DataFrame

from centavo.functions.sql import aliased_columns
from centavo.functions.times import truncate_to_hour
from centavo.operators.latency import IS_USABLE, LIMIT_MS
from centavo.sources.store import Store
from centavo.streaming.runner import StreamJob


class LatencyMonitor(StreamJob):
    """Flag a ``breach`` per hour, endpoint and cache state when more than 1% of valid samples exceed ``LIMIT_MS``.

    This expresses the p99 latency limit as counts, which unlike percentiles are additive across micro-batches.
    """

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            f"{truncate_to_hour('taken_at')} AS hour_start",
            "endpoint",
            "cache_state",
            f"if({IS_USABLE}, 1L, 0L) AS samples",
            f"if({IS_USABLE}, 0L, 1L) AS errors",
            f"if({IS_USABLE} AND elapsed_ms > {LIMIT_MS}, 1L, 0L) AS over_limit",
        )

    def _result(self) -> Store:
        aggregations = aliased_columns(
            samples="sum(samples)",
            errors="sum(errors)",
            over_limit="sum(over_limit)",
            breach="100 * sum(over_limit) > sum(samples)",
        )
        return self._rollup(
            "hour_start timestamp_ntz, endpoint string, cache_state string,"
            " samples bigint, errors bigint, over_limit bigint, breach boolean",
            lambda df: df.groupBy("hour_start", "endpoint", "cache_state").agg(
                *aggregations
            ),
        )
