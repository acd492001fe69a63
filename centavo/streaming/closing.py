"""Hourly feed metrics that are finalized after an allowed lateness, which also keeps streaming state bounded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.rules import IS_FAILED
from centavo.functions.sql import aliased_columns
from centavo.functions.times import as_utc_timestamp, truncate_to_hour, interval
from centavo.schema import KEY
from centavo.sources.store import Store
from centavo.sources.tables import SCHEMAS
from centavo.sources.workspace import scratch
from centavo.streaming.runner import StreamJob, deduplicate_stream

_HOUR = timedelta(hours=1)
# Messages timestamped more than this far ahead of received_at are assumed to come from a bad clock and are ignored.
_MAX_CLOCK_SKEW = _HOUR
_COUNT_COLUMNS = ("kept_messages", "dropped_messages", "tx_count", "failed_count")


class FinalizedHourlyCounts(StreamJob):
    """Count messages, distinct payments and failures per hourly window, for a feed ordered by ``received_at``.

    Lateness is measured by ``received_at``, so the result does not depend on when the job runs. A window closes
    ``max_lateness`` after its end. Later messages for it are only counted and stored as dropped, and the ids of
    closed windows are evicted from state. Duplicate messages count once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: timedelta = _HOUR
    ):
        super().__init__(spark, folder)
        self._max_lateness = max_lateness

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .selectExpr(
                "window_start",
                f"window_start + {interval(_HOUR)} AS window_end",
                *_COUNT_COLUMNS,
            )
        )

    def dropped(self) -> Store:
        """Return the store holding the full records of messages dropped as late."""
        return Store(self.spark, f"{self.folder}/dropped", SCHEMAS["txn_feed"])

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Unpivot messages into deduplicated rows that each increment one hourly metric, named in ``figure``."""
        window_start = truncate_to_hour("timestamp")
        messages_df = stream_df.filter(
            f"{KEY} IS NOT NULL AND timestamp <= received_at + {interval(_MAX_CLOCK_SKEW)}"
        ).selectExpr(
            "*",
            "struct(*) AS message",
            f"received_at < {window_start} + {interval(_HOUR + self._max_lateness)} AS is_kept",
        )
        unpivot_expr = f"""stack(4,
            'kept_messages', is_kept, string(message_id), NULL,
            'dropped_messages', NOT is_kept, NULL, message,
            'tx_count', is_kept, {KEY}, NULL,
            'failed_count', is_kept AND {IS_FAILED}, {KEY}, NULL
        ) AS (figure, applies, id, late_message)"""
        # Deduplicate a late message within its arrival hour, where its duplicates are expected to arrive too.
        watermark_hour = as_utc_timestamp(
            f"if(is_kept, {window_start}, {truncate_to_hour('received_at')})"
        )
        unpivoted_df = messages_df.selectExpr(
            f"{window_start} AS window_start", f"{watermark_hour} AS hour", unpivot_expr
        )
        # No window starts more than _MAX_CLOCK_SKEW after received_at, so Spark never evicts an open window's state.
        watermark_delay = _MAX_CLOCK_SKEW + _HOUR + self._max_lateness
        return deduplicate_stream(
            unpivoted_df.filter("applies")
            .drop("applies")
            .withWatermark("hour", interval(watermark_delay))
        )

    def _take_in(self, batch_df: DataFrame, run_id: str) -> None:
        with scratch(batch_df.sparkSession, "closing-hours") as materialize:
            metrics_df = materialize(batch_df)
            self.dropped().append(
                metrics_df.filter("late_message IS NOT NULL").select("late_message.*"),
                run_id,
            )
            increment_exprs = (
                f"bigint(figure = '{name}') AS {name}" for name in _COUNT_COLUMNS
            )
            self._result().append(
                metrics_df.selectExpr("window_start", *increment_exprs), run_id
            )

    def _result(self) -> Store:
        aggregations = aliased_columns(
            **{name: f"sum({name})" for name in _COUNT_COLUMNS}
        )
        schema = ", ".join(
            [
                "window_start timestamp_ntz",
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
            ]
        )
        return self._rollup(
            schema, lambda df: df.groupBy("window_start").agg(*aggregations)
        )
