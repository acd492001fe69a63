"""Streaming jobs over the payment feed, which has at-least-once, out-of-order delivery.

Late rows are never dropped, so each result matches a batch job over all received data. The trade-off is state that
grows with every transaction. If bounded state matters more than including every late row, see ``watermarked``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from centavo.functions import money
from centavo.functions.rules import IS_COMPLETE, IS_FAILED
from centavo.functions.sql import aliased_columns, is_in
from centavo.functions.times import day_of, truncate_to_hour
from centavo.jobs import live_table
from centavo.operators import sessions
from centavo.operators.anomalies import Alert, alert_windows
from centavo.operators.intake import FEED_ORDER, new_rows
from centavo.operators.skew import spread_join
from centavo.schema import NON_KEY_FIELDS, FIELD_TYPES, FIELDS, KEY, to_ddl
from centavo.sources.store import Store
from centavo.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    deduplicate_stream,
    save_batch,
)

# Number of micro-batches between compactions of per-user results.
_PARTS_PER_COMPACTION = 16


class UniqueTransactions(StreamJob):
    """Deduplicate the feed, keeping each transaction's first message by ``received_at`` and ``message_id``.

    Each micro-batch is deduplicated against the stored result, so there is no streaming state.
    """

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(f"{KEY} IS NOT NULL").select(
            KEY, *FEED_ORDER, *NON_KEY_FIELDS
        )

    def _take_in(self, batch_df: DataFrame, run_id: str) -> None:
        result_store = self._result()
        result_store.append(new_rows(batch_df, result_store.read(), FEED_ORDER), run_id)

    def _result(self) -> Store:
        column_types = {
            KEY: "string",
            "message_id": "bigint",
            "received_at": "timestamp_ntz",
        } | FIELD_TYPES
        return Store(self.spark, f"{self.folder}/result", to_ddl(column_types))


class HourlyFailures(StreamJob):
    """Count distinct failed transactions per hourly window."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        failures_df = (
            stream_df.filter(IS_FAILED)
            .selectExpr(KEY, f"{truncate_to_hour('timestamp')} AS hour_start")
            .dropna()
        )
        return deduplicate_stream(failures_df).selectExpr(
            "hour_start", "1L AS failed_count"
        )

    def _result(self) -> Store:
        return self._rollup(
            "hour_start timestamp_ntz, failed_count bigint",
            lambda df: df.groupBy("hour_start").agg(
                *aliased_columns(failed_count="sum(failed_count)")
            ),
        )


class DailyCategoryAverages(StreamJob):
    """Compute the count and average amount of distinct payments per day and category."""

    def read(self) -> DataFrame:
        totals_df = super().read()
        return totals_df.selectExpr(
            "string(day) AS day",
            "category",
            "tx_count",
            "amount_sum / tx_count AS avg_amount",
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        payments_df = (
            stream_df.filter(money.is_finite("amount"))
            .select(KEY, "timestamp", "category", "amount")
            .dropna()
        )
        return deduplicate_stream(payments_df).selectExpr(
            f"{day_of('timestamp')} AS day",
            "category",
            "1L AS tx_count",
            "amount AS amount_sum",
        )

    def _result(self) -> Store:
        aggregations = aliased_columns(
            tx_count="sum(tx_count)", amount_sum="sum(amount_sum)"
        )
        return self._rollup(
            "day date, category string, tx_count bigint, amount_sum double",
            lambda df: df.groupBy("day", "category").agg(*aggregations),
        )


class FailedUserWindows(StreamJob):
    """Evaluate the failed-payments alert over sliding windows with a one-day slide.

    State holds each failure once rather than once per window. After each micro-batch, windows are recomputed only
    for the affected users and days. Failures are partitioned by week so that unaffected weeks are pruned.
    """

    def __init__(self, spark: SparkSession, folder: str, alert: Alert = Alert()):
        super().__init__(spark, folder)
        self._alert = alert

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        failures_df = stream_df.filter(IS_FAILED).selectExpr(
            "user_id", KEY, f"{day_of('timestamp')} AS day"
        )
        return deduplicate_stream(failures_df.dropna()).selectExpr(
            "*", "int(floor(unix_date(day) / 7)) AS week"
        )

    def _take_in(self, batch_df: DataFrame, run_id: str) -> None:
        schema = "user_id bigint, transaction_id string, day date, week int"
        failure_store = Store(
            self.spark, f"{self.folder}/failures", schema, partition_by=["week"]
        )
        new_failures_df = failure_store.read(
            [save_batch(failure_store, batch_df, run_id)]
        )
        padding_days = self._alert.window_days - 1
        affected_days = [
            day
            for (day,) in new_failures_df.selectExpr("unix_date(day)")
            .distinct()
            .collect()
        ]
        affected_weeks = {
            week
            for day in affected_days
            for week in range((day - padding_days) // 7, (day + padding_days) // 7 + 1)
        }
        user_ranges_df = new_failures_df.groupBy("user_id").agg(
            *aliased_columns(
                since=f"min(day) - {padding_days}", until=f"max(day) + {padding_days}"
            )
        )
        candidates_df = spread_join(
            failure_store.read().filter(is_in("week", affected_weeks)),
            user_ranges_df,
            ["user_id"],
        )
        self._result().append(
            alert_windows(
                candidates_df.filter("day BETWEEN since AND until"), self._alert
            ),
            run_id,
        )

    def _result(self) -> Store:
        # A window's count never decreases, so the maximum is the latest value.
        aggregations = aliased_columns(failed_count="max(failed_count)")
        return self._rollup(
            "window_start timestamp_ntz, window_end timestamp_ntz, user_id bigint, failed_count bigint",
            lambda df: df.groupBy("window_start", "window_end", "user_id").agg(
                *aggregations
            ),
            _PARTS_PER_COMPACTION,
        )


class UserSessions(StreamJob):
    """Sessionize each user's distinct payment attempts. A late attempt may merge two sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = sessions.DEFAULT_GAP
    ):
        super().__init__(spark, folder)
        self._gap = gap

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return sessions.to_single_attempt_sessions(
            deduplicate_stream(stream_df.select("user_id", KEY, "timestamp").dropna())
        )

    def _result(self) -> Store:
        return self._rollup(
            "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, attempts bigint",
            lambda df: sessions.merge_sessions(df, self._gap),
            _PARTS_PER_COMPACTION,
        )


class LiveSummary(StreamJob):
    """Maintain totals per country and category over a history snapshot plus the feed, counting each payment once.

    New payments are appended to a live table bootstrapped from the snapshot, and only those rows update the totals.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot_path: str):
        super().__init__(spark, folder)
        self._snapshot = snapshot_path
        self._table_path = f"{folder}/table"

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        if not self._result().exists:
            live_table.bootstrap(
                self.spark, self._snapshot, self._table_path, copy=False
            )
            self._add_up(
                live_table.open_table(self.spark, self._table_path).read(),
                "snapshot",
                are_new=False,
            )
        return super().start(stream_df, trigger)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .selectExpr(
                "* EXCEPT (amounts)",
                f"{money.subtotal_to_amount('amounts')} AS total_amount",
            )
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(f"{IS_COMPLETE} AND {money.is_finite('amount')}")

    def _take_in(self, batch_df: DataFrame, run_id: str) -> None:
        table = live_table.open_table(self.spark, self._table_path)
        inserted_part = table.append(
            new_rows(batch_df, table.read(), FEED_ORDER).select(*FIELDS), run_id
        )
        self._add_up(table.read([inserted_part]), run_id, are_new=True)

    def _add_up(self, payments_df: DataFrame, run_id: str, are_new: bool) -> None:
        aggregations = aliased_columns(
            total_transactions="count(*)",
            new_transactions=f"count_if({are_new})",
            amounts=money.sum_amounts(),
        )
        self._result().append(
            payments_df.groupBy("country_code", "category").agg(*aggregations), run_id
        )

    def _result(self) -> Store:
        aggregations = aliased_columns(
            total_transactions="sum(total_transactions)",
            new_transactions="sum(new_transactions)",
            amounts=money.merge_subtotals("amounts"),
        )
        return self._rollup(
            "country_code string, category string,"
            f" total_transactions bigint, new_transactions bigint, amounts {money.SUBTOTAL_TYPE}",
            lambda df: df.groupBy("country_code", "category").agg(*aggregations),
        )
