"""Shared utilities for streaming jobs: exactly-once writes, stateful deduplication and incremental aggregation."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from centavo.functions.sql import aliased_columns
from centavo.session import is_local_mode, unless_set
from centavo.sources import files
from centavo.sources.store import Part, Store

# Triggers are given as the keyword arguments of ``DataStreamWriter.trigger``, e.g. {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# The default state store keeps all state on the executor heap, which does not scale to one key per transaction.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and a run id that is stable across replays.

    Stores commit once per run id, which turns Spark's at-least-once delivery into exactly-once writes. The run id
    includes the checkpoint's query id, so a job started from a new checkpoint is not mistaken for a replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(batch_df.sparkSession, f"{checkpoint}/metadata")[
            "id"
        ]
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition opens and commits its own state store, and Spark defaults to 200 partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so the settings only need to apply while it starts.
    with unless_set(spark, settings):
        return writer.option("checkpointLocation", str(checkpoint)).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark. Keep rows narrow, as every distinct row is held in state.

    ``dropDuplicates`` would shuffle every duplicate, whereas an aggregation combines them before the shuffle. A row is
    new if all its occurrences have the same batch timestamp.
    """
    grouped = stream.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
        *stream.columns
    )
    return (
        grouped.agg(*aliased_columns(is_new="min(batch_time) = max(batch_time)"))
        .filter("is_new")
        .drop("is_new")
    )


def save_batch(store: Store, batch_df: DataFrame, run_id: str) -> Part:
    """Append a micro-batch idempotently. A replayed batch is still evaluated so that Spark commits the stream state."""
    if store.part_of(run_id):
        batch_df.write.format("noop").mode("append").save()
    return store.append(batch_df, run_id)


class Rollup(Store):
    """A stored aggregate that is updated incrementally with each micro-batch.

    ``merge`` combines partial aggregates. Up to ``max_parts`` parts are stored separately and merged on read, which
    avoids rewriting a large result on every batch. With ``max_parts=1`` the stored rows are always fully merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 1,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._max_parts = max_parts

    def append(self, df: DataFrame, run_id: str | None = None) -> Part:
        if len(self.parts) < self._max_parts:
            return super().append(self._merge(df), run_id)
        return self.replace(
            self._merge(super().read().unionByName(df, allowMissingColumns=True)),
            run_id,
        )

    def read(
        self, parts: Sequence[Part] | None = None, schema: str | None = None
    ) -> DataFrame:
        stored_df = super().read(parts, schema)
        return self._merge(stored_df) if len(parts or self.parts) > 1 else stored_df


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and result in one shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def start(
        self, stream: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the job, resuming from its checkpoint if one exists."""
        return start_foreach_batch(
            self._prepare(stream), self._take_in, f"{self.folder}/checkpoint", trigger
        )

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch. Safe while the job is running in any process."""
        return self._result().read()

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def _result(self) -> Store:
        """Open the result store."""

    def _take_in(self, batch_df: DataFrame, run_id: str) -> None:
        """Update the result with one transformed micro-batch."""
        save_batch(self._result(), batch_df, run_id)

    def _rollup(
        self, schema: str, merge: Callable[[DataFrame], DataFrame], max_parts: int = 1
    ) -> Rollup:
        return Rollup(self.spark, f"{self.folder}/result", schema, merge, max_parts)
