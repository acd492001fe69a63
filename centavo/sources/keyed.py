"""Stores bucketed and sorted by key, so that the file layout serves as an index for key lookups."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64

from centavo.functions.sql import literal
from centavo.sources import files
from centavo.sources.formats import write_files
from centavo.sources.store import Part, Store, new_part_folder
from centavo.sources.tables import create_local_df
from centavo.sources.workspace import scratch

_MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketLayout:
    """Hash bucketing by ``key``. Each bucket is sorted ascending by ``key`` and the ``then_by`` expressions."""

    key: str
    then_by: Sequence[str] = ()
    rows_per_bucket: int = 250_000

    def buckets(self, row_count: int) -> int:
        """Return the number of buckets for a part with ``row_count`` rows."""
        return min(_MAX_BUCKETS, max(1, math.ceil(row_count / self.rows_per_bucket)))


class KeyedStore(Store):
    """A store optimized for point lookups, which list one bucket per key and part and skip most of its data."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self.layout = BucketLayout(**files.read_json(spark, _layout_path(path)))

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: str, layout: BucketLayout
    ) -> "KeyedStore":
        """Create a store with ``layout``, or open the existing one at ``path`` without changing its layout."""
        if not files.exists(spark, _layout_path(path)):
            if Store(spark, path, schema).exists:
                raise ValueError(
                    f"{path} already holds rows that are not laid out by {layout.key}"
                )
            files.create_json(spark, _layout_path(path), asdict(layout))
        return cls(spark, path, schema)

    def read_keys(
        self, keys: Sequence[str | int], schema: str | None = None
    ) -> DataFrame:
        """Return the rows matching any of ``keys``. Intended for a small number of keys."""
        key_column = self.layout.key
        hashes_df = create_local_df(
            self.spark, [{key_column: value} for value in keys], self.schema
        ).select(xxhash64(key_column))
        bucket_paths = {
            f"{self._location(part)}/bucket={key_hash % self.layout.buckets(part.rows)}"
            for (key_hash,) in hashes_df.collect()
            for part in self.parts
        }
        folders = [
            folder
            for folder in sorted(bucket_paths)
            if files.exists(self.spark, folder)
        ]
        df = self._read_folders(folders, schema)
        # Parquet checks each equality against its statistics, but only the min and max of a long IN list.
        key_predicate = " OR ".join(
            f"{key_column} = {literal(value)}" for value in dict.fromkeys(keys)
        )
        return self._still_current(df).filter(key_predicate) if folders else df

    def write_copy(self, materialized_df: DataFrame, run_id: str) -> Part:
        """Like ``write``, for a DataFrame that is already backed by files and so is cheap to scan repeatedly.

        Range partitioning spreads a hot key across several tasks and files.
        """
        folder = new_part_folder()
        row_count = materialized_df.count()
        sort_columns = ["bucket", self.layout.key, *map(expr, self.layout.then_by)]
        bucketed_df = materialized_df.withColumn(
            "bucket", pmod(xxhash64(self.layout.key), self.layout.buckets(row_count))
        )
        sorted_df = bucketed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        write_files(
            sorted_df,
            f"{self.path}/{folder}",
            "parquet_snappy",
            partition_by=["bucket"],
        )
        return Part(run_id, folder, row_count)

    def adopt(self, path: str) -> Part:
        raise ValueError(
            f"{self.path} is laid out by {self.layout.key}, which adopted files are not"
        )

    def _write_part(self, df: DataFrame, run_id: str) -> Part:
        with scratch(self.spark, "keyed-write") as materialize:
            return self.write_copy(materialize(df), run_id)

    def _read_folders(
        self, folders: list[str], schema: str | None, **options: str
    ) -> DataFrame:
        return super()._read_folders(
            folders, schema, recursiveFileLookup="true", **options
        )


def open_store(spark: SparkSession, path: str, schema: str) -> Store:
    """Open a Parquet store, as a ``KeyedStore`` if it has a bucket layout."""
    return (KeyedStore if files.exists(spark, _layout_path(path)) else Store)(
        spark, path, schema
    )


def _layout_path(path: str) -> str:
    return f"{path}/_layout.json"
