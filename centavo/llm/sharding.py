"""Deterministic shuffling of rows into equal-sized shards, using only Spark SQL expressions."""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from centavo.operators.skew import first_per_key
from centavo.session import shuffle_partitions
from centavo.sources.workspace import materialize, scratch

# Even, so that the two halves of a number end up in their original positions.
_FEISTEL_ROUNDS = 6
_RANGES_PER_TASK = 16
# Bounds the size of both broadcast tables: the range offsets and the heavily duplicated rows (hot keys).
_MAX_RANGES = 1 << 18
_COPIES_PER_TASK = 4096
_TIMESTAMP_FORMAT_OPTIONS = {"timeZone": "UTC"} | dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "y-M-d H:m:s.SSSSSS"
)


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of 0 to ``size - 1`` that can be evaluated for each number independently.

    Implemented as a Feistel network over the smallest near-square grid covering the domain (Black and Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def __call__(self, number: Column) -> Column:
        """Permute ``number`` by cycle walking: re-encrypt it until the result is below ``size``.

        A walk visits each out-of-range cell at most once. SQL expressions cannot break out of a loop, so the steps are
        split into two nested loops, and a finished walk skips the inner one.
        """
        height, width = self._sides
        steps = sequence(lit(0), lit(math.isqrt(height * width - self.size)))

        def repeat_until_in_range(
            start: Column, step_fn: Callable[[Column], Column]
        ) -> Column:
            return aggregate(
                steps,
                start,
                lambda cell, _: when(cell < self.size, cell).otherwise(step_fn(cell)),
            )

        encrypted = self._encipher(number.cast("long"))
        cycle_walked = repeat_until_in_range(
            encrypted, lambda cell: repeat_until_in_range(cell, self._encipher)
        )
        return when(encrypted < self.size, encrypted).otherwise(cycle_walked)

    @property
    def _sides(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(1, -(-self.size // height))

    def _encipher(self, cell: Column) -> Column:
        def apply_round(value: Column, params: Column) -> Column:
            high = _integer_divide(value, params["width"])
            low = value % params["width"]
            round_hash = pmod(xxhash64(params["key"], low), params["height"])
            return low * params["height"] + (high + round_hash) % params["height"]

        rounds, (height, width) = [], self._sides
        for round_index in range(_FEISTEL_ROUNDS):
            key = int.from_bytes(
                hashlib.sha256(f"{self.seed}:{round_index}".encode()).digest()[:7]
            )
            rounds.append(
                expr(
                    f"named_struct('key', {key}L, 'height', {height}L, 'width', {width}L)"
                )
            )
            height, width = width, height
        return aggregate(array(*rounds), cell, apply_round)


def assign_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add a 0-based ``shard`` and a contiguous 0-based ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered, permuted, and assigned to shards round-robin. The result depends only on the row values and
    ``seed``, not on row order or partitioning. Nulls are treated as ordinary values, and each duplicate row gets its
    own position. ``df`` is read more than once and must not change between reads.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    numbered, num_rows = _number_rows(df)
    permuted = numbered.select(
        "row", Permutation(num_rows, seed)(col("number")).alias("place")
    )
    shard = (col("place") % shards).cast("int")
    slot = _integer_divide(col("place"), lit(shards))
    return permuted.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(
    df: DataFrame, path: str, shards: int, seed: int = 0, rows_per_block: int = 100_000
) -> None:
    """Write the shuffled rows to a new Parquet directory, partitioned as ``shard=S/block=B`` and sorted by slot.

    A block holds ``rows_per_block`` consecutive slots and is written by one task, so shards can be arbitrarily large.
    """
    sharded = assign_shards(df, shards, seed).withColumn(
        "block", _integer_divide(col("slot"), lit(rows_per_block))
    )
    sorted_rows = sharded.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_rows.write.partitionBy("shard", "block").parquet(path)


def _number_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` as a struct with a global 0-based ``number``, and the total row count.

    Rows are ordered by a hash of their values. Hash ranges are numbered in parallel and offset by the sizes of the
    preceding ranges. Hot keys (rows with more duplicates than a range should hold) are numbered last to avoid skew.
    """
    range_bits = min(
        shuffle_partitions(df.sparkSession) * _RANGES_PER_TASK, _MAX_RANGES - 1
    ).bit_length()
    row_structs = df.select(struct("*").alias("row"))
    row_json = to_json("row", _TIMESTAMP_FORMAT_OPTIONS)
    hashed = row_structs.select(
        "row", xxhash64(row_json).alias("high"), xxhash64(lit(1), row_json).alias("low")
    )
    key_columns = ["high", "low"]
    range_id = shiftright("high", 64 - range_bits).alias("range")

    with scratch(df.sparkSession, "row-numbers") as checkpoint:
        key_counts = checkpoint(hashed.groupBy(*key_columns).count())
        num_rows = key_counts.agg(F.sum("count")).first()[0] or 0
        is_hot_key = col("count") > max(_COPIES_PER_TASK, num_rows >> range_bits)
        range_sizes = (
            key_counts.filter(~is_hot_key)
            .groupBy(range_id)
            .agg(F.sum("count").alias("count"))
        )
        offsets = materialize(
            range_sizes.select("range", _preceding_row_count("range")), "row-offsets"
        )
        num_hot_rows = key_counts.filter(is_hot_key).agg(F.sum("count")).first()[0]
        if num_hot_rows:
            hot_keys = materialize(
                key_counts.filter(is_hot_key).select(
                    "*", _preceding_row_count(*key_columns)
                ),
                "common-rows",
            )

    regular_rows = (
        hashed.join(broadcast(hot_keys), key_columns, "left_anti")
        if num_hot_rows
        else hashed
    )
    rank = row_number().over(Window.partitionBy("range").orderBy(*key_columns))
    ranked = (
        regular_rows.select("*", range_id)
        .withColumn("rank", rank)
        .join(broadcast(offsets), "range")
    )
    numbered = ranked.selectExpr("row", "before + rank - 1 AS number")
    if num_hot_rows:
        distinct_hot_rows = first_per_key(
            hashed.join(broadcast(hot_keys), key_columns), key_columns, ["count"]
        )
        numbered = numbered.union(
            _explode_and_number_duplicates(distinct_hot_rows, num_rows - num_hot_rows)
        )
    return numbered, num_rows


def _explode_and_number_duplicates(distinct_rows: DataFrame, start: int) -> DataFrame:
    """Explode each row into ``count`` numbered copies across many tasks. Copies are identical, so any order works."""
    chunks = distinct_rows.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {_COPIES_PER_TASK})) AS run"
    )
    duplicates = chunks.repartition("high", "run").selectExpr(
        "*",
        f"explode(sequence(run, least(run + {_COPIES_PER_TASK}, count) - 1)) AS copy",
    )
    return duplicates.selectExpr("row", f"{start}L + before + copy AS number")


def _preceding_row_count(*order_by: str) -> Column:
    return (F.sum("count").over(Window.orderBy(*order_by)) - col("count")).alias(
        "before"
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
