"""Joins and deduplication for skewed data, where one key holds a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from centavo.functions.sql import aliased_columns, is_in, temp_column_name
from centavo.session import shuffle_partitions
from centavo.sources.tables import create_local_df

# Session config: keys with at most this many rows are never treated as hot.
HOT_KEY_ROWS_CONF = "spark.centavo.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Enough samples to estimate the row count of a key at the threshold to within a few percent.
_SAMPLED_ROWS_AT_THRESHOLD = 500
# Use several salts per task to smooth out uneven hash partitioning.
_SALTS_PER_TASK = 8
# Size of the Bloom filter in ``prefilter_by_keys``, in 64-bit words.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for a single task, as a mapping of key hash to estimated row count, largest first."""

    sizes: Mapping[int, float] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def rows(self) -> float:
        """Estimated total row count across all hot keys."""
        return sum(self.sizes.values())

    def match(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate matching hot-key rows. A hash collision just splits an extra key, which is harmless."""
        return is_in(_key_hash(keys), self.sizes)

    def with_salts(
        self, rows: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add each key's number of salt buckets as ``output_col``: proportional to size for hot keys, otherwise 1.

        The broadcast table has one row per hot key, so it has fewer rows than there are shuffle partitions.
        """
        salts_per_row = (
            shuffle_partitions(rows.sparkSession) * _SALTS_PER_TASK / self.rows
        )
        hash_col = temp_column_name("key")
        counts = [
            {hash_col: key_hash, output_col: math.ceil(size * salts_per_row)}
            for key_hash, size in self.sizes.items()
        ]
        counts_df = broadcast(
            create_local_df(
                rows.sparkSession, counts, f"{hash_col} bigint, {output_col} int"
            )
        )
        return (
            rows.join(counts_df, expr(f"{_key_hash(keys)} = {hash_col}"), "left")
            .drop(hash_col)
            .fillna(1, output_col)
        )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys larger than both the hot-key threshold and an average shuffle partition, reading only the key columns.

    There are fewer such keys than shuffle partitions, which bounds the data collected to the driver. Row counts are
    estimated from a sample; they only affect partitioning, never query results.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    threshold = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    top_counts = (
        rows.selectExpr(f"{_key_hash(keys)} AS key")
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .filter(f"count > {threshold * fraction}")
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    sample_size = max((size for _, size in top_counts), default=0)
    return HotKeys(
        {
            key: size / fraction
            for key, size in top_counts
            if key is not None and size * num_partitions > sample_size
        }
    )


def spread_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    salt: str = "hash(*)",
) -> DataFrame:
    """Inner or left join ``rows`` with a ``lookup_df`` that has few rows per key, salting the hot keys of ``rows``.

    ``salt`` defaults to a hash of the whole row. A custom expression must also be deterministic, so that a retried
    task sends each row to the same partition.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, list(keys), how)
    count_col = temp_column_name("pieces")
    salt_col = temp_column_name("piece")
    salted_df = hot.with_salts(rows, keys, count_col).selectExpr(
        "*", f"pmod({salt}, {count_col}) AS {salt_col}"
    )
    replicated_df = hot.with_salts(lookup_df, keys, count_col).selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1)) AS {salt_col}"
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast far too many rows.
    return (
        salted_df.drop(count_col)
        .join(replicated_df.drop(count_col).hint("merge"), [*keys, salt_col], how)
        .drop(salt_col)
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides.

    Both sides are counted first, and keys with a large join output get a 2D salt grid. Each row is salted along one
    dimension and replicated along the other. The grids total a few cells per task, which bounds the data collected
    and broadcast.
    """
    spark = left.sparkSession
    hash_expr = _key_hash(keys)
    total_cells = shuffle_partitions(spark) * _SALTS_PER_TASK
    hashes_df = left.selectExpr(f"{hash_expr} AS _hash", "true AS is_left").union(
        right.selectExpr(hash_expr, "false")
    )
    counts_df = hashes_df.groupBy("_hash").agg(
        *aliased_columns(
            lefts="count_if(is_left) + 1D", rights="count_if(NOT is_left) + 1D"
        )
    )
    hot_keys = (
        counts_df.filter(f"lefts * rights > {get_hot_key_threshold(spark)}")
        .orderBy(expr("-lefts * rights"))
        .take(total_cells)
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast far too many rows.
    if not hot_keys:
        return left.hint("merge").join(right, list(keys))

    total_pairs = sum(
        left_count * right_count for _, left_count, right_count in hot_keys
    )
    grids = []
    for key_hash, left_count, right_count in hot_keys:
        key_cells = math.ceil(total_cells * left_count * right_count / total_pairs)
        height = min(
            key_cells, math.ceil(math.sqrt(key_cells * left_count / right_count))
        )
        grids.append(
            {
                "_hash": key_hash,
                "_rows": height,
                "_columns": math.ceil(key_cells / height),
            }
        )
    grids_df = broadcast(
        create_local_df(spark, grids, "_hash bigint, _rows int, _columns int")
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return rows.join(grids_df, expr(f"{hash_expr} = _hash"), "left").selectExpr(
            *rows.columns,
            f"pmod(hash(*), nvl({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, nvl({replica_col}s, 1) - 1)) AS {replica_col}",
        )

    grid_cols = ["_row", "_column"]
    return (
        salt_and_replicate(left, *grid_cols)
        .hint("merge")
        .join(salt_and_replicate(right, *reversed(grid_cols)), [*keys, *grid_cols])
        .drop(*grid_cols)
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df`` during the scan. Follow this with an exact join.

    This avoids shuffling a large table to join it with a small batch. It broadcasts a Bloom filter of at most
    ``_FILTER_WORDS`` rows, regardless of the size of ``keys_df``. The false positive rate stays low up to about ten
    million keys and rises beyond that; there are no false negatives.
    """
    hash_expr = _key_hash(
        [f"cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys]
    )
    word_index = f"({hash_expr} & {_FILTER_WORDS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    bloom_df = keys_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    return rows.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
        "left_semi",
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based ``position`` column.

    Spark applies the limit in every task before the shuffle (up to a count of 1,000), so a hot key shuffles only
    ``count`` rows per task.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return rows.selectExpr("*", f"{row_number} AS position").filter(
        f"position <= {count:d}"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, deduplicating within each partition before the shuffle."""
    return top_per_key(rows, keys, order_by, 1).drop("position")
