"""Ranking and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from centavo.functions.sql import literal, aliased_columns
from centavo.functions.times import descending_time_key
from centavo.operators.skew import HotKeys, find_hot_keys
from centavo.session import shuffle_partitions

NEWEST_FIRST = (descending_time_key("timestamp"), "transaction_id")
MAX_PAGE_SIZE = 100

_SLICES_PER_TASK = 16
# Caps the number of slice boundaries in the query plan and the size of the broadcast offsets table.
_MAX_SLICES = 1 << 15


def top_n(df: DataFrame, measure: str, tie_breaker: str, count: int) -> DataFrame:
    """Return the top ``count`` rows by ``measure``, with a 1-based ``position`` column.

    Each task keeps a heap of ``count`` rows, so only the overall top rows reach the ``row_number`` window.
    """
    top_df = df.orderBy(desc(measure), tie_breaker).limit(count)
    return top_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {measure} DESC, {tie_breaker}) AS position"
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str = "1",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``rows_through``, the running row count within each key, and ``group_rows``, the key's total row count.

    ``order_by`` lists ascending sort expressions that uniquely order the rows of a key. Each row counts as ``weight``
    rows. If ``keys`` is empty, the whole input is one group.

    Hot keys are range-partitioned into slices. Slices are numbered in parallel and then offset by the sizes of the
    preceding slices, so the rows are still shuffled only once. ``df`` is evaluated more than once and must be
    deterministic.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.selectExpr("*", *_running_count_exprs(keys, order_by, weight))

    is_hot = hot.match(keys)
    sliced_df = _with_slices(df, [*keys, *order_by], is_hot, hot.rows).selectExpr(
        "*", f"struct({', '.join(keys)}) AS _key"
    )
    # One row per slice of a hot key, regardless of input size.
    offsets_df = (
        sliced_df.filter(is_hot)
        .groupBy("_key", "_slice")
        .agg(*aliased_columns(size=f"sum({weight})"))
        .selectExpr("*", *_running_count_exprs(["_key"], ["_slice"], "size"))
        .selectExpr(
            "_key",
            "_slice",
            "rows_through - size AS _rows_before",
            "group_rows AS _all_slices",
        )
    )
    return (
        sliced_df.selectExpr(
            "*", *_running_count_exprs([*keys, "_slice"], order_by, weight)
        )
        .join(broadcast(offsets_df), ["_key", "_slice"], "left")
        .selectExpr(
            *df.columns,
            "rows_through + coalesce(_rows_before, 0) AS rows_through",
            "coalesce(_all_slices, group_rows) AS group_rows",
        )
    )


def paginate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], page_size: int
) -> DataFrame:
    """Add each row's ``page`` and ``position`` within the page (both 1-based) and the ``total_count`` of its key."""
    check_page_size(page_size)
    return running_count(df, keys, order_by).selectExpr(
        *df.columns,
        f"(rows_through - 1) div {page_size:d} + 1 AS page",
        f"int((rows_through - 1) % {page_size:d} + 1) AS position",
        "group_rows AS total_count",
    )


def check_page_size(page_size: int) -> None:
    """Raise ``ValueError`` if ``page_size`` is outside the supported range."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page_size must be from 1 to {MAX_PAGE_SIZE}, not {page_size}"
        )


def _running_count_exprs(
    keys: Sequence[str], order_by: Sequence[str], weight: str
) -> list[str]:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window_prefix = f"{partition_clause} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return [
        f"sum({weight}) OVER ({window_prefix} CURRENT ROW) AS rows_through",
        f"sum({weight}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS group_rows",
    ]


def _with_slices(
    df: DataFrame, order_by: Sequence[str], is_hot: str, hot_row_count: int
) -> DataFrame:
    """Add ``_slice``, a range partition id that splits the hot rows into similarly sized slices along ``order_by``.

    The id comes from a binary search over boundaries sampled from the data, so dense ranges get more slices than sparse
    ones. The boundaries only affect load balancing, never the resulting row numbers. Unlike those of
    ``repartitionByRange``, they are literals in the query plan, so every evaluation uses the same boundaries.
    """
    num_slices = min(
        shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK, _MAX_SLICES
    )
    sort_key = f"struct({', '.join(f'{expr} AS _{index}' for index, expr in enumerate(order_by))})"
    sample_df = (
        df.filter(is_hot)
        .sample(min(1.0, num_slices / hot_row_count), seed=0)
        .selectExpr(f"{sort_key} AS place")
    )
    boundaries_df = sample_df.distinct().orderBy("place").limit(2 * num_slices)
    boundaries = [
        boundary for (boundary,) in boundaries_df.selectExpr("to_json(place)").collect()
    ]
    boundaries_type = f"array<{sample_df.schema['place'].dataType.simpleString()}>"

    # Each iteration computes one bit of the slice id. Plain projections keep the search in whole-stage codegen.
    search_df = df.selectExpr(
        "*", f"if({is_hot}, {sort_key}, NULL) AS _place", "0 AS _slice"
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = literal(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]")
        in_upper_half = (
            f"_place >= get(from_json({midpoints}, '{boundaries_type}'), _slice)"
        )
        search_df = search_df.withColumn(
            "_slice", F.expr(f"2 * _slice + if({in_upper_half}, 1, 0)")
        )
    return search_df.drop("_place")
