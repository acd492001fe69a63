"""Best-fit packing of tokenised documents into training sequences, with a lower bound to certify optimality."""

import functools
import math
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from centavo.functions.sql import aliased_columns
from centavo.llm.arrays import run_start_mask
from centavo.llm.chunks import ID_TYPE, ChunkEncoder
from centavo.llm.workers import Columns, map_groups, with_batch_columns
from centavo.sources.workspace import materialize, scratch

_PLACEMENTS_SCHEMA = "item long, length long, sequence_id long, offset long, part long, gap long, is_full boolean"
# Number of Fekete-Schepers step functions to evaluate for the lower bound.
_STEP_FUNCTIONS = 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenise each text in full, append ``eos_token_id``, and split into pieces of ``capacity`` ids plus a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text yields one piece containing only ``eos_token_id``. Rows are not deduplicated.
    ``tokenizer_file`` is a JSON file from the tokenizers library; its tokens must not cross word boundaries.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Fail fast on an unsupported tokenizer, before any job starts.
    _encoder(definition)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select("doc_id", "text")
    encoded = with_batch_columns(
        texts,
        lambda batch: {"ids": _encoder(broadcast_definition.value)(batch)},
        "ids binary",
        "text",
    )

    with_eos = encoded.select(
        "doc_id", concat("ids", lit(struct.pack("<I", eos_token_id))).alias("ids")
    )
    piece_bytes = capacity * ID_TYPE.itemsize
    pieces_expr = f"transform(sequence(1, length(whole), {piece_bytes:d}), at -> substring(whole, at, {piece_bytes:d}))"
    # Bind the ids to a lambda variable to avoid copying them for every piece.
    pieces_expr = f"transform(array(ids), whole -> {pieces_expr})[0]"
    return with_eos.selectExpr(
        "doc_id", f"posexplode({pieces_expr}) AS (piece, part)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity:d}L AS start",
        f"length(part) div {ID_TYPE.itemsize} AS length",
        "part AS ids",
    )


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encoder = ChunkEncoder(lambda chunks: map(encode, chunks), added_tokens)
    sample_text = "It's 3.14,  e.g. at example.com.\n\n  Then, more."
    if encoder(pa.array([sample_text]))[0].as_py() != encode(sample_text):
        raise ValueError("the tokenizer does not encode a text word by word")
    return encoder


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``. A length outside the range 1 to ``capacity`` is an error.

    Adds ``sequence_id``, ``offset`` (contiguous from 0 within a sequence) and ``certified``. Every row is placed
    exactly once, including duplicates; rows of equal length are processed in storage order.

    Rows are hashed into partitions of about ``pieces_per_partition``. Each partition is packed by best-fit decreasing
    and compared with its ``lower_bound``. Partitions with an optimality gap keep their full sequences, while their
    underfilled ones are pooled, repartitioned and repacked; the new packing is used unless it needs more sequences.
    A row is ``certified`` if its sequence is full or its final partition meets the bound and so is packed optimally.
    """
    # Materialize the generated ids so that they stay stable if an executor is lost.
    indexed_rows = pieces.select(
        F.struct("*").alias("row"),
        monotonically_increasing_id().alias("item"),
        "length",
    )
    items = materialize(indexed_rows, "pieces")

    with scratch(pieces.sparkSession, "packing") as materialize_temp:

        def repack(placements: DataFrame, row_count: int, seed: int) -> DataFrame:
            num_partitions = max(1, math.ceil(row_count / pieces_per_partition))
            partitioned = placements.selectExpr(
                "item",
                "bigint(length)",
                "sequence_id",
                f"pmod(xxhash64({seed}, sequence_id), {num_partitions}) AS part",
            )
            return materialize_temp(
                map_groups(
                    partitioned,
                    ["part"],
                    functools.partial(_repack_partition, capacity=capacity),
                    _PLACEMENTS_SCHEMA,
                )
            )

        initial_placements = repack(
            items.withColumn("sequence_id", col("item")), items.count(), 0
        )
        placements = materialize(
            _repack_across_partitions(initial_placements, repack, max_repack_rounds),
            "placements",
        )

    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    row = row.withField("certified", expr("is_full OR gap = 0"))
    return items.join(placements, "item").select(row.alias("row")).select("row.*")


def _repack_across_partitions(
    placements: DataFrame,
    repack: Callable[[DataFrame, int, int], DataFrame],
    max_rounds: int,
) -> DataFrame:
    """Repack underfilled sequences across partitions with an optimality gap, while at least two such partitions remain."""
    needs_repack = expr("gap > 0 AND NOT is_full")
    finalized = []
    for seed in range(1, max_rounds + 1):
        row_count, num_partitions = (
            placements.filter(needs_repack)
            .agg(count("*"), count_distinct("part"))
            .first()
        )
        if num_partitions < 2:
            break
        finalized.append(placements.filter(~needs_repack))
        placements = repack(placements.filter(needs_repack), row_count, seed)
    return functools.reduce(DataFrame.union, finalized, placements)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        *aliased_columns(pieces="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _repack_partition(part: pa.Table, capacity: int) -> Columns:
    """Repack a partition unless its current packing uses fewer sequences. Each sequence takes its first item's id."""
    part = part.sort_by("item")
    items, lengths, bins = (
        part[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins = min(
        best_fit_decreasing(lengths, capacity),
        bins,
        key=lambda packing: len(np.unique(packing)),
    )

    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    is_bin_start = run_start_mask(bins[order])
    bin_starts = np.flatnonzero(is_bin_start)
    bin_indices = np.cumsum(is_bin_start) - 1
    offsets = np.cumsum(lengths) - lengths
    return {
        "item": items,
        "length": lengths,
        "sequence_id": items[bin_starts][bin_indices],
        "offset": offsets - offsets[bin_starts][bin_indices],
        "part": part["part"],
        "gap": np.full(len(items), len(bin_starts) - lower_bound(lengths, capacity)),
        "is_full": np.add.reduceat(lengths, bin_starts)[bin_indices] == capacity,
    }


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first into the fullest bin that can hold them."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    # Bit r of ``remaining_mask`` is set while some bin has a remaining capacity of exactly r.
    bins_by_remaining = [[] for _ in range(capacity)]
    remaining_mask = 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := remaining_mask >> length:
            remaining = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_remaining[remaining].pop()
            if not bins_by_remaining[remaining]:
                remaining_mask ^= 1 << remaining
        else:
            remaining = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_remaining[remaining - length].append(bin_id)
        remaining_mask |= 1 << (remaining - length)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function maps item sizes so that any feasible bin stays feasible, so the mapped total divided by
    the mapped capacity is a bound. This evaluates the identity and the step functions of Fekete and Schepers (2001),
    each applied after Martello and Toth's rule at every threshold: items below the threshold are dropped, and items
    that leave less free space than the threshold count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    dual_functions = [sizes]
    for steps in range(2, _STEP_FUNCTIONS + 2):
        level, remainder = np.divmod(sizes * steps, capacity)
        dual_functions.append(level * np.where(remainder, steps, steps - 1))

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for mapped_sizes in dual_functions:
        prefix_sums = np.cumsum(counts * mapped_sizes)
        medium_item_totals = (
            prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        )
        best_bound = max(
            best_bound,
            int(
                np.max(
                    large_item_counts - (-medium_item_totals // mapped_sizes[capacity])
                )
            ),
        )
    return best_bound
