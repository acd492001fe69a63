"""Exact substring deduplication across a corpus, using suffix arrays over small shards.

A *window* is the ``min_bytes`` bytes starting at some position in a text. Its *anchor* is its minimizer: the smallest
hash among its substrings of a shorter, fixed length, so equal windows always have equal anchors. Adjacent windows
usually share an anchor, and the bytes covered by such a run of windows form a *segment*. Sharding segments by anchor
therefore co-locates all occurrences of a window, and no suffix array has to span the corpus.
"""

import functools
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from centavo.functions.sql import aliased_columns, temp_column_name
from centavo.llm import suffixes
from centavo.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from centavo.llm.text import (
    TEXT_KEY_COLUMNS,
    hash_strings,
    join_on_text_key,
    split_words,
    text_key,
)
from centavo.llm.workers import Columns, map_batches, map_groups, with_batch_columns
from centavo.operators.skew import first_per_key, get_hot_key_threshold, spread_join
from centavo.session import shuffle_partitions
from centavo.sources.workspace import Materializer, materialize, scratch

# Identifies a text being searched: a whole document, or a segment of one starting at ``origin``.
_SOURCE_KEY = [*TEXT_KEY_COLUMNS, "origin"]
_RUNS_SCHEMA = "key_high long, key_low long, start int, windows int"
_SEGMENTS_SCHEMA = f"{_RUNS_SCHEMA}, origin int, copies long, anchor long, digest long, is_periodic boolean"
_RESULTS_SCHEMA = "n_bytes long, n_removed long, n_spans long, removed array<struct<start: long, end: long>>, kept binary"
_WORD_SEGMENTS_SCHEMA = f"{_RUNS_SCHEMA}, holder long, anchor long, digests binary"

# Factor by which segments shrink each time a hot anchor's segments are split again.
_NARROWING = 16
# Number of windows hashed per block, using a polynomial hash with an odd base modulo 2 ** 64.
_BLOCK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# Target number of word segments per shard, and how many of those are sampled to detect hot anchors.
_SHARD_SEGMENTS = 1 << 12
_SAMPLED_SEGMENTS = 64
# Word segments are larger than their text, so they are shuffled in this many slices, with one on disk at a time.
_SLICES = 3


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 16,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``n_spans``, ``removed`` (maximal spans, 0-based and end-exclusive) and ``kept``
    (the remaining bytes). Texts are treated as UTF-8, and null as empty. All occurrences are removed, including
    overlapping ones and those within a single text; a match never crosses texts. Every row counts as an occurrence, so
    duplicate rows lose their whole text if it is long enough. ``docs`` is read more than once and must not change.

    ``shard_bytes`` is the target size of a suffix array. It only controls partitioning and does not affect the result.

    A passage of many short words can stay below ``min_bytes``. If ``min_words`` is set, a final ``n_shared_words``
    column counts the words in passages of at least that many words that also occur in another row, ignoring whitespace
    differences. The count is computed on the input and does not cause any further removal.
    """
    annotated, boundaries_col = _with_run_boundaries(
        docs, min_bytes, shard_bytes, min_words
    )
    cleaned = with_batch_columns(
        annotated,
        functools.partial(_remove_spans_batch, window=min_bytes),
        _RESULTS_SCHEMA,
        "text",
        boundaries_col,
    )
    if min_words is not None:
        cleaned = cleaned.withColumn(
            "n_shared_words", coalesce(col(boundaries_col)["n_shared_words"], lit(0))
        )
    return cleaned.drop(boundaries_col)


def strip_duplicate_spans(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 16
) -> DataFrame:
    """Replace ``text`` with what ``remove_duplicate_spans`` keeps, dropping any partially removed character.

    A fully removed text becomes an empty string, and null stays null.
    """
    annotated, boundaries_col = _with_run_boundaries(docs, min_bytes, shard_bytes)
    return with_batch_columns(
        annotated,
        functools.partial(_strip_spans_batch, window=min_bytes),
        "text string",
        "text",
        boundaries_col,
    ).drop(boundaries_col)


def _with_run_boundaries(
    docs: DataFrame, window: int, shard_bytes: int, min_words: int | None = None
) -> tuple[DataFrame, str]:
    """Add a column of each text's ``_find_window_runs`` boundaries, and return the DataFrame and the column name.

    If ``min_words`` is set, the column also holds the result of ``_count_shared_words``.
    """
    if window < 2:
        raise ValueError(f"min_bytes must be at least 2, got {window}")
    if min_words is not None and min_words < 1:
        raise ValueError(f"min_words must be at least 1, got {min_words}")
    texts = (
        docs.select("text")
        .withColumns(text_key())
        .filter(f"octet_length(text) >= {window:d}")
    )
    sources = texts.selectExpr(
        *TEXT_KEY_COLUMNS, "0 AS origin", "1L AS copies", "binary(text) AS data"
    )
    with scratch(docs.sparkSession, "passages") as materialize_temp:
        runs = functools.reduce(
            DataFrame.union,
            _find_window_runs(
                sources, window, window // 2, shard_bytes, materialize_temp
            ),
        )
        per_text = runs.groupBy(*TEXT_KEY_COLUMNS).agg(
            *aliased_columns(
                positions="flatten(collect_list(array(start, start + windows)))"
            )
        )
        per_text = materialize(per_text, "passage-edges")
    if min_words is not None:
        per_text = per_text.join(
            _count_shared_words(docs, min_words), TEXT_KEY_COLUMNS, "full"
        )
    boundaries_col = temp_column_name("edges")
    return join_on_text_key(docs, per_text, boundaries_col), boundaries_col


def _find_window_runs(
    sources: DataFrame,
    window: int,
    spread: int,
    shard_bytes: int,
    materialize_temp: Materializer,
) -> Iterator[DataFrame]:
    """Yield runs of windows such that a window is unique exactly when an odd number of runs cover it.

    Segments are first deduplicated on 128 bits of hash, leaving one row per passage however many texts contain it.
    Each unique segment is emitted as a run. If its anchor recurs, in the same segment or another, the shard's suffix
    array finds its duplicate windows, which are also emitted as runs. The segments of a hot anchor, one that would
    overflow a shard, are instead searched recursively with a smaller ``spread`` (the maximum windows per segment).
    """
    segments = map_batches(
        sources,
        functools.partial(_split_into_segments, window=window, spread=spread),
        _SEGMENTS_SCHEMA,
    )
    first_exprs = {
        name: f"first({name})"
        for name in (*_SOURCE_KEY, "start", "windows", "is_periodic")
    }
    distinct_segments = materialize_temp(
        segments.groupBy("anchor", "digest").agg(
            *aliased_columns(copies="sum(copies)", **first_exprs)
        )
    )
    yield distinct_segments.filter("copies = 1").select(
        *TEXT_KEY_COLUMNS, "start", "windows"
    )

    is_candidate = "(count(*) > 1 OR any(is_periodic)) AND min(copies) = 1"
    anchors = distinct_segments.groupBy("anchor").agg(
        *aliased_columns(
            is_contested=is_candidate, bytes=f"sum(windows + {window - 1})"
        )
    )
    is_hot = f"bytes > {2 * shard_bytes:d} AND {spread} > 1 AS is_crowded"
    anchors = materialize_temp(
        anchors.filter("is_contested").selectExpr("anchor", "bytes", is_hot)
    )
    total_bytes = dict(anchors.groupBy("is_crowded").sum("bytes").collect())
    if not total_bytes:
        return
    candidates = materialize_temp(
        _with_segment_bytes(
            materialize_temp(
                spread_join(distinct_segments, anchors.drop("bytes"), ["anchor"])
            ),
            sources,
            window,
        )
    )

    num_shards = math.ceil(total_bytes.get(False, 1) / shard_bytes)
    sharded = candidates.filter("NOT is_crowded").selectExpr(
        "*", f"pmod(xxhash64(anchor), {num_shards}) AS shard"
    )
    # Suffix sorting is expensive relative to its input size, so stop Spark from coalescing these small partitions.
    sharded = sharded.repartition(
        min(num_shards, shuffle_partitions(sources.sparkSession)), "shard"
    )
    yield materialize_temp(
        map_groups(
            sharded,
            ["shard"],
            functools.partial(_find_duplicate_runs, window=window),
            _RUNS_SCHEMA,
        )
    )

    if True in total_bytes:
        hot_segments = candidates.filter("is_crowded")
        yield hot_segments.filter("copies = 1").select(
            *TEXT_KEY_COLUMNS, "start", "windows"
        )
        sources = hot_segments.selectExpr(
            *TEXT_KEY_COLUMNS, "start AS origin", "copies", "data"
        )
        yield from _find_window_runs(
            sources,
            window,
            math.ceil(spread / _NARROWING),
            shard_bytes,
            materialize_temp,
        )


def _with_segment_bytes(
    segments: DataFrame, sources: DataFrame, window: int
) -> DataFrame:
    """Add each segment's bytes as ``data``. Each text is shuffled once, however many segments and duplicates it has."""
    segments_by_source = segments.groupBy(*_SOURCE_KEY).agg(
        *aliased_columns(
            segments="collect_list(struct(start, windows, copies, anchor, is_crowded))"
        )
    )
    bytes_expr = (
        f"substring(whole, segment.start - origin + 1, segment.windows + {window - 1})"
    )
    # Bind the text to a lambda variable to avoid copying it for every segment.
    segments_expr = f"transform(array(data), whole -> transform(segments, segment -> struct(segment, {bytes_expr} AS part)))[0]"
    return (
        first_per_key(sources.drop("copies"), _SOURCE_KEY, ["origin"])
        .join(segments_by_source.hint("merge"), _SOURCE_KEY)
        .selectExpr(*TEXT_KEY_COLUMNS, f"inline({segments_expr}) AS (segment, part)")
        .selectExpr(*TEXT_KEY_COLUMNS, "segment.*", "part AS data")
    )


def _split_into_segments(sources: pa.RecordBatch, window: int, spread: int) -> Columns:
    data, offsets = to_bytes_and_offsets(sources["data"])
    view = memoryview(data)
    starts = []
    window_counts = []
    anchors = []
    digests = []
    anchor_recurs = np.zeros(len(data), bool)
    for text_start, text_end in pairwise(offsets.tolist()):
        for block_start in range(text_start, text_end - window + 1, _BLOCK_SIZE):
            minimizers, recurs = _compute_minimizers(
                data[
                    block_start : min(text_end, block_start + _BLOCK_SIZE + window - 1)
                ],
                window,
                spread,
            )
            anchor_recurs[block_start : block_start + len(recurs)] = recurs
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            runs = pairwise(
                [*(run_starts + block_start).tolist(), block_start + len(minimizers)]
            )
            for anchor, (run_start, run_end) in zip(
                minimizers[run_starts].tolist(), runs
            ):
                # Only periodic text has the same anchor for more than ``spread`` consecutive windows.
                for start in range(run_start, run_end, spread):
                    count = min(spread, run_end - start)
                    starts.append(start)
                    window_counts.append(count)
                    anchors.append(anchor)
                    digests.append(
                        xxhash.xxh3_64_intdigest(
                            view[start : start + count + window - 1]
                        )
                    )

    starts = np.array(starts, np.int64)
    source_indices = np.searchsorted(offsets, starts, "right") - 1
    source_columns = {
        name: sources[name].to_numpy()[source_indices]
        for name in (*_SOURCE_KEY, "copies")
    }
    return source_columns | {
        "start": starts - offsets[source_indices] + source_columns["origin"],
        "windows": window_counts,
        "anchor": anchors,
        "digest": np.array(digests, np.uint64).view(np.int64),
        "is_periodic": np.logical_or.reduceat(anchor_recurs, starts),
    }


def _compute_minimizers(
    data: np.ndarray, window: int, spread: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer: the smallest hash of its ``spread`` substrings of length ``window - spread + 1``.

    Also returns a mask of where the minimal substring slides out of the next window but the anchor stays the same.
    Only then can two windows in one segment be equal.
    """
    ngram_length = window - spread + 1
    powers, inverse_powers = (
        _powers(base, _BLOCK_SIZE + window) for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.cumulative_sum(
        data * powers[1 : len(data) + 1], include_initial=True
    )
    hashes = (
        prefix_sums[ngram_length:] - prefix_sums[:-ngram_length]
    ) * inverse_powers[: len(prefix_sums) - ngram_length]
    minimizers, num_covered = hashes, 1
    while step := min(num_covered, spread - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered = num_covered + step
    return minimizers, hashes[:-spread] == minimizers[1:]


@functools.cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)


def _find_duplicate_runs(shard: pa.Table, window: int) -> Columns:
    """Find the runs of duplicate windows within unique segments, using the shard's suffix array."""
    data, offsets = to_bytes_and_offsets(shard["data"].combine_chunks())
    row_indices = np.arange(len(shard))
    # Terminate each segment with a unique sentinel so that no match extends into the next segment.
    symbols = np.insert(data.astype(np.int64), offsets[1:], 256 + row_indices)
    segment_starts = offsets[:-1] + row_indices
    is_duplicate = (
        suffixes.repeat_lengths(symbols, suffixes.induced_sort(symbols)) >= window
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(segment_starts, run_starts, "right") - 1
    runs = {name: shard[name].to_numpy()[segment_indices] for name in TEXT_KEY_COLUMNS}
    runs |= {
        "start": shard["start"].to_numpy()[segment_indices]
        + run_starts
        - segment_starts[segment_indices],
        "windows": run_ends - run_starts,
    }
    in_unique_segment = shard["copies"].to_numpy()[segment_indices] == 1
    return {name: values[in_unique_segment] for name, values in runs.items()}


def _count_shared_words(docs: DataFrame, window: int) -> DataFrame:
    """Count each text's words in windows that also occur in another row, as ``n_shared_words``. Omits texts with none."""
    # The segments are materialized immediately, so the generated row ids stay stable across reads.
    texts = docs.select(
        "text", monotonically_increasing_id().alias("holder")
    ).withColumns(text_key())
    with scratch(docs.sparkSession, "shared-words") as materialize_temp:
        segments = materialize_temp(
            map_batches(
                texts,
                functools.partial(_split_into_word_segments, window=window),
                _WORD_SEGMENTS_SCHEMA,
            )
        )
        runs = functools.reduce(
            DataFrame.union, _find_shared_runs(segments, materialize_temp)
        ).distinct()
        end_delta_expr = f"start + windows - lag(start + windows) OVER (PARTITION BY {', '.join(TEXT_KEY_COLUMNS)} ORDER BY start)"
        run_word_counts = runs.selectExpr(
            *TEXT_KEY_COLUMNS,
            f"least({end_delta_expr}, windows + {window - 1}) AS words",
        )
        per_text = run_word_counts.groupBy(*TEXT_KEY_COLUMNS).agg(
            *aliased_columns(n_shared_words="sum(words)")
        )
        return materialize(materialize_temp(per_text), "shared-word-counts")


def _find_shared_runs(
    segments: DataFrame, materialize_temp: Materializer
) -> Iterator[DataFrame]:
    """Yield runs of windows that cover exactly the shared words, once for each copy of a text.

    Segments are sharded by anchor and compared within each shard. Those of a hot anchor, one that would overflow a
    shard, are grouped by window instead. Hot anchors are detected by sampling, which only controls partitioning and
    does not affect the result.
    """
    hot_threshold = min(_SHARD_SEGMENTS, get_hot_key_threshold(segments.sparkSession))
    fraction = min(1.0, _SAMPLED_SEGMENTS / hot_threshold)
    sample_counts = (
        segments.select("anchor").sample(fraction, seed=0).groupBy("anchor").count()
    )
    hot_anchors = materialize_temp(
        sample_counts.filter(f"count > {hot_threshold * fraction}").select("anchor")
    )

    num_shards = segments.count() // _SHARD_SEGMENTS + 1
    sharded = segments.join(hot_anchors, "anchor", "anti").selectExpr(
        "*", f"pmod(xxhash64(anchor), {num_shards}) AS shard"
    )
    for slice_index in range(min(num_shards, _SLICES)):
        yield materialize_temp(
            map_groups(
                sharded.filter(f"shard % {_SLICES} = {slice_index}"),
                ["shard"],
                _find_shared_runs_in_shard,
                _RUNS_SCHEMA,
            )
        )

    if not hot_anchors.isEmpty():
        hot_segments = materialize_temp(segments.join(hot_anchors, "anchor", "semi"))
        digests_expr = "transform(sequence(0, windows - 1), step -> substring(digests, 8 * step + 1, 8))"
        windows = hot_segments.selectExpr(
            *TEXT_KEY_COLUMNS,
            "holder",
            "start",
            "anchor",
            f"posexplode({digests_expr}) AS (step, digest)",
        )
        shared_flags = windows.groupBy("anchor", "digest").agg(
            *aliased_columns(is_shared="min(holder) != max(holder)")
        )
        matches = spread_join(
            windows,
            shared_flags.filter("is_shared").hint("merge"),
            ["anchor", "digest"],
        )
        yield matches.selectExpr(
            *TEXT_KEY_COLUMNS, "start + step AS start", "1 AS windows"
        )


def _split_into_word_segments(texts: pa.RecordBatch, window: int) -> Columns:
    """Split texts into word segments, each with an eight-byte hash per window in ``digests``."""
    words = split_words(texts["text"])
    spread = math.ceil(window * 3 / 4)
    word_hashes = hash_strings(words.vocabulary).view(np.int64)[words.ids]
    anchors = np.zeros_like(word_hashes)
    digests = np.zeros_like(word_hashes)
    for block_start in range(0, len(word_hashes) - window + 1, _BLOCK_SIZE):
        block = word_hashes[block_start : block_start + _BLOCK_SIZE + window - 1]
        output_slice = slice(block_start, block_start + len(block) - window + 1)
        anchors[output_slice], digests[output_slice] = (
            _compute_minimizers(block, window, spread)[0],
            _compute_minimizers(block, window, 1)[0],
        )

    window_counts = np.maximum(words.counts - window + 1, 0)
    valid_positions = concat_ranges(counts_to_offsets(words.counts)[:-1], window_counts)
    text_indices = parent_indices(window_counts)
    anchors = anchors[valid_positions]
    digests = digests[valid_positions]
    run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(text_indices))
    # Only periodic text has the same anchor for more than ``spread`` consecutive windows.
    segments_per_run = -(-np.diff(run_starts, append=len(anchors)) // spread)
    starts = np.repeat(run_starts, segments_per_run) + spread * concat_ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    offsets = np.append(starts, len(digests))
    return {
        name: texts[name].to_numpy()[text_indices[starts]]
        for name in (*TEXT_KEY_COLUMNS, "holder")
    } | {
        "start": starts - counts_to_offsets(window_counts)[text_indices[starts]],
        "windows": np.diff(offsets),
        "anchor": anchors[starts],
        "digests": to_binary_array(digests, offsets * digests.itemsize),
    }


def _find_shared_runs_in_shard(shard: pa.Table) -> Columns:
    """Return each segment's run from its first to its last window shared with another row. The two always overlap."""
    digests = to_bytes_and_offsets(shard["digests"].combine_chunks())[0].view(np.int64)
    window_counts = shard["windows"].to_numpy()
    segment_indices = parent_indices(window_counts)
    order = np.argsort(digests)
    anchors, row_ids = (
        shard[name].to_numpy()[segment_indices[order]] for name in ("anchor", "holder")
    )
    is_group_start = run_start_mask(digests[order]) | run_start_mask(anchors)
    group_ids = np.cumsum(is_group_start)
    shared_windows = np.sort(
        order[np.isin(group_ids, group_ids[run_start_mask(row_ids) & ~is_group_start])]
    )

    is_first = run_start_mask(segment_indices[shared_windows])
    first = shared_windows[is_first]
    last = shared_windows[np.roll(is_first, -1)]
    runs = {
        name: shard[name].to_numpy()[segment_indices[first]]
        for name in (*TEXT_KEY_COLUMNS, "start")
    }
    return runs | {
        "start": runs["start"]
        + first
        - counts_to_offsets(window_counts)[segment_indices[first]],
        "windows": last - first + 1,
    }


def _split_texts(
    texts: pa.Array, run_boundaries: pa.StructArray, window: int
) -> Iterator[tuple[list[list[int]], list[bytes]]]:
    """For each text, yield the spans to remove and the byte strings that remain around them."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for text, positions in zip(
        encoded.to_pylist(), run_boundaries.flatten()[0].to_pylist()
    ):
        # Start with all windows, then toggle at each run boundary to exclude the unique ones.
        boundaries = {0, len(text) - window + 1} if len(text) >= window else set()
        for position in positions or ():
            boundaries ^= {position}
        boundaries, spans = sorted(boundaries), []
        for run_start, run_end in zip(boundaries[::2], boundaries[1::2]):
            start = spans.pop()[0] if spans and run_start <= spans[-1][1] else run_start
            spans.append([start, run_end + window - 1])
        adjacent_spans = pairwise([[0, 0], *spans, [len(text), len(text)]])
        yield spans, [
            text[prev_span[1] : next_span[0]] for prev_span, next_span in adjacent_spans
        ]


def _remove_spans_batch(texts: pa.Array, edges: pa.StructArray, window: int) -> Columns:
    removed_spans, cleaned_texts = [], []
    for spans, parts in _split_texts(texts, edges, window):
        removed_spans.append(list(map(tuple, spans)))
        cleaned_texts.append(b"".join(parts))
    byte_counts = np.diff(to_bytes_and_offsets(texts)[1])
    return {
        "n_bytes": byte_counts,
        "n_removed": byte_counts - np.fromiter(map(len, cleaned_texts), np.int64),
        "n_spans": list(map(len, removed_spans)),
        "removed": removed_spans,
        "kept": cleaned_texts,
    }


def _strip_spans_batch(texts: pa.Array, edges: pa.StructArray, window: int) -> Columns:
    cleaned_texts = [
        "".join(part.decode(errors="ignore") for part in parts)
        for _, parts in _split_texts(texts, edges, window)
    ]
    return {"text": pa.array(cleaned_texts, pa.string(), mask=texts.is_null())}
