"""Quality filters that reject repetitive texts, using a word-level suffix array to measure repetition."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from centavo.llm import suffixes
from centavo.llm.arrays import (
    to_bytes_and_offsets,
    parent_indices,
    segment_sums,
    run_start_mask,
)
from centavo.llm.text import split_words
from centavo.llm.workers import Columns, with_batch_columns

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_repeats long, repeat_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 10
    # Minimum length for a word sequence to count as a repeat.
    min_repeat_words: int = 5
    # Maximum percentage of a text's words, and of their characters, that repeats may cover.
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 20
    # Measured in words. Allows a quoted paragraph to repeat, but not a whole page.
    max_longest_repeat: int = 200


def assess_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute quality metrics over each full text and check them against ``thresholds``, without a shuffle.

    Adds ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier line; ``n_repeats``, the occurrences of maximal repeats not contained in a longer
    one; ``n_repeat_words`` and ``repeat_chars``, the size of their union; and ``longest_repeat``. ``base_failed`` is
    true if there are too few words or too many repeated words, and ``kept`` is true if all ``thresholds`` are met.

    Words are compared verbatim and case-sensitively. Repeats may overlap but never cross rows. A null or blank text
    gets 0 for every metric and is rejected.
    """
    with_metrics = with_batch_columns(
        docs,
        partial(_compute_metrics, min_repeat=thresholds.min_repeat_words),
        _METRICS_SCHEMA,
        "text",
    )
    base_failed = expr(
        f"n_words < {thresholds.min_words:d} OR 100 * n_repeat_words > {thresholds.max_repeat_word_percent:d} * n_words"
    )
    within_repeat_limits = expr(
        f"100 * repeat_chars <= {thresholds.max_repeat_char_percent:d} * word_chars"
        f" AND longest_repeat <= {thresholds.max_longest_repeat:d}"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_repeat_limits}
    )


def drop_repetitive(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their columns unchanged."""
    return (
        assess_quality(docs.select("text", struct("*").alias("row")), thresholds)
        .filter("kept")
        .select("row.*")
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words = split_words(texts)
    text_indices = parent_indices(words.counts)
    positions = np.arange(len(words.ids))
    # Give each text a disjoint symbol range so that one suffix array can cover the whole batch.
    symbols = text_indices * len(words.vocabulary) + words.ids
    repeat_lengths = suffixes.repeat_lengths(symbols, suffixes.doubling_sort(symbols))

    # A repeat that ends where the previous position's repeat ends is just a suffix of it.
    is_maximal = (repeat_lengths >= min_repeat) & run_start_mask(
        positions + repeat_lengths
    )
    in_repeat = (
        np.maximum.accumulate((positions + repeat_lengths) * is_maximal) > positions
    )
    longest_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeats, text_indices[is_maximal], repeat_lengths[is_maximal])

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    data, offsets = to_bytes_and_offsets(texts)
    encoded_texts = [
        data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths, words.counts),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": segment_sums(in_repeat, words.counts),
        "n_repeats": segment_sums(is_maximal, words.counts),
        "repeat_chars": segment_sums(word_lengths * in_repeat, words.counts),
        "longest_repeat": longest_repeats,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
