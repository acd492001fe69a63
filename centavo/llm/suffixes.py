"""Suffix array construction and repeated substring detection for arrays of non-negative integers."""

from itertools import chain

import numpy as np

from centavo.llm.arrays import run_start_mask

# Number of symbols compared per vectorised batch.
_COMPARISON_BATCH_SIZE = 1 << 20


def doubling_sort(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Suited to word tokens, where few ties remain after a pass or two."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    slots = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(slots):
        key_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffix_array[slots[key_order]]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start) + 1
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def induced_sort(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS (Nong, Zhang and Chan, 2009), in linear time regardless of repeat length."""
    return _sort_terminated_suffixes(np.append(symbols.astype(np.int64) + 1, 0))[1:]


def _sort_terminated_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    # A suffix is S-type (smaller than the next suffix) if its leading run of equal symbols precedes a larger symbol.
    diffs = np.diff(text)
    run_ends = np.flatnonzero(diffs)
    is_s_type = np.append(
        np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1)), True
    )
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # The symbol preceding each suffix if that position has the type being induced (L or S), else 0.
    prev_l_symbols, prev_s_symbols = (
        np.roll(text * type_mask, 1).tolist() for type_mask in (~is_s_type, is_s_type)
    )
    initial_order = _induced_sort(text, lms_positions, prev_l_symbols, prev_s_symbols)
    sorted_lms = initial_order[is_lms[initial_order]]

    # Name the LMS substrings, which span one leftmost S-type position through the next; equal ones are now adjacent.
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_indices]
    lcp = _common_prefix_lengths(text, sorted_lms[1:], sorted_lms[:-1], lengths[1:])
    lms_names = np.zeros(len(sorted_lms), np.int64)
    lms_names[lms_indices[1:]] = np.cumsum(
        (lcp < lengths[1:]) | (lengths[1:] != lengths[:-1])
    )
    if lms_names.max() + 1 < len(lms_names):
        sorted_lms = lms_positions[_sort_terminated_suffixes(lms_names)]
    return _induced_sort(text, sorted_lms, prev_l_symbols, prev_s_symbols)


def _induced_sort(
    text: np.ndarray,
    lms_positions: np.ndarray,
    prev_l_symbols: list[int],
    prev_s_symbols: list[int],
) -> np.ndarray:
    """Induce L-type suffixes from ``lms_positions`` in a forward pass, then S-type suffixes in a backward pass.

    Each symbol has one bucket per type, and a bucket may be appended to during iteration.
    """
    alphabet = range(text.max() + 1)
    l_buckets, s_buckets, lms_buckets = ([[] for _ in alphabet] for _ in range(3))
    for position, symbol in zip(lms_positions.tolist(), text[lms_positions].tolist()):
        lms_buckets[symbol].append(position)
    for suffix in chain.from_iterable(chain.from_iterable(zip(l_buckets, lms_buckets))):
        if symbol := prev_l_symbols[suffix]:
            l_buckets[symbol].append(suffix - 1)
    for bucket in l_buckets:
        bucket.reverse()
    descending_buckets = list(
        chain.from_iterable(zip(reversed(s_buckets), reversed(l_buckets)))
    )
    for suffix in chain.from_iterable(descending_buckets):
        if symbol := prev_s_symbols[suffix]:
            s_buckets[symbol].append(suffix - 1)
    s_buckets[0].append(len(text) - 1)
    return np.fromiter(chain.from_iterable(descending_buckets), np.int64, len(text))[
        ::-1
    ]


def permuted_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its suffix array predecessor, in text order.

    If a pair of suffixes is the previous pair without its first symbol, its LCP is one less than the previous value.
    Only the remaining, irreducible values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    text = np.append(symbols.astype(np.int64), -1)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (predecessors[1:] != predecessors[:-1] + 1) | (
        text[predecessors[:-1]] != symbols[:-1]
    )
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[positions] = positions + _common_prefix_lengths(
        text, positions, predecessors[positions], size - positions
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def repeat_lengths(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval containing the suffix: the larger of its LCPs with its two
    neighbours in ``suffix_array``.
    """
    lengths = permuted_lcp_array(symbols, suffix_array)
    lcp = lengths[suffix_array]
    lengths[suffix_array[:-1]] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, stop_lengths: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each suffix pair, stopping once at or past ``stop_lengths``. The last symbol must be unique."""
    lcp = (text[left] == text[right]).astype(np.int64)
    pending, width = np.flatnonzero(lcp), 1
    while len(pending):
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // len(pending)))
        offsets = lcp[pending] + np.arange(width)[:, None]
        is_match = text.take(left[pending] + offsets, mode="clip") == text.take(
            right[pending] + offsets, mode="clip"
        )
        num_matched = np.logical_and.accumulate(is_match).sum(axis=0)
        lcp[pending] += num_matched
        pending = pending[
            (num_matched == width) & (lcp[pending] < stop_lengths[pending])
        ]
    return lcp
