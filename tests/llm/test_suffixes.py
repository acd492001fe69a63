import os

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from centavo.llm import suffixes

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=80) | st.lists(
    st.integers(0, 300), max_size=30
)


def fibonacci_word(length: int) -> list[int]:
    """Return a Fibonacci word prefix, a worst case for the recursion depth of induced sorting."""
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize("sort", [suffixes.induced_sort, suffixes.doubling_sort])
@given(SYMBOL_LISTS)
@example([])
@example([7] * 500)
@example(fibonacci_word(1000))
def test_suffix_array_is_sorted_lexicographically(sort, symbols):
    assert sort(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(SYMBOL_LISTS)
@example(fibonacci_word(100))
def test_lcp_array_and_repeat_lengths_match_brute_force(symbols):
    def compute_lcp_length(first: int, second: int) -> int:
        return len(os.path.commonprefix([symbols[first:], symbols[second:]]))

    text = np.array(symbols, int)
    starts = range(len(symbols))
    suffix_array = suffixes.induced_sort(text)
    assert suffixes.permuted_lcp_array(text, suffix_array)[
        suffix_array[1:]
    ].tolist() == list(map(compute_lcp_length, suffix_array, suffix_array[1:]))
    expected_lengths = [
        max(
            (compute_lcp_length(start, other) for other in starts if other != start),
            default=0,
        )
        for start in starts
    ]
    assert suffixes.repeat_lengths(text, suffix_array).tolist() == expected_lengths
