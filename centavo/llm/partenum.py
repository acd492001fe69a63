"""Sets of word shingles, and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from centavo.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    mix64,
    run_start_mask,
)
from centavo.llm.text import hash_strings, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# With wider bands fewer sets fall into two bands, but a band's smaller sets get more signatures than they need.
_BAND_RATIO = 1.5
_MAX_SET_SIZE = 1 << 31


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct ``width``-word shingles, and the shingle count per text.

    Only ASCII letters are lowercased. A text shorter than ``width`` words yields a single shingle of all its words,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short one still forms a complete shingle.
    offsets = counts_to_offsets(words.counts + width)
    word_hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(offsets[:-1], words.counts)] = hash_strings(
        words.vocabulary
    )[words.ids]
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER
            + word_hashes[shift : shift + len(window_hashes)]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(window_hashes[concat_ranges(offsets[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], segment_sums(is_first, counts)


@dataclass(frozen=True)
class Signatures:
    """Flattened signatures: set ``i`` has ``counts[i]`` of the ``values``; ``is_blank`` marks those with no elements."""

    values: np.ndarray
    is_blank: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which sets with a Jaccard similarity of at least ``percent`` / 100 share several signatures.

    Sets are banded by size, and a pair is compared in the larger set's band. Each set therefore gets signatures for
    its own band and, if a match could fall there, for the next one. Similar sets in a band have a bounded Hamming
    distance. The element domain is partitioned into more than half that many groups, so some group contains at most
    one difference. Each group is split into ``parts``, and a signature hashes a set's elements in all parts but one.

    Using ``slack`` times the minimum number of groups makes similar sets share many signatures, so a common phrase
    alone does not produce a candidate pair.
    """

    percent: int = 80
    parts: int = 3
    slack: float = 1.25

    def __post_init__(self):
        if not (1 <= self.percent <= 100 and self.parts >= 2 and self.slack >= 1):
            raise ValueError(
                f"percent must be from 1 to 100, parts at least 2 and slack at least 1: {self}"
            )

    def sign(
        self, elements: np.ndarray, sizes: np.ndarray, use_next_band: bool
    ) -> Signatures:
        """Compute signatures for sets of uniformly distributed 64-bit elements. Sets ineligible for the band get none."""
        bands = self._band(sizes) + use_next_band
        counts = (
            self._groups[bands]
            * self.parts
            * (self.reaches_up(sizes) if use_next_band else sizes > 0)
        )
        elements = elements[np.repeat(counts > 0, sizes)]
        set_indices = parent_indices(sizes * (counts > 0))
        offsets = counts_to_offsets(counts)
        part_indices = offsets[set_indices] + (
            (elements >> 34).view(np.int64) * counts[set_indices] >> 30
        )

        part_sums = np.zeros((offsets[-1] // self.parts, self.parts), np.uint64)
        np.add.at(part_sums.reshape(-1), part_indices, elements)
        content_hashes = (part_sums.sum(axis=1, keepdims=True) - part_sums).reshape(-1)
        position_hashes = mix64(concat_ranges(bands << 40, counts).view(np.uint64))
        return Signatures(
            (content_hashes + position_hashes).view(np.int64),
            content_hashes == 0,
            counts,
        )

    def reaches_up(self, sizes: np.ndarray) -> np.ndarray:
        """Return whether each set could have a match in the next band."""
        return self._band(sizes * 100 // self.percent) > self._band(sizes)

    def shared_at_least(self, sizes: np.ndarray, use_next_band: bool) -> np.ndarray:
        """Return the minimum number of signatures each set shares with any match in the band; always at least 1.

        A group with no differences contributes at least two shared signatures; a group with one contributes one.
        """
        bands = self._band(sizes) + use_next_band
        max_match_sizes = np.minimum(self._tops[bands], sizes * 100 // self.percent)
        return 2 * self._groups[bands] - self._differences(sizes + max_match_sizes)

    def _differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance (symmetric difference size) between two similar sets."""
        return combined_sizes * (100 - self.percent) // (100 + self.percent)

    def _band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._tops, sizes)

    @cached_property
    def _tops(self) -> np.ndarray:
        """The maximum set size in each band."""
        upper_bounds = [0, 1]
        while upper_bounds[-2] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    int(upper_bounds[-1] * _BAND_RATIO),
                    upper_bounds[-1] * 100 // self.percent,
                )
                + 1
            )
        return np.array(upper_bounds)

    @cached_property
    def _groups(self) -> np.ndarray:
        return np.ceil(self.slack * (self._differences(2 * self._tops) + 1) / 2).astype(
            np.int64
        )
