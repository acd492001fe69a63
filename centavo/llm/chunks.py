"""Batch tokenization that encodes each distinct word only once.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format used for training.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from centavo.llm.arrays import to_binary_array, to_bytes_and_offsets
from centavo.llm.text import hash_strings

ID_TYPE = np.dtype("<u4")

# Memory limit and hash table size for the chunk cache that each worker keeps between batches.
_MEMORY_BYTES = 32 << 20
_SLOTS = 1 << 22

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class ChunkEncoder:
    """Encodes texts chunk by chunk with the given function, keeping results in a bounded cache.

    Texts are split only where a word-level pre-tokenizer would also split them: before a space that follows a visible
    character, and between an ASCII letter or digit and a period or comma.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
        added_tokens: list[str],
    ):
        if len(_split_into_chunks(pa.array(added_tokens, pa.string()))[0]) > len(
            added_tokens
        ):
            raise ValueError("added tokens of more than one word are not supported")
        self._encode_chunks = encode_chunks
        # Arrow uses a fifth of the memory of a dict per entry. Empty slots point to entry 0, a sentinel.
        self._known = pa.record_batch({"chunk": [b""], "ids": [b""]})
        self._slots = np.zeros(_SLOTS, np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without truncation. Null text yields no tokens."""
        chunks, text_offsets = _split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._look_up(dict_array.dictionary.cast(pa.binary())).take(
                dict_array.indices
            )
        )
        return to_binary_array(ids, id_offsets[text_offsets])

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        slots = hash_strings(chunks) % _SLOTS
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(
            self._known["chunk"].take(cache_indices), chunks
        ).to_numpy(zero_copy_only=False)
        misses = chunks.filter(is_miss)
        ids = pa.array(
            self._encode_chunks(misses.cast(pa.string()).to_pylist()), pa.binary()
        )

        # Frequent words tend to appear early, so cached chunks are never evicted on a hash collision.
        if self._known.nbytes + misses.nbytes + ids.nbytes <= _MEMORY_BYTES:
            has_free_slot = self._slots[slots[is_miss]] == 0
            self._slots[slots[is_miss][has_free_slot]] = len(self._known) + np.arange(
                has_free_slot.sum()
            )
            self._known = pa.concat_batches(
                [
                    self._known,
                    pa.record_batch({"chunk": misses, "ids": ids}).filter(
                        has_free_slot
                    ),
                ]
            )
        return pc.replace_with_mask(
            self._known["ids"].take(cache_indices), is_miss, ids
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks and each text's offsets into that array."""
    data, text_offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)

    space_indices = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[space_indices - 1]
    is_boundary[space_indices] = np.where(
        prev_bytes < 0x80,
        prev_bytes > ord(" "),
        ~_MAY_BE_SPACE[data[space_indices - 2]],
    )
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_indices] = _IS_ALPHANUMERIC[data[punct_indices - 1]]
    is_boundary[text_offsets] = True

    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )
