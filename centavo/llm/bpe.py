"""Byte-level BPE encoding and decoding, in which words that share a prefix share the work of encoding it.

Dropping the last token of an encoding leaves the encoding of the bytes before it. So an encoding is known once the
last token of each of its prefixes is, and those can be handed down a trie of the words.
"""

import functools
import json
import re
import struct
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from centavo.llm.arrays import to_bytes_and_offsets
from centavo.llm.chunks import ID_TYPE, ChunkEncoder
from centavo.llm.workers import Columns, with_batch_columns

# The bytes that a byte-level vocabulary writes as themselves; the others take the code points from 256 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the ``ids`` of each whole ``text``, as little-endian unsigned 32-bit integers, and their ``n_tokens``.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the tokenizers library, read where the job is
    submitted, and the ids are that library's. No special token is added, but one that is spelled out in a text gets
    its id. A null text has no tokens. Nothing is shuffled.
    """
    return _with_codec(
        docs, tokenizer_file, Codec.encode, "ids binary, n_tokens long", "text"
    )


def decode(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the text that ``ids`` stand for, as ``decoded``, special tokens included.

    Unknown ids are skipped, bytes that are not UTF-8 become U+FFFD, and null ids give the empty text.
    """
    return _with_codec(rows, tokenizer_file, Codec.decode, "decoded string", "ids")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encode`` and then ``decode`` in one pass, for checking that a corpus survives its tokenizer."""
    return _with_codec(
        docs,
        tokenizer_file,
        Codec.round_trip,
        "ids binary, n_tokens long, decoded string",
        "text",
    )


def _with_codec(
    rows: DataFrame, tokenizer_file: str, method: Callable, schema: str, column: str
) -> DataFrame:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Refuses an unsupported tokenizer before any job starts.
    _get_codec(definition)
    shared = rows.sparkSession.sparkContext.broadcast(definition)
    return with_batch_columns(
        rows, lambda values: method(_get_codec(shared.value), values), schema, column
    )


class BpeVocabulary:
    """A BPE vocabulary, arranged for finding the last token of a word's every prefix."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        size = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        # For each token, the rank of the merge that makes it and the two parts; bytes come before all merges.
        self._origin = [(-1, -1, -1)] * size
        reachable = {
            token: number for token, number in vocabulary.items() if len(token) == 1
        }
        for rank, (left, right) in enumerate(merges):
            token, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            is_early = any(
                len(part) > 1 and self._origin[vocabulary[part]][0] < 0
                for part in (left, right)
            )
            if is_early or self._origin[token][0] >= 0:
                raise ValueError(
                    "each token must come from one merge, listed after those that make its parts"
                )
            if left in reachable and right in reachable and self._stay_apart(*pair):
                reachable[left + right] = token
            self._rank_of_pair[pair], self._origin[token] = rank, (rank, *pair)

        # For every start of a token, the tokens that it ends with and their lengths, longest first.
        starts = {
            token[:end] for token in reachable for end in range(1, len(token) + 1)
        }
        sized = {token: (number, len(token)) for token, number in reachable.items()}
        self._endings = {
            start: tuple(
                sized[start[cut:]] for cut in range(len(start)) if start[cut:] in sized
            )
            for start in starts
        }

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Encode distinct words in one depth-first walk of their trie, finding each prefix's last token once."""
        endings = self._endings
        stay_apart = functools.cache(self._stay_apart)
        # For each prefix on the current path: its last token, that token's length, and the longest end of the prefix
        # that could still grow into a token.
        path = [(-1, 0, "")]
        encoded = {}
        pending = [(0, "", _build_trie(words))]
        while pending:
            depth, edge, node = pending.pop()
            del path[depth + 1 :]
            is_word, tail = isinstance(node, str), path[-1][2]
            for byte in node[depth:] if is_word else edge:
                depth, tail = depth + 1, tail + byte
                while tail not in endings:
                    tail = tail[1:]
                for token, length in endings[tail]:
                    if length == depth or stay_apart(path[-length][0], token):
                        break
                path.append((token, length, tail))
            if is_word:
                encoded[node] = _backtrack_token_ids(path)
            else:
                pending += [(depth, byte, child) for byte, child in node.items()]
        return encoded

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, side by side, encode as those two tokens.

        Their merges are undone latest first. They stay apart unless the two pieces that touch at some moment would
        have merged before the step just undone. Of equal merges, the one further left goes first.
        """
        undone = len(self._origin)
        while self._rank_of_pair.get((left, right), undone) >= undone:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, undone = left_end, left_rank
            elif right_rank >= 0:
                right, undone = right_start, right_rank + 1
            else:
                return True
        return False


def _build_trie(words: Iterable[str]) -> dict:
    """Nested dictionaries keyed by the next byte, or by "" at a word's end. A branch of one word is that word."""
    root = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth : depth + 1], word)) is not word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1 : depth + 2]: child}
            node, depth = child, depth + 1
    return root


def _backtrack_token_ids(path: list[tuple[int, int, str]]) -> bytes:
    ids, end = [], len(path) - 1
    while end:
        token, length, _ = path[end]
        ids.append(token)
        end -= length
    return struct.pack(f"<{len(ids)}I", *reversed(ids))


class Codec:
    """Turns batches of texts into ids and back, by a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        _check_supported(settings)
        model = settings["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = BpeVocabulary(model["vocab"], merges)
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_added = re.compile(f"({longest_first or '(?!)'})").split
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._encoder = ChunkEncoder(self._encode_chunks, list(self._added))

        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        to_byte = dict(enumerate(unprintable, 256))
        spellings = {
            number: token.translate(to_byte).encode("latin-1")
            for token, number in model["vocab"].items()
        }
        spellings |= {number: token.encode() for token, number in self._added.items()}
        # One more, empty spelling stands for all unknown ids.
        self._spellings = pa.array(
            [spellings.get(n, b"") for n in range(max(spellings) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> Columns:
        ids = self._encoder(texts)
        return {
            "ids": ids,
            "n_tokens": pc.divide(pc.binary_length(ids), ID_TYPE.itemsize),
        }

    def decode(self, ids: pa.Array) -> Columns:
        packed, bounds = to_bytes_and_offsets(ids)
        if (bounds % ID_TYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        data, ends = to_bytes_and_offsets(
            self._spellings.take(
                np.minimum(packed.view(ID_TYPE), len(self._spellings) - 1)
            )
        )
        ends = ends[bounds // ID_TYPE.itemsize]
        return {
            "decoded": [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(ends, ends[1:])
            ]
        }

    def round_trip(self, texts: pa.Array) -> Columns:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["ids"])

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [self._split(chunk) for chunk in chunks]
        encoded = self._merges.encode_words(
            {word for words in split for word in words if isinstance(word, str)}
        )
        encoded |= {
            number: struct.pack("<I", number) for number in self._added.values()
        }
        return [b"".join(map(encoded.get, words)) for words in split]

    def _split(self, chunk: str) -> list[str | int]:
        """A chunk's words in the vocabulary's spelling of bytes, with the ids of added tokens between them."""
        words = []
        for place, part in enumerate(self._split_added(chunk)):
            words += (
                [self._added[part]]
                if place % 2
                else [word for word, _ in self._split_words(part)]
            )
        return words


@functools.lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """One codec per worker, so that what it remembers outlasts a task."""
    return Codec(definition)


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = (
        model["type"] == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(model.get, model_options))
        and settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in settings["added_tokens"]
        )
    )
    if not is_plain:
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )
