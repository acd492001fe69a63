"""Text tokenization and hashing utilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from centavo.functions.sql import temp_column_name
from centavo.operators.skew import spread_join

# Matches any character except ASCII whitespace. A word is a run of these characters.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
TEXT_KEY_COLUMNS = ["key_high", "key_low"]


def text_key(column_names: list[str] = TEXT_KEY_COLUMNS) -> dict[str, Column]:
    """Return two columns that form a 128-bit hash key of ``text``. Null and empty texts have the same key."""
    return {
        name: xxhash64(lit(seed), coalesce("text", lit("")))
        for seed, name in enumerate(column_names)
    }


def join_on_text_key(
    docs: DataFrame, text_attributes: DataFrame, struct_name: str
) -> DataFrame:
    """Left join ``text_attributes`` on ``TEXT_KEY_COLUMNS`` as the struct ``struct_name``, which is null if unmatched.

    Hot keys are salted to spread duplicates of a frequent text across tasks, even if they also share a ``doc_id``.
    """
    join_keys = [temp_column_name(column) for column in TEXT_KEY_COLUMNS]
    lookup = (
        text_attributes.select(
            *TEXT_KEY_COLUMNS, struct(*text_attributes.drop(*TEXT_KEY_COLUMNS).columns)
        )
        .toDF(*join_keys, struct_name)
        .hint("merge")
    )
    salt = "hash(doc_id, spark_partition_id())"
    return spread_join(
        docs.withColumns(text_key(join_keys)), lookup, join_keys, "left", salt=salt
    ).drop(*join_keys)


@dataclass(frozen=True)
class TokenizedBatch:
    """A dictionary-encoded batch of texts. The flat ``ids`` index ``vocabulary``; text ``i`` has ``counts[i]`` ids."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split each full text on ASCII whitespace. Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
