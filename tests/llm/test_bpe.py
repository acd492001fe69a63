import functools
import hashlib
import itertools
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from centavo.llm import bpe, chunks, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    pack_token_ids,
    generate_tokenizer_edge_cases,
    with_edge_case_rows,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


@functools.cache
def library() -> Tokenizer:
    return Tokenizer.from_file(chunks.tokenizer_path(TOKENIZER_FILE))


@functools.cache
def codec() -> bpe.Codec:
    return bpe.Codec(
        Path(chunks.tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.text()))
def test_encode_matches_reference_tokenizer(texts):
    result = codec().round_trip(pa.array(texts, pa.string()))
    assert result["ids"].to_pylist() == [
        pack_token_ids(reference_token_ids(text)) for text in texts
    ]
    assert result["decoded"] == texts


@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(ids):
    assert codec().decode(pa.array([pack_token_ids(ids)]))["decoded"] == [
        library().decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_encode_words_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        if "".join(pair := tuple(rng.choices(tokens[:8], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in itertools.product("ab", repeat=length)
    ]
    reference_model = models.BPE(vocabulary, merges)
    expected = {
        word: pack_token_ids([token.id for token in reference_model.tokenize(word)])
        for word in words
    }
    assert bpe.BpeVocabulary(vocabulary, merges).encode_words(words) == expected


@pytest.mark.parametrize(("bound", "value"), [("_MEMORY_BYTES", 2000), ("_SLOTS", 7)])
def test_full_cache_does_not_change_encoding(monkeypatch, bound, value):
    monkeypatch.setattr(chunks, bound, value)
    fresh_codec = codec.__wrapped__()
    for texts in itertools.batched(generate_tokenizer_edge_cases(300) * 2, 10):
        assert fresh_codec.encode(pa.array(texts))["ids"].to_pylist() == [
            pack_token_ids(reference_token_ids(text)) for text in texts
        ]


def test_edge_case_rows_round_trip(spark):
    rows = with_edge_case_rows([*generate_tokenizer_edge_cases(3000), "long" * 50_000])
    path = chunks.tokenizer_path(TOKENIZER_FILE)
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows, ids=[1] * len(rows)), path), path
    )
    expected = [
        (doc_id, pack_token_ids(ids := reference_token_ids(text)), len(ids), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(decoded_df.drop("text").collect(), expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []), chunks.tokenizer_path("word_bpe_49k.json")
        )


def test_round_trip_query_matches_reference_tokenizer(spark, data_dir):
    def compute_digests(text: str) -> tuple:
        ids = reference_token_ids(text)
        return (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row.doc_id, *compute_digests(row.text))
        for row in queries.read_documents(spark, data_dir).collect()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir).collect(), expected)
