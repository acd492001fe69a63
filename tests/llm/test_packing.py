import itertools
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from centavo.llm import packing, queries
from centavo.llm.chunks import tokenizer_path
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    pack_token_ids,
    generate_tokenizer_edge_cases,
    with_edge_case_rows,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, piece_index, piece_index * capacity, len(ids), pack_token_ids(ids))
        for (doc_id, _), encoding in zip(rows, encodings)
        for piece_index, ids in enumerate(
            itertools.batched([*encoding.ids, 0], capacity)
        )
    ]


def validate_and_group_sequences(packed_rows: list, capacity: int) -> list[list]:
    """Group pieces by sequence in offset order, asserting they are contiguous from 0 and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def brute_force_min_bins(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    candidates = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        brute_force_min_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    )
    loads = np.bincount(packing.best_fit_decreasing(lengths, capacity), lengths)
    volume_bound = math.ceil(lengths.sum() / capacity)
    assert (
        volume_bound
        <= packing.lower_bound(lengths, capacity)
        <= brute_force_min_bins(lengths.tolist(), capacity)
        <= len(loads)
    )
    assert loads.max() <= capacity


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([34] * 100, 50), ([51] * 100, 100), ([80] * 10 + [26] * 30, 20)],
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bins):
    assert packing.lower_bound(np.array(lengths), 100) == bins


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert packing.best_fit_decreasing(np.array([1, 4, 5, 7]), 10).tolist() == [
        1,
        1,
        1,
        0,
    ]


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark):
    rows = with_edge_case_rows(
        [*generate_tokenizer_edge_cases(1000), "a " * 31, "a " * 32]
    )
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, rows, ids=[1] * len(rows)),
        tokenizer_path(TOKENIZER_FILE),
        capacity=32,
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "'theirs' AS item", "'theirs' AS offset"), capacity=32
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in packed_rows if piece.item == "theirs"],
        reference_pieces(rows, 32),
    )
    expected = [
        (b"".join(piece.ids for piece in sequence),)
        for sequence in validate_and_group_sequences(packed_rows, 32)
    ]
    assert_same_rows(
        packing.assemble_sequences(packed_df).select("ids").collect(), expected
    )


def test_exchange_rounds_improve_suboptimal_partitions(spark):
    rng = random.Random(5)
    pieces_df = make_df(
        spark, [{"length": rng.randint(20, 70)} for _ in range(3000)], "length int"
    )
    baseline, exchanged = (
        packing.pack(pieces_df, 100, 60, exchanges).collect() for exchanges in (0, 3)
    )
    assert len(baseline) == len(exchanged) == 3000
    assert len(validate_and_group_sequences(exchanged, 100)) < len(
        validate_and_group_sequences(baseline, 100)
    )
    assert sum(piece.certified for piece in exchanged) > sum(
        piece.certified for piece in baseline
    )


def test_pack_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 8"):
        packing.pack(make_df(spark, [{"length": 9}], "length int"), capacity=8)


def test_query_packs_all_tokens_near_optimally(spark, data_dir):
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    expected_pieces = reference_pieces(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect(), 2048
    )
    assert_same_rows(
        [piece[:5] for piece in packed_rows],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces],
    )
    assert (
        len(validate_and_group_sequences(packed_rows, 2048))
        <= math.ceil(sum(piece.length for piece in packed_rows) / 2048) + 1
    )
