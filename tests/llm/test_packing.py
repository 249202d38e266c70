"""Test multiway differencing and sequence packing invariants."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hingeline.llm.differencing import partition_into_windows, pack_windows
from hingeline.llm.packing import pack_documents, build_padded_sequences
from hingeline.llm.queries import packed_pieces
from hingeline.llm.tokenizer import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_texts,
)


def reference_loads(lengths, n_windows):
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [load for load in partitions[0] if load]


def sequence_lengths(pieces, ids_by_doc, capacity):
    """Return sequence lengths, asserting that pieces cover each document once and leave no gaps."""
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_offsets[piece.doc_id] and piece.length > 0
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    assert max(sequence_offsets.values()) <= capacity
    return list(sequence_offsets.values())


def get_token_ids(piece, ids_by_doc):
    return np.array(
        ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
        TOKEN_ID_DTYPE,
    )


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 30, 80])
def test_sparse_partitioning_matches_dense_reference(n_windows):
    lengths = np.random.default_rng(n_windows).integers(1, 10**9, 60).tolist()
    loads = sorted(load for load, _ in partition_into_windows(lengths, n_windows))
    assert loads == reference_loads(lengths, n_windows)


def test_window_count_increases_when_load_exceeds_capacity():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(load for load, _ in partition_into_windows(lengths, 2)) == [14, 16]
    assert [
        len(pack_windows(lengths, capacity, max_padding=1)) for capacity in (16, 15)
    ] == [2, 3]


@pytest.mark.parametrize("length", [700, 1100, 2047, 3100])
def test_splits_items_to_limit_padding(length):
    windows = pack_windows([length] * 500, 2048, max_padding=0.01)
    assert 0.99 * 2048 * (len(windows) - 2) < 500 * length


@given(st.lists(st.integers(0, 100)), st.sampled_from([0, 0.1, 1]))
def test_packs_every_token_once_within_window_capacity(lengths, max_padding):
    windows = pack_windows(lengths, 32, max_padding)
    packed_positions = [
        (item, start + i)
        for window in windows
        for item, start, n in window
        for i in range(n)
    ]
    assert sorted(packed_positions) == [
        (item, i) for item, n in enumerate(lengths) for i in range(n)
    ]
    assert all(sum(piece.length for piece in window) <= 32 for window in windows)


def test_edge_case_documents_round_trip_through_packing(spark, encoder, library_ids):
    rows = list(
        enumerate(EDGE_CASE_TEXTS + [make_random_text(i % 9, i % 9) for i in range(90)])
    )
    ids_by_doc = {doc_id: library_ids(text) + [1] for doc_id, text in rows}
    docs = make_documents_df(spark, [*rows, rows[5], (None, "nameless")])
    packed_df, packed_reversed_df = (
        pack_documents(df, encoder, 1, 64, pool_bytes=30_000)
        for df in (docs, make_documents_df(spark, rows[::-1]))
    )
    pieces = packed_df.collect()
    sequence_lengths(pieces, ids_by_doc, 64)
    assert sorted(packed_reversed_df.collect()) == sorted(pieces)

    sequences = collect_by_id(build_padded_sequences(packed_df, pad_id=9, capacity=64))
    for piece in pieces:
        n_tokens, encoded = sequences[piece.sequence_id]
        token_ids = np.frombuffer(encoded, TOKEN_ID_DTYPE)
        assert np.array_equal(
            token_ids[piece.offset :][: piece.length], get_token_ids(piece, ids_by_doc)
        )
        assert token_ids[n_tokens:].tolist() == [9] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )


def test_report_packs_all_tokens_with_low_padding(spark, medium_data, library_ids):
    ids_by_doc = {
        doc_id: library_ids(text) + [1]
        for doc_id, text in read_texts(medium_data).items()
    }
    pieces = packed_pieces(spark, medium_data).collect()
    assert np.mean(sequence_lengths(pieces, ids_by_doc, 2048)) > 0.99 * 2048
    assert all(
        piece.ids_crc32 == zlib.crc32(get_token_ids(piece, ids_by_doc))
        for piece in pieces
    )
