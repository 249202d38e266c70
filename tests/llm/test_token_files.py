"""Round-trip tests for directly addressable codes and token files."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hingeline.llm import addressable_codes
from hingeline.llm.queries import token_file_contents
from hingeline.llm.token_files import read_token_files, lookup_tokens, write_token_files
from hingeline.llm.tokenizer import TOKEN_ID_DTYPE
from hingeline.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_texts,
)


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)), st.integers(1, 70))
def test_codes_round_trip_and_support_random_access(base_values, repeats):
    values = np.array(base_values * repeats, np.uint32)
    encoded = addressable_codes.encode(values)
    positions = np.random.default_rng(0).permutation(len(values))
    assert np.array_equal(addressable_codes.decode(encoded), values)
    assert np.array_equal(
        addressable_codes.values_at(encoded, positions), values[positions]
    )


def test_skewed_values_compress_using_multiple_levels():
    values = (
        np.random.default_rng(0).zipf(1.5, 50_000).clip(max=50_000).astype(np.uint32)
    )
    assert len(addressable_codes.optimal_chunk_widths(values)) > 2
    assert addressable_codes.encode(values).nbytes < len(values)


def test_token_files_round_trip_in_id_order_and_support_random_access(
    spark, tmp_path, encoder, library_ids
):
    rows = [
        (None, "nameless"),
        (-7, "a"),
        (-7, "b"),
        (-7, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(2**60 + i, make_random_text(i, 30)) for i in range(40)]
    path = str(tmp_path / "a corpus")
    index_df = write_token_files(
        make_documents_df(spark, rows[::-1]),
        path,
        encoder,
        end_id=7,
        segment_text_bytes=1000,
    )
    assert index_df.count() > 10
    # Simulate an orphan file from a failed task attempt; the index does not reference it.
    (tmp_path / "a corpus" / "data" / "orphan.dac").write_bytes(b"half a file")

    stream, expected = [], []
    for doc_id, text in rows:
        ids = library_ids(text) + [7]
        expected.append(
            (doc_id, len(stream), len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        )
        stream += ids
    assert (
        list(map(tuple, read_token_files(spark, path).orderBy("start").collect()))
        == expected
    )

    expected_tokens = {
        pos: stream[pos] for pos in [*range(0, len(stream), 37), len(stream) - 1]
    }
    expected_tokens |= dict.fromkeys([None, -1, len(stream)])
    tokens_df = lookup_tokens(
        create_local_dataframe(spark, zip(expected_tokens), "position long"), path
    )
    assert dict(tokens_df.collect()) == expected_tokens
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), path, encoder, end_id=7)


def test_reading_truncated_file_raises(spark, tmp_path, encoder):
    write_token_files(
        make_documents_df(spark, [(1, "text")]), str(tmp_path / "corpus"), encoder, 0
    )
    (file,) = (tmp_path / "corpus" / "data").iterdir()
    file.write_bytes(file.read_bytes()[:-8])
    with pytest.raises(PythonException, match="no whole segment"):
        read_token_files(spark, str(tmp_path / "corpus")).collect()


def test_token_file_report_matches_reference_tokenizer(
    spark, small_data, library_ids, many_partitions
):
    start, expected = 0, {}
    for doc_id, text in sorted(read_texts(small_data).items()):
        ids = np.array(library_ids(text) + [0], TOKEN_ID_DTYPE)
        expected[doc_id] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert collect_by_id(token_file_contents(spark, small_data)) == expected
