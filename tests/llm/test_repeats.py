"""Test suffix arrays against a naive sort and repeat detection against exhaustive window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hingeline.llm.arrays import unpack_binary
from hingeline.llm.queries import repeated_passages
from hingeline.llm.repeats import find_repeats, remove_repeats
from hingeline.llm.suffix_array import shares_prefix, build_suffix_arrays
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_texts,
)


def reference_edits(texts, window):
    """Return the removed spans and remaining bytes for each document, computed by brute force."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [data[i : i + window] for i in range(len(data) - window + 1)]
        for doc_id, data in encoded.items()
    }
    counts = Counter(ngram for ngrams in windows.values() for ngram in ngrams)
    edits = {}
    for doc_id, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for start, ngram in enumerate(windows[doc_id]):
            if counts[ngram] > 1:
                removed[start : start + window] = True
        spans = [run.span() for run in re.finditer(b"\x01+", removed.tobytes())]
        edits[doc_id] = (spans, np.frombuffer(data, np.uint8)[~removed].tobytes())
    return edits


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes), max_size=5
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = unpack_binary(pa.array(texts, pa.binary()))
    suffixes = build_suffix_arrays(data, offsets)
    assert suffixes.tolist() == [
        start + position
        for start, text in zip(offsets, texts)
        for _, position in sorted(
            (text[position:], position) for position in range(len(text))
        )
    ]
    prefixes = [data[suffix : suffix + 3].tobytes() for suffix in suffixes]
    expected = [
        len(curr) == 3 and curr == prev
        for prev, curr in zip([None, *prefixes], prefixes)
    ]
    assert shares_prefix(data, suffixes, 3).tolist() == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_find_repeats_matches_reference_with_skewed_anchors(spark, part_bytes):
    passage = make_random_text("passage", 12)
    half = make_random_text("half", 9)[:30]
    bits = "".join(random.Random(0).choices(["0" * 7, "0" * 6 + "1"], k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 40),
        make_random_text(1, 40),
        bits,
        "q" * 40,
        "z" * 41,
    ]
    texts += [
        f"{make_random_text(seed, 3)} {passage}{make_random_text(-seed, 3)}"
        for seed in range(30)
    ]
    texts += [
        f"{make_random_text(99, 8)} | {make_random_text(99, 8)}",
        half,
        half[::-1],
        half + half[::-1],
    ]
    edits = reference_edits(dict(enumerate(texts)), 40)
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "q" * 40)]
    actual = collect_by_id(
        find_repeats(make_documents_df(spark, rows), window=40, part_bytes=part_bytes)
    )
    assert actual == {doc_id: edit for doc_id, edit in edits.items() if edit[0]}


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(
    spark, small_batches
):
    shared = make_random_text(0, 20)
    docs_df = make_documents_df(
        spark, enumerate([f"1{shared}ä2", f"3{shared}ö4", None, "short"])
    )
    cleaned_df = remove_repeats(docs_df, window=16)
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        "12",
        "34",
        None,
        "short",
    ]
    assert collect_by_id(cleaned_df.drop("text")) == collect_by_id(docs_df.drop("text"))


def test_repeated_passages_report_matches_reference(spark, small_data):
    texts, expected = read_texts(small_data), {}
    for doc_id, (spans, cleaned) in reference_edits(texts, 400).items():
        size = len(texts[doc_id].encode())
        expected[doc_id] = (
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
    assert collect_by_id(repeated_passages(spark, small_data)) == expected
