"""Test the radix trie and exact deduplication against dictionary-based and SQL references."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from hingeline.llm import exact_duplicates as module
from hingeline.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from hingeline.llm.queries import exact_duplicate_documents
from hingeline.llm.queries_sql import EXACT_DUPLICATES_SQL
from hingeline.llm.radix_trie import RadixTrie
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

KEYS = st.text("ab", max_size=5).map(str.encode)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2 + ["hot"] * 60 + ["Hot", "hot ", "hop", "ho"]),
    (-(2**63), "hop"),
    (2**63 - 1, "hop"),
    (500, "twice"),
    (500, "twice"),
    (None, "twice"),
    (None, "nameless"),
]


@given(st.lists(st.tuples(KEYS, st.integers())), KEYS)
def test_trie_spills_exactly_the_keys_that_diverge_from_prefix(entries, prefix):
    trie = RadixTrie()
    for key, doc_id in entries:
        trie.insert(key, doc_id)
    spilled = dict(trie.spill(prefix))
    remaining = dict(trie.drain())
    assert set(remaining) == {
        key for key, _ in entries if prefix.startswith(key[: len(prefix)])
    }
    assert {
        key: terminal.count for key, terminal in (spilled | remaining).items()
    } == Counter(key for key, _ in entries)
    for key, terminal in (spilled | remaining).items():
        assert terminal.smallest == min(
            doc_id for entry_key, doc_id in entries if entry_key == key
        )


@pytest.mark.parametrize(
    ("keep", "colliding"), [("smallest", False), ("largest", True)]
)
def test_groups_are_exact_under_spills_and_hash_collisions(
    spark, monkeypatch, small_batches, keep, colliding
):
    if colliding:
        monkeypatch.setattr(module, "content_hash", lambda text: xxhash64(text) % 2)
    expected = Counter()
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        canonical_id = {"smallest": min, "largest": max}[keep](
            set(group_ids) - {None}, default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected[
            doc_id,
            canonical_id,
            len(group_ids),
            doc_id == canonical_id is not None,
            digest,
        ] += 1
    actual = exact_duplicates(make_documents_df(spark, ROWS), keep=keep, trie_bytes=0)
    assert Counter(map(tuple, actual.collect())) == expected


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_rows = drop_exact_duplicates(docs).collect()
    assert set(deduplicated_rows) <= set(docs.collect())
    texts = {text or "" for doc_id, text in ROWS if doc_id is not None}
    assert sorted(row.text or "" for row in deduplicated_rows) == sorted(texts)


def test_report_matches_reference_sql(spark, medium_data):
    expected = run_sql(EXACT_DUPLICATES_SQL, medium_data)
    assert_same_rows(exact_duplicate_documents(spark, medium_data), expected)
