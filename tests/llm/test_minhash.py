"""Test min-max hashing, connected components and near duplicates against brute-force references."""

import itertools
import random

import numpy as np
import pytest

from hingeline.llm.components import connected_components, local_components
from hingeline.llm.minhash import MinMaxHash, find_near_duplicates
from hingeline.llm.queries import near_duplicate_documents
from hingeline.llm.queries_sql import SHINGLE_COMPONENTS_SQL
from hingeline.sources.tables import create_local_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    find_connected_components,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return {
        node: (len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    }


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_min_max_hash_estimate_is_unbiased_with_reduced_variance():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 4))
    flattened_sets = np.concatenate([hashes[:, :3], hashes[:, 1:]], axis=1).ravel()
    signatures = MinMaxHash().signatures(
        flattened_sets, np.arange(0, len(flattened_sets) + 1, 3)
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert signatures.shape[1] == 2 * MinMaxHash().n_permutations
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.25 / signatures.shape[1]


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(path),
        *((99, spoke) for spoke in range(50, 70)),
        (7, 7),
        (99, 50),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert dict(actual.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
    assert dict(zip(*local_components(*np.array(edges).T))) == expected


@pytest.mark.parametrize("tile_docs", [1000, 8])
def test_clusters_match_reference_for_borderline_duplicates_and_shared_passages(
    spark, tile_docs
):
    words = make_random_text("nine", 9).split()
    passage = make_random_text("passage", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords\n",
        "ÉTÉ",
        "été",
        "two words more",
    ]
    texts += [" ".join(words[:7]), " ".join(words[:8]), " ".join(words[1:])]
    texts += [
        apply_random_edits(make_random_text("base", 60), seed, 2) for seed in range(120)
    ]
    texts += [
        f"{passage} {make_random_text(seed, 2 + seed % 20)}" for seed in range(60)
    ]
    random.Random(0).shuffle(texts)
    docs = make_documents_df(
        spark, [*enumerate(texts), (3, texts[3]), (None, "nameless")]
    )
    assert collect_by_id(
        find_near_duplicates(docs, tile_docs=tile_docs)
    ) == reference_clusters(texts)


def test_report_matches_reference_sql(spark, medium_data):
    expected = run_sql(SHINGLE_COMPONENTS_SQL, medium_data)
    assert_same_rows(near_duplicate_documents(spark, medium_data), expected)
