"""Test each corpus pipeline stage, and every report on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from hingeline.llm import queries
from hingeline.sources.tables import read_table
from hingeline.sources.workspace import materialize
from tests.llm.corpora import make_random_text, write_documents
from tests.llm.test_packing import get_token_ids, sequence_lengths

REPORTS = [
    queries.language_predictions,
    queries.token_file_contents,
    queries.repeated_passages,
    queries.secret_findings,
    queries.packed_pieces,
    queries.license_findings,
    queries.byte_pair_round_trip,
    queries.near_duplicate_documents,
    queries.exact_duplicate_documents,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    clean_rows = [(doc_id, make_random_text(doc_id, 60), "xx") for doc_id in range(20)]
    # The password is a dummy test value.
    secret_template = (
        make_random_text("leak", 30) + ' password = "%s" ' + make_random_text("more", 5)
    )
    rows = [
        *clean_rows,
        clean_rows[4],
        (None, make_random_text("nameless", 9), "xx"),
        (20, make_random_text("long", 20_000), None),
    ]
    rows += [
        (30, None, "xx"),
        (31, "", None),
        (32, "12 + 3", "xx"),
        (33, "Ελληνικά", None),
    ]
    rows += [(40, clean_rows[0][1], "xx"), (41, clean_rows[1][1] + " bake", "xx")]
    rows.append((42, secret_template % "made2up4", "xx"))
    data_dir = write_documents(tmp_path, rows)

    docs = read_table(spark, data_dir, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        docs, ids_by_stage[name] = result, [row.doc_id for row in result.collect()]
    assert len(ids_by_stage["language_id"]) == len(rows) - 4
    assert sorted(ids_by_stage["exact_dedup"]) == [*range(1, 21), 40, 41, 42]
    assert sorted(ids_by_stage["minhash_near_dedup"]) == [*range(1, 21), 40, 42]

    texts = {
        doc_id: text
        for doc_id, text, _ in rows
        if doc_id in ids_by_stage["minhash_near_dedup"]
    }
    texts[42] = secret_template % "[SECRET]"
    assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == sorted(
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    )
    ids_by_doc = {doc_id: library_ids(text) + [1] for doc_id, text in texts.items()}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    sequence_lengths(pieces, ids_by_doc, 2048)
    assert all(
        piece.ids == get_token_ids(piece, ids_by_doc).tobytes() for piece in pieces
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 3, 4, None]),
        ("exact_dedup", [2, 4]),
        ("minhash_near_dedup", [1, 2, 3]),
        ("secret_scan", [1, 2, 3, 3, 4, None, None]),
        ("packing", [1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, name, kept_ids
):
    texts = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "same"),
        (None, "own"),
        (None, None),
    ]
    data_dir = write_documents(tmp_path, [(*row, None) for row in texts])
    docs = read_table(spark, data_dir, "documents")
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept_ids)
    assert name == "packing" or set(rows) <= set(docs.collect())


@pytest.mark.parametrize("report", [corpus_pipeline.run, *REPORTS])
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_documents(tmp_path, [])).collect() == []
