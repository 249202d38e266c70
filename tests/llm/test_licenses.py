"""Test license detection against a brute-force phrase search and on modified notices."""

import re

import pytest

from hingeline.llm.license_templates import NOTICES, PHRASES, TEMPLATES, Template
from hingeline.llm.licenses import find_licenses
from hingeline.llm.queries import license_findings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_texts,
    write_documents,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_findings(text):
    words = split_words(text)
    matches = [
        (position, phrase.label)
        for phrase, phrase_words in (
            (phrase, split_words(phrase.text)) for phrase in PHRASES
        )
        for position in range(len(words))
        if words[position : position + len(phrase_words)] == phrase_words
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_report_finds_every_phrase_occurrence(spark, small_data, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_texts(small_data).values(),
        "CC-BY-NC " * 500,
        "cc by cc by nc nc",
    ]
    texts += [
        "Under_the\nMIT license; Apache License, Version 2.0",
        "under the mit licenseé",
    ]
    texts += [
        "under the mit, the mit license",
        "apache license version 20",
        "cc by",
        "nc",
    ]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    findings = collect_by_id(license_findings(spark, data_dir))
    for doc_id, text in enumerate(texts):
        *phrase_stats, labels, score = findings[doc_id]
        assert tuple(phrase_stats) == reference_findings(text)
        assert set(phrase_stats[-1].split(",")) - {""} <= set(labels.split(","))
        assert score == (1 if labels else 0)
        assert ("gpl-3" in labels) == (
            "General Public License, version 3" in (text or "")
        )


def test_each_notice_matches_only_its_own_license(spark):
    texts = [
        f"{make_random_text(1, 7)} {notice.text.upper()} {make_random_text(2, 9)}"
        for notice in NOTICES
    ]
    matches = find_licenses(make_documents_df(spark, enumerate(texts))).collect()
    assert {(m.doc_id, m.label) for m in matches} == {
        (i, n.label) for i, n in enumerate(NOTICES)
    }
    for match in (m for m in matches if TEMPLATES[m.template] == NOTICES[m.doc_id]):
        n_words = len(split_words(NOTICES[match.doc_id].text))
        assert (match.first_word, match.end_word, match.score) == (7, 7 + n_words, 1)


def test_merges_nearby_diagonals_and_verifies_spans(spark):
    words = make_random_text("terms", 40).split()
    lightly_edited = [
        *words[:10],
        "Some",
        "Name",
        *words[10:20],
        *words[23:31],
        "x",
        *words[31:],
    ]
    heavily_edited = [
        word if position % 7 < 5 else "x" for position, word in enumerate(words)
    ]
    texts = [
        " ".join(variant)
        for variant in (
            lightly_edited,
            heavily_edited,
            words[:18],
            words[::-1],
            words + words,
        )
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    matches = find_licenses(
        make_documents_df(spark, rows), [Template("own", " ".join(words))]
    )
    assert sorted(matches.drop("template", "label").collect()) == [
        (0, 0, 40, 37 / 40),
        (4, 0, 40, 1),
        (4, 40, 80, 1),
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(make_documents_df(spark, []), [Template("mit", "mit license")])
