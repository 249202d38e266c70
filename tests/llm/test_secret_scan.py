"""Test the CRF against exhaustive enumeration, and the secret scanner's rules and held-out accuracy.

All credentials in this file are fake.
"""

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest

from hingeline.llm.crf import (
    FORBIDDEN_SCORE,
    INSIDE,
    OUTSIDE,
    LinearChainCRF,
    log_likelihood_gradient,
)
from hingeline.llm.queries import secret_findings
from hingeline.llm.secret_examples import generate_synthetic_examples
from hingeline.llm.secret_rules import find_rule_spans
from hingeline.llm.secret_scan import fit_secret_tagger, redact_secrets
from hingeline.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_texts,
    write_documents,
)

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
UNLISTED_TOKEN = "ghp_" + "Ma9De2Up7" * 4


def path_score(emissions, transitions, tags):
    tag_pairs = itertools.pairwise([OUTSIDE, *tags])
    return emissions[range(len(tags)), tags].sum() + sum(
        transitions[pair] for pair in tag_pairs
    )


def all_paths(length):
    return [list(tags) for tags in itertools.product(range(3), repeat=length)]


@pytest.fixture(scope="module")
def tagger(spark, small_data):
    return fit_secret_tagger(read_table(spark, small_data, "documents"))


@pytest.mark.parametrize("seed", range(10))
def test_decoding_returns_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    offsets = np.cumsum([0, 0, 1, 6, 5, 0, 6, 6, 2])
    transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
    emissions = 3 * rng.normal(size=(offsets[-1], 3)) + [2, 0, 0]
    actual = LinearChainCRF([], transitions).best_tags(emissions, offsets)
    for start, end in itertools.pairwise(np.unique(offsets)):
        paths = all_paths(end - start)
        scores = [
            path_score(emissions[start:end], transitions, tags)
            + transitions[tags[-1], OUTSIDE]
            for tags in paths
        ]
        assert actual[start:end].tolist() == paths[np.argmax(scores)]


def test_log_likelihood_gradient_matches_finite_differences():
    values = np.array([0, 1, 1, 0])
    tags = [0, 1, 2, 0]

    def log_likelihood(parameters):
        emissions = parameters[3:][values]
        transitions = parameters[:3]
        scores = [path_score(emissions, transitions, path) for path in all_paths(4)]
        return path_score(emissions, transitions, tags) - np.logaddexp.reduce(scores)

    weights = np.random.default_rng(0).normal(size=(5, 3))
    steps = 1e-6 * np.eye(15).reshape(15, 5, 3)
    expected = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in steps
    ]
    model = LinearChainCRF([weights[3:]], weights[:3])
    gradient = log_likelihood_gradient(
        model, [values[:, None]], np.array(tags)[:, None]
    )
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é API_Key\" = 'abcd+/.=", [("assign", 2, 22)]),
        ("password=short12 paßword=abcdefgh ſecret=abcdefgh token\t=abcdefgh", []),
        ("token: secret: abcdefghij", []),
        (f"token={HEX_SECRET}", [("assign", 0, 38), ("hex", 6, 38)]),
        (
            f"{HEX_SECRET[1:]} {HEX_SECRET.upper()} {AWS_ACCESS_KEY[:15]} {AWS_ACCESS_KEY[:16]}",
            [("access", 81, 97)],
        ),
    ],
)
def test_rules_match_leftmost_and_drop_short_values(text, expected):
    assert [span[:3] for span in find_rule_spans(text)] == expected


def test_tagger_has_high_precision_and_recall_on_held_out_secrets(tagger, medium_data):
    passages = [text[-300:] for text in read_texts(medium_data).values()][300:]
    examples = generate_synthetic_examples(passages, 1000, seed=1)
    tagged = tagger.tag(pa.array([example.text for example in examples]))
    predicted = {
        (row, *span[1:3]) for row, spans in enumerate(tagged) for span in spans
    }
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_no_false_positives_on_unseen_text_with_pii_and_noise(tagger, medium_data):
    clean_texts = [
        text for text in read_texts(medium_data).values() if not find_rule_spans(text)
    ]
    assert sum(map(bool, tagger.scan(pa.array(clean_texts)))) == 0


def test_redaction_replaces_only_secret_values(spark, tagger):
    expected = {
        f'Très bien. token = "{HEX_SECRET}" and so on': 'Très bien. token = "[SECRET]" and so on',
        f"{AWS_ACCESS_KEY} or 😀 {UNLISTED_TOKEN} it is": "[SECRET] or 😀 [SECRET] it is",
        'token = "[SECRET]"': 'token = "[SECRET]"',
        **{text: text for text in EDGE_CASE_TEXTS},
        "a" * 3000: "[SECRET]",
    }
    docs_df = make_documents_df(spark, enumerate(expected))
    assert (
        dict(docs_df.select("text", redact_secrets(tagger, "text")).collect())
        == expected
    )


def test_findings_report_includes_rule_and_crf_spans(spark, tmp_path):
    rows = [
        (
            1,
            f"ü token={HEX_SECRET} and {AWS_ACCESS_KEY} or {UNLISTED_TOKEN} then",
            None,
        ),
        (2, None, None),
    ]
    rule_spans = "assign:2:40,hex:8:40,access:45:65"
    assert collect_by_id(secret_findings(spark, write_documents(tmp_path, rows))) == {
        1: (
            1,
            1,
            1,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            f"{rule_spans},crf:69:109",
            1,
        ),
        2: (0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    }
