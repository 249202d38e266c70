"""Detect and redact secrets using a conditional random field (CRF) tagger and regex rules.

The tagger is trained on a bounded number of examples and has a fixed size, well under a megabyte.
Scanning is a column function over whole texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from hingeline.llm.arrays import unpack_binary
from hingeline.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from hingeline.llm.documents import make_text_udf, to_valid_utf8
from hingeline.llm.secret_examples import (
    Example,
    generate_synthetic_examples,
    sample_passages,
)
from hingeline.llm.secret_features import template_sizes, token_features, tokenize
from hingeline.llm.secret_rules import COMBINED_PATTERN, Span, find_rule_spans

CRF_SPAN_KIND = "crf"
PLACEHOLDER = "[SECRET]"
VOCABULARY_SIZE = 512
SPANS_SCHEMA = "array<struct<kind string, start long, end long, value_start long>>"


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF model and its vocabulary."""

    model: LinearChainCRF
    words: Sequence[str]

    @classmethod
    def fit(cls, examples: Sequence[Example], seed: int = 0) -> SecretTagger:
        """Train on labelled examples. Any token that overlaps a span is tagged as part of it."""
        texts = pa.array([example.text for example in examples], pa.large_string())
        tokens = tokenize(texts)
        tags = np.full(len(tokens.codes), OUTSIDE)
        for (text, spans), text_start in zip(examples, unpack_binary(texts)[1]):
            for span in spans:
                start, end = (
                    text_start + len(text[:offset].encode()) for offset in span
                )
                first_token = tokens.ends.searchsorted(start, "right")
                span_tags = tags[first_token : tokens.starts.searchsorted(end)]
                span_tags[:1], span_tags[1:] = BEGIN, INSIDE
        if BEGIN not in tags:
            raise ValueError("no example has a marked secret")
        counts = tokens.lower_case().take(tokens.codes).value_counts()
        words = (
            counts.sort("descending", by="counts")[:VOCABULARY_SIZE]
            .field("values")
            .to_pylist()
        )
        features = list(token_features(texts, tokens, words))
        return cls(
            fit_crf(features, template_sizes(len(words)), tags, seed=seed), words
        )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans decoded from each text's highest-scoring tag sequence."""
        tokens = tokenize(texts)
        emissions = self.model.emissions(token_features(texts, tokens, self.words))
        tags = np.append(self.model.best_tags(emissions, tokens.offsets), OUTSIDE)
        starts = tokens.starts[np.flatnonzero(tags == BEGIN)]
        ends = tokens.ends[(tags[:-1] != OUTSIDE) & (tags[1:] != INSIDE)]

        data, offsets = unpack_binary(texts)
        rows = np.searchsorted(offsets, starts, "right") - 1
        positions = np.stack([offsets[rows], starts, ends])
        positions -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), positions)
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, start, end in zip(
            rows.tolist(), *(positions[1:] - positions[0]).tolist()
        ):
            spans[row].append(Span(CRF_SPAN_KIND, start, end, start))
        return spans

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's rule spans and any CRF spans they don't fully cover, sorted by start."""
        spans = self.tag(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, COMBINED_PATTERN)):
            text = texts[row].as_py()
            rule_spans, covered = find_rule_spans(text), np.zeros(len(text), bool)
            for span in rule_spans:
                covered[span.value_start : span.end] = True
            crf_spans = [
                span for span in spans[row] if not covered[span.start : span.end].all()
            ]
            spans[row] = sorted(rule_spans + crf_spans, key=lambda span: span.start)
        return spans


def fit_secret_tagger(
    docs: DataFrame, text_col: str = "text", n_examples: int = 6000, seed: int = 0
) -> SecretTagger:
    """Train a tagger for an unlabelled corpus on ``n_examples`` generated by ``secret_examples``.

    At most ``n_examples`` short passages are collected to the driver. If the table is empty, the
    tagger is trained on synthetic values only.
    """
    passages = sample_passages(docs, n_examples, text_col)
    return SecretTagger.fit(
        generate_synthetic_examples(passages, n_examples, seed), seed
    )


def find_secrets(tagger: SecretTagger, text: Column | str) -> Column:
    """Return each text's secret spans with ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, with ties ordered
    assign, access, hex, crf. Spans of different kinds may overlap. Null or empty text has no spans.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[span._asdict() for span in spans] for spans in tagger.scan(texts)]
        )

    return make_text_udf(scan, SPANS_SCHEMA)(to_valid_utf8(text))


def redact_secrets(
    tagger: SecretTagger, text: Column | str, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret value with ``placeholder``, merging overlapping or adjacent spans.

    Nulls and texts without secrets are returned unchanged.
    """

    def redact_text(original: str, spans: list[Span]) -> str:
        segments, position = [], 0
        for span in sorted(spans, key=lambda span: span.value_start):
            if span.value_start > position or not segments:
                segments.append(original[position : span.value_start])
            position = max(position, span.end)
        return placeholder.join([*segments, original[position:]])

    def redact(texts: pa.Array) -> pa.Array:
        results = zip(texts, tagger.scan(texts))
        return pa.array(
            [
                redact_text(doc.as_py(), spans) if spans else None
                for doc, spans in results
            ]
        )

    return coalesce(make_text_udf(redact, "string")(to_valid_utf8(text)), text)
