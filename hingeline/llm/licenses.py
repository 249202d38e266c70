"""Detect license text in documents using n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to a positional index of the templates. A hit at
document word ``i`` and template word ``j`` votes for diagonal ``i - j``, the template's implied
start offset. Insertions and deletions shift later votes to nearby diagonals, so these are merged
into bands. Each band with enough votes gives a candidate span, which is verified against the
actual words so that hash collisions cannot cause false positives.
"""

from __future__ import annotations

import difflib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    posexplode,
    struct,
)

from hingeline.llm.arrays import byte_set, pack_lists, row_numbers
from hingeline.llm.checkpoints import checkpoint
from hingeline.llm.documents import (
    Columns,
    select_texts_by_id,
    map_batches,
    make_text_udf,
    slice_text_batches,
)
from hingeline.llm.license_templates import TEMPLATES, Template
from hingeline.llm.words import TokenizedTexts, split_lowercase_words, hash_ngrams
from hingeline.operators.distribution import broadcast_or_materialize

WORD_BYTES = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz") | (
    np.arange(256) >= 0x80
)
NGRAM_WORDS = 3
MAX_DIAGONAL_DRIFT = 8
MIN_VOTE_FRACTION = 0.4
MATCH_SCHEMA = "doc_id long, template int, label string, first_word long, end_word long, score double"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``template`` (index), ``label``, span and ``score``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. The
    span is the zero-based range ``[first_word, end_word)``. The score is the word-level
    ``SequenceMatcher`` ratio between the span and the template. Every occurrence of an exact
    template is reported. Where fuzzy matches mostly overlap, only the one with the best alignment
    is kept, with ties broken by template order.

    Null texts, empty texts and empty input produce no matches. Null and duplicate ids are handled
    by :func:`~hingeline.llm.documents.deduplicate_by_id`.
    """
    tokenized_templates = split_lowercase_words(
        pa.array([t.text for t in templates], pa.string()), WORD_BYTES
    )
    words_by_template = [
        _get_span_words(tokenized_templates, i, 0, None) for i in range(len(templates))
    ]
    if any(len(template_words) < NGRAM_WORDS for template_words in words_by_template):
        raise ValueError(f"a template has at least {NGRAM_WORDS} words")

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            doc_words = split_lowercase_words(batch["text"], WORD_BYTES)
            matches = []
            for row_idx, record in enumerate(batch.drop_columns("text").to_pylist()):
                doc_matches = []
                for span in record["bands"]:
                    span_words = _get_span_words(
                        doc_words, row_idx, span["first_word"], span["end_word"]
                    )
                    template = templates[span["template"]]
                    template_words = words_by_template[span["template"]]
                    score = difflib.SequenceMatcher(
                        None, template_words, span_words, autojunk=False
                    ).ratio()
                    if score >= (1.0 if template.exact else min_score):
                        doc_matches.append(
                            {**span, "label": template.label, "score": score}
                        )
                matches += [
                    {"doc_id": record["doc_id"], **match}
                    for match in _select_best_matches(doc_matches, templates)
                ]
            if matches:
                yield pa.RecordBatch.from_pylist(matches)

    texts = select_texts_by_id(docs, id_col, text_col)
    spans = _find_candidate_spans(
        texts, _build_ngram_index(docs.sparkSession, templates, tokenized_templates)
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("template", "first_word", "end_word")).alias("bands")
    )
    spans_by_doc = checkpoint(spans_by_doc, "license-bands")
    candidates = texts.join(
        broadcast_or_materialize(spans_by_doc.select("doc_id")), "doc_id", "semi"
    )
    return map_batches(
        candidates.join(spans_by_doc, "doc_id"), verify_candidates, MATCH_SCHEMA
    )


def count_words(text: Column | str) -> Column:
    """Count words using the same tokenisation as :func:`find_licenses`. Null text counts as 0."""

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(split_lowercase_words(texts, WORD_BYTES).offsets))

    return make_text_udf(count_batch, "long")(text)


def _build_ngram_index(
    spark: SparkSession, templates: Sequence[Template], words: TokenizedTexts
) -> DataFrame:
    """Index template n-grams with their position, vote threshold and maximum diagonal drift."""
    hashes, offsets = hash_ngrams(words, NGRAM_WORDS)
    template_indices = row_numbers(offsets)
    ngram_counts = np.diff(offsets)
    is_exact = np.array([template.exact for template in templates], bool)
    columns = {
        "gram": hashes,
        "template": template_indices,
        "place": np.arange(len(hashes)) - offsets[template_indices],
        "needed": np.where(is_exact, ngram_counts, MIN_VOTE_FRACTION * ngram_counts)[
            template_indices
        ],
        "drift": np.where(
            is_exact, 0, np.minimum(MAX_DIAGONAL_DRIFT, ngram_counts // 2)
        )[template_indices],
    }
    return broadcast_or_materialize(spark.createDataFrame(pa.table(columns)))


def _find_candidate_spans(texts: DataFrame, ngram_index: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return the spans that meet the vote threshold."""

    def hash_batch(text_batch: pa.Array) -> pa.Array:
        return pack_lists(
            *hash_ngrams(split_lowercase_words(text_batch, WORD_BYTES), NGRAM_WORDS)
        )

    hashes = make_text_udf(hash_batch, "array<long>")("text")
    hits = texts.select("doc_id", posexplode(hashes).alias("word", "gram")).join(
        ngram_index, "gram"
    )
    group_cols = ["doc_id", "template", "needed", "drift"]
    votes = hits.groupBy(*group_cols, expr("word - place AS diagonal")).agg(
        count("*").alias("votes"),
        F.min("word").alias("first"),
        F.max("word").alias("last"),
    )
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    bands = votes.withColumn(
        "band", count_if(is_new_band).over(diagonal_window)
    ).groupBy(*group_cols, "band")
    return bands.agg(
        F.sum("votes").alias("votes"),
        F.min("first").alias("first_word"),
        (F.max("last") + NGRAM_WORDS).alias("end_word"),
    ).where("votes >= needed")


def _get_span_words(
    words: TokenizedTexts, row_idx: int, start: int, end: int | None
) -> list[bytes]:
    codes = words.codes[words.offsets[row_idx] : words.offsets[row_idx + 1]]
    return words.distinct.take(codes[start:end]).to_pylist()


def _select_best_matches(
    matches: list[dict], templates: Sequence[Template]
) -> Iterator[dict]:
    """Drop fuzzy matches that mostly overlap better ones, keeping all exact-template matches.

    Related licenses share most of their text, so several templates can match the same span.
    """

    def rank_key(match: dict) -> tuple[float, int]:
        """Rank by estimated matching minus mismatching words, then by template order."""
        n_words = match["end_word"] - match["first_word"]
        return (2 * match["score"] - 1) * n_words, -match["template"]

    covered_positions: set[int] = set()
    for match in sorted(matches, key=rank_key, reverse=True):
        span = range(match["first_word"], match["end_word"])
        if templates[match["template"]].exact:
            yield match
        elif 2 * len(covered_positions.intersection(span)) <= len(span):
            covered_positions.update(span)
            yield match
