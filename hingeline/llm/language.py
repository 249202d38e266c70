"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its in-vocabulary n-grams, using the longest n-gram
length that has a match. The predicted language is the one with the highest mean score over all
words in the text (Jauhiainen et al., 2016).

A model is a table with columns ``lang``, ``n`` (the n-gram length; 0 for words), ``feature`` and
``log_frequency``.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length, struct, when

from hingeline.llm.arrays import (
    byte_set,
    lengths_to_offsets,
    ranges,
    row_numbers,
    substrings,
    unpack_binary,
)
from hingeline.llm.checkpoints import checkpoint
from hingeline.llm.documents import (
    Columns,
    map_batches,
    make_text_udf,
    to_valid_utf8,
    slice_text_batches,
)
from hingeline.llm.words import TokenizedTexts, split_words
from hingeline.operators.distribution import collect_if_small, broadcast_or_materialize

UNDETERMINED_LANGUAGE = "und"
WHOLE_WORD = 0
# Base-10 log frequency assigned to features missing from a language's profile.
UNSEEN_LOG_FREQUENCY = -7.0
# Longer words are stored only as n-grams. Together with the row limit, this caps the broadcast size.
MAX_WORD_BYTES = 64
MAX_MODEL_ROWS = 4_000_000

COUNTS_SCHEMA = "lang string, n int, feature string, count long"
PREDICTION_SCHEMA = "lang_pred string, score double, n_words long, n_known long"
ASCII_LETTERS = byte_set(string.ascii_letters.encode())


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_ngram_length: int = 5,
    max_features: int = 20_000,
) -> DataFrame:
    """Build the model table from the word and n-gram counts of all labelled documents.

    Frequencies are computed before pruning. For each language and n-gram length, the model keeps
    the most frequent features, up to ``max_features`` or an equal share of ``MAX_MODEL_ROWS``,
    whichever is smaller. Features with tied counts are kept or dropped together. Pruned words are
    scored by their n-grams. Rows with a null label or no letters are ignored, duplicate rows are
    all counted, and empty input produces an empty model.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = _extract_words(batch["text"])
            row_indices = row_numbers(words.offsets)
            yield _count_features(
                batch["lang"],
                row_indices,
                WHOLE_WORD,
                words.distinct,
                words.codes,
                None,
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, "feature"):
            for n in range(1, max_ngram_length + 1):
                ngrams, row_indices = _extract_ngrams(batch["feature"], n)
                ngrams = ngrams.dictionary_encode()
                weights = batch["count"].to_numpy()[row_indices]
                codes = ngrams.indices.to_numpy()
                yield _count_features(
                    batch["lang"], row_indices, n, ngrams.dictionary, codes, weights
                )

    def aggregate_counts(partial_counts: DataFrame) -> DataFrame:
        totals = partial_counts.groupBy("lang", "n", "feature").agg(
            F.sum("count").alias("count")
        )
        return checkpoint(totals, "language-counts")

    labelled_docs = docs.where(col(lang_col).isNotNull()).select(
        col(lang_col).cast("string").alias("lang"),
        to_valid_utf8(text_col).alias("text"),
    )
    word_counts = aggregate_counts(
        map_batches(labelled_docs, count_words, COUNTS_SCHEMA)
    )
    ngram_counts = aggregate_counts(
        map_batches(word_counts, count_ngrams, COUNTS_SCHEMA)
    )
    short_word_counts = word_counts.where(octet_length("feature") <= MAX_WORD_BYTES)
    n_groups = max(word_counts.select("lang").distinct().count(), 1) * (
        max_ngram_length + 1
    )
    return _select_top_features(
        short_word_counts.union(ngram_counts),
        min(max_features, MAX_MODEL_ROWS // n_groups),
    )


def identify_language(model: DataFrame, text: Column | str) -> Column:
    """Predict each text's language as a ``(lang_pred, score, n_words, n_known)`` struct.

    ``score`` ranges from 0 to 1. It is the top language's normalised per-word likelihood minus that
    of an empty-vocabulary baseline, so an unseen script scores 0. Ties are broken by language sort
    order. Null texts and texts without letters return ``und`` with score 0, as do all texts if the
    model is empty. ``n_known`` counts in-vocabulary words, which need no n-gram backoff.
    """
    model_table = collect_if_small(model, MAX_MODEL_ROWS)
    if model_table is None:
        raise ValueError(
            f"the model has over {MAX_MODEL_ROWS:,} rows; lower max_features"
        )
    languages = sorted(model_table["lang"].unique().to_pylist())
    broadcast_levels = model.sparkSession.sparkContext.broadcast(
        _backoff_levels(model_table, languages)
    )

    def predict_batch(texts: pa.Array) -> Columns:
        words = _extract_words(texts)
        row_indices = row_numbers(words.offsets)
        n_words = np.diff(words.offsets)
        # The last row stays 0 and serves as the empty-vocabulary baseline.
        mean_gains = np.zeros((len(languages) + 1, len(texts)))
        word_gains, in_vocab = _word_gains(
            words.distinct, broadcast_levels.value, len(languages)
        )
        for lang_idx, gains in enumerate(word_gains):
            mean_gains[lang_idx] = np.bincount(
                row_indices, gains[words.codes], len(texts)
            ) / n_words.clip(1)
        has_prediction = (n_words > 0) & bool(languages)
        predicted_indices = np.where(
            has_prediction, mean_gains.argmax(axis=0), len(languages)
        )
        likelihoods = 10 ** (mean_gains - mean_gains.max(axis=0))
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED_LANGUAGE]).take(
                predicted_indices
            ),
            "score": (1 - likelihoods[-1]) / likelihoods.sum(axis=0),
            "n_words": n_words,
            "n_known": np.bincount(
                row_indices[in_vocab[words.codes]], minlength=len(texts)
            ),
        }

    return make_text_udf(predict_batch, PREDICTION_SCHEMA)(to_valid_utf8(text))


def filter_by_language_confidence(
    docs: DataFrame,
    model: DataFrame,
    text_col: str = "text",
    min_score: float = 0.3,
    min_vocab_coverage: float = 0.5,
) -> DataFrame:
    """Keep rows whose text has letters and either a confident prediction or enough known words.

    A prediction is confident if it scores at least ``min_score``. The default accepts bilingual
    text but rejects unseen scripts. Closely related languages, such as regional variants, split
    the score, so a text also passes if its fraction of in-vocabulary words is at least
    ``min_vocab_coverage``. With an empty model, every text with letters passes. Rows are returned
    unchanged.
    """
    prediction = identify_language(model, col("row")[text_col])
    scored_docs = docs.select(struct("*").alias("row")).withColumn("found", prediction)
    score_threshold = 0.0 if model.isEmpty() else min_score
    n_words = col("found.n_words")
    is_confident = col("found.score") >= score_threshold
    has_vocab_coverage = col("found.n_known") >= min_vocab_coverage * n_words
    return scored_docs.where(
        (n_words > 0) & (is_confident | has_vocab_coverage)
    ).select("row.*")


def _extract_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise into lowercase runs of letters and combining marks with at least one letter."""
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    is_word_byte = ASCII_LETTERS[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    code_points = pa.array(code_points).dictionary_encode()
    is_word_char = [
        unicodedata.category(chr(p))[0] in "LM"
        for p in code_points.dictionary.to_pylist()
    ]
    byte_to_char = code_points.indices.to_numpy()[
        np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
    ]
    is_word_byte[non_ascii_indices] = np.array(is_word_char, bool)[byte_to_char]
    words = split_words(data, offsets, is_word_byte)
    has_letter = pc.match_substring_regex(
        words.distinct.cast(pa.large_string()), r"\pL"
    )
    keep_mask = has_letter.to_numpy(zero_copy_only=False)[words.codes]
    return TokenizedTexts(
        words.distinct,
        words.codes[keep_mask],
        lengths_to_offsets(keep_mask)[words.offsets],
    )


def _extract_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return character n-grams and their source word indices. Words are space-padded if n > 1."""
    data, offsets = unpack_binary(words)
    if n > 1:
        data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
        offsets = offsets + 2 * np.arange(len(offsets))
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_char_offsets = np.searchsorted(char_starts, offsets)
    ngram_counts = (np.diff(word_char_offsets) - n + 1).clip(0)
    first_char_indices = ranges(word_char_offsets[:-1], ngram_counts)
    ngram_starts = char_starts[first_char_indices]
    ngrams = substrings(
        data, ngram_starts, char_starts[first_char_indices + n] - ngram_starts
    )
    return ngrams, row_numbers(lengths_to_offsets(ngram_counts))


def _count_features(
    langs: pa.Array,
    row_indices: np.ndarray,
    n: int,
    features: pa.Array,
    codes: np.ndarray,
    weights: np.ndarray | None,
) -> Columns:
    """Count occurrences by language and feature, optionally weighted.

    For each occurrence, ``row_indices`` indexes ``langs`` and ``codes`` indexes ``features``.
    """
    langs = langs.dictionary_encode()
    group_keys = (
        langs.indices.to_numpy().astype(np.int64)[row_indices] * len(features) + codes
    )
    group_keys = pa.array(group_keys).dictionary_encode()
    lang_codes, feature_codes = np.divmod(
        group_keys.dictionary.to_numpy(), max(len(features), 1)
    )
    return {
        "lang": langs.dictionary.take(lang_codes),
        "n": np.full(len(lang_codes), n),
        "feature": features.take(feature_codes),
        "count": np.bincount(group_keys.indices.to_numpy(), weights).astype(np.int64),
    }


def _select_top_features(counts: DataFrame, max_features: int) -> DataFrame:
    """Keep the most frequent features per language and n-gram length, with log frequencies.

    Cutoffs come from a small histogram of counts to avoid sorting a whole language in one task.
    """
    histogram = counts.groupBy("lang", "n", "count").agg(count("*").alias("features"))
    cumulative_features = F.sum("features").over(
        Window.partitionBy("lang", "n").orderBy(desc("count"))
    )
    cutoffs = (
        histogram.withColumn("fits", cumulative_features <= max_features)
        .groupBy("lang", "n")
        .agg(
            F.min(when(col("fits"), col("count"))).alias("least"),
            F.sum(col("count") * col("features")).alias("total"),
        )
    )
    top_features = counts.join(broadcast_or_materialize(cutoffs), ["lang", "n"]).where(
        "count >= least"
    )
    model = top_features.selectExpr(
        "lang", "n", "feature", "log10(count / total) AS log_frequency"
    )
    return checkpoint(model, "language-model")


def _backoff_levels(model: pa.Table, languages: list[str]) -> dict[int, pa.Table]:
    """Build lookup tables of per-language feature gains: words first, then longest n-grams first."""
    entries = model.select(["n", "feature"])
    lang_indices = pc.index_in(model["lang"], pa.array(languages, model["lang"].type))
    gains = (model["log_frequency"].to_numpy() - UNSEEN_LOG_FREQUENCY).clip(0)
    entries = entries.append_column("lang", lang_indices).append_column("gain", [gains])
    features = entries.group_by(["n", "feature"]).aggregate(
        [("lang", "list"), ("gain", "list")]
    )
    backoff_order = sorted(
        model["n"].unique().to_pylist(), key=lambda n: (n != WHOLE_WORD, -n)
    )
    return {
        n: features.filter(pc.field("n") == n).combine_chunks() for n in backoff_order
    }


def _word_gains(
    words: pa.Array, levels: dict[int, pa.Table], n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word gain matrix and a mask of in-vocabulary words.

    A gain is the log frequency in excess of ``UNSEEN_LOG_FREQUENCY``.
    """
    gains = np.zeros((n_languages, len(words)))
    in_vocab = np.zeros(len(words), bool)
    unscored = np.arange(len(words))
    for n, lookup in levels.items():
        features = words.take(unscored)
        word_indices = np.arange(len(unscored))
        if n != WHOLE_WORD:
            features, word_indices = _extract_ngrams(features, n)
        lookup_indices = pc.index_in(features, lookup["feature"].cast(features.type))
        word_indices = word_indices[
            lookup_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        n_matches = np.bincount(word_indices, minlength=len(unscored))
        matches = lookup.select(["lang_list", "gain_list"]).take(
            lookup_indices.drop_null()
        )
        word_indices = np.repeat(
            word_indices, pc.list_value_length(matches["lang_list"]).to_numpy()
        )
        lang_indices, feature_gains = (
            pc.list_flatten(column).to_numpy() for column in matches.columns
        )
        np.add.at(
            gains,
            (lang_indices, unscored[word_indices]),
            feature_gains / n_matches[word_indices],
        )
        if n == WHOLE_WORD:
            in_vocab = n_matches > 0
        unscored = unscored[n_matches == 0]
        if not len(unscored):
            break
    return gains, in_vocab
