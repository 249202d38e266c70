"""Test language identification against a reference implementation and on held-out data."""

import math
import zlib
from collections import Counter

import pytest
import regex

from hingeline.llm import language
from hingeline.llm.language import (
    identify_language,
    filter_by_language_confidence,
    fit_language_profiles,
)
from hingeline.llm.queries import language_predictions
from hingeline.sources.tables import create_local_dataframe, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
)

LABELLED_TEXTS = [
    ("The cat and the dog sleep in the warm house.", "en"),
    ("The cat and the dog sleep in the warm house.", "en"),
    ("Die Katze und der Hund schlafen in dem großen Haus, müde.", "de"),
    ("Le chat et le chien dorment à côté de la maison.", "fr"),
    ("Nobody knows which tongue this is.", None),
    (None, "it"),
    ("123", "it"),
]
LANGUAGES = ["de", "en", "fr"]


def split_words(text):
    tokens = regex.findall(r"[\p{L}\p{M}]+", (text or "").replace("İ", "i").lower())
    return [token for token in tokens if regex.search(r"\p{L}", token)]


def extract_features(word, n):
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def reference_prediction(text):
    counts = {(lang, n): Counter() for lang in LANGUAGES for n in range(6)}
    for training_text, lang in LABELLED_TEXTS[:4]:
        for n in range(6):
            counts[lang, n].update(
                f
                for word in split_words(training_text)
                for f in extract_features(word, n)
            )

    def score_word(word, lang):
        for n in (0, 5, 4, 3, 2, 1):
            lang_counts = counts[lang, n]
            known_features = [
                f
                for f in extract_features(word, n)
                if any(counts[candidate, n][f] for candidate in LANGUAGES)
            ]
            if known_features:
                feature_scores = [
                    7 + math.log10(lang_counts[f] / lang_counts.total())
                    for f in known_features
                    if lang_counts[f]
                ]
                return sum(feature_scores) / len(known_features)
        return 0

    word_counts = Counter(split_words(text))
    if not word_counts:
        return "und", 0
    means = [
        sum(score_word(w, lang) * n for w, n in word_counts.items())
        / word_counts.total()
        for lang in LANGUAGES
    ]
    score = (10 ** max(means) - 1) / sum(10**mean for mean in [0, *means])
    return LANGUAGES[means.index(max(means))], score


@pytest.fixture(scope="module")
def labelled(spark):
    return create_local_dataframe(spark, LABELLED_TEXTS, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_profiles(labelled)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "THE HOUSE",
        "in",
        "Katzenhaus",
        "dormant été",
        "q",
        "ζζ",
        "❤️",
    ]
    docs = make_documents_df(spark, enumerate(texts))
    predictions = collect_by_id(docs.select("doc_id", identify_language(model, "text")))
    vocabulary = {word for text, _ in LABELLED_TEXTS[:4] for word in split_words(text)}
    for doc_id, text in enumerate(texts):
        lang, score = reference_prediction(text)
        words = split_words(text)
        n_known = sum(word in vocabulary for word in words)
        assert predictions[doc_id][0] == (
            lang,
            pytest.approx(score),
            len(words),
            n_known,
        ), text


def test_max_features_keeps_most_frequent_and_preserves_totals(labelled):
    model = fit_language_profiles(labelled, max_features=2).where(
        "lang = 'en' AND n = 0"
    )
    assert collect_by_id(model.select("feature", "log_frequency")) == {
        "the": (pytest.approx(math.log10(0.3)),)
    }


def test_filter_drops_only_unidentifiable_documents(spark, model):
    texts = ["the cat", "the cat, die Katze", None, "", "42 !", "Ελληνικά γράμματα"]
    docs = make_documents_df(spark, enumerate(texts))
    filtered_df = filter_by_language_confidence(docs, model)
    assert sorted(filtered_df.collect()) == sorted(docs.where("doc_id < 2").collect())
    assert set(collect_by_id(filter_by_language_confidence(docs, model.limit(0)))) == {
        0,
        1,
        5,
    }


def test_filter_keeps_documents_matching_multiple_language_variants(spark):
    variants = [
        (LABELLED_TEXTS[0][0], f"en-{region}")
        for region in ("AU", "CA", "GB", "IE", "US")
    ]
    model = fit_language_profiles(
        create_local_dataframe(spark, variants, "text string, lang string")
    )
    docs = make_documents_df(
        spark, enumerate(["The dog and the cat sleep outside.", "tgdh wmrp ccnl"])
    )
    assert set(collect_by_id(filter_by_language_confidence(docs, model))) == {0}


def test_model_row_limit_is_shared_across_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_ROWS", 600)
    rows = [
        (f"{lang} " * 200 + make_random_text(lang, 50), lang)
        for lang in ("qq", "ww", "xx", "yy", "jj")
    ]
    docs = create_local_dataframe(spark, rows, "text string, lang string")
    predictions = collect_by_id(
        docs.select("lang", identify_language(fit_language_profiles(docs), "text"))
    )
    assert all(
        lang == prediction.lang_pred for lang, (prediction,) in predictions.items()
    )


def test_held_out_documents_are_identified(spark, medium_data):
    labels_df = read_table(spark, medium_data, "documents").select("doc_id", "lang")
    rows = language_predictions(spark, medium_data).join(labels_df, "doc_id").collect()
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
