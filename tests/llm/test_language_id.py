"""Tests for Kneser-Ney models against a recursive reference, and for language identification on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelmark.llm import queries
from reelmark.llm.kneser_ney import extract_char_ngrams, compute_ngram_probabilities
from reelmark.llm.language_id import (
    LanguageModels,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text


def make_labelled_rows(n_texts: int) -> list[tuple]:
    rng = random.Random(n_texts)
    return [
        (doc_id, generate_text(rng, 25, lang).title(), lang)
        for doc_id in range(n_texts)
        for lang in SYLLABLES
    ]


def grams_of(text: str) -> list[str]:
    padded = f"^^^{text.lower()}$"
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    counts, continuations = Counter(
        ngram for doc in train_texts for ngram in grams_of(doc)
    ), defaultdict(Counter)
    for _ in range(4):
        for ngram, count in counts.items():
            continuations[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram: str) -> float:
        backoff = probability(ngram[1:]) if len(ngram) > 1 else 2**-16
        seen = continuations[ngram[:-1]]
        return (
            (max(seen[ngram[-1]] - 0.75, 0) + 0.75 * len(seen) * backoff) / seen.total()
            if seen
            else backoff
        )

    return -np.mean([math.log2(probability(ngram)) for ngram in grams_of(text)])


@pytest.fixture(scope="module")
def languages(spark) -> LanguageModels:
    return fit_language_models(
        documents(spark, [*make_labelled_rows(1_200), (0, "unlabelled", None)])
    )


def test_cross_entropy_matches_reference(spark, languages):
    text = "Kalomi tare unseen nuta"
    (row,) = identify_languages(documents(spark, [(1, text)]), languages).collect()
    train_texts = [doc for _, doc, lang in make_labelled_rows(1_200) if lang == "aa"]
    assert (row.closest, row.cross_entropy) == (
        "aa",
        pytest.approx(reference_cross_entropy(train_texts, text)),
    )


def test_rejects_unknown_language_and_meets_false_rejection_rate(spark, languages):
    rows = [
        *make_labelled_rows(400),
        (-1, "quite a different tongue, with other letters"),
    ]
    *known, unknown = identify_languages(
        documents(spark, rows), languages, false_rejections=0.1
    ).collect()
    assert [row.closest for row in known] == [row[2] for row in rows[:-1]]
    assert 0.04 < np.mean([row.rejected for row in known]) < 0.16
    assert all(
        row.lang == row.closest and row.score > 0.99
        for row in known
        if not row.rejected
    )
    assert (unknown.lang, unknown.rejected) == ("und", True) and unknown.score < 0.2


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    models = fit_language_models(
        documents(spark, [*make_labelled_rows(50), *make_edge_case_rows()]),
        max_grams=1_500,
    ).models
    context = extract_char_ngrams(pa.array(["kalo"]))[0][3] & (2**48 - 1)
    assert (
        0
        < sum(len(level.shares.hashes) for model in models for level in model)
        <= 1_500
    )
    for model in models:
        assert compute_ngram_probabilities(
            model, context | np.arange(2**16) << 48
        ).sum() == pytest.approx(1)


def test_pruning_drops_highest_order_ngrams_and_preserves_backoff_levels(
    spark, languages
):
    def count_ngrams(lang_models: LanguageModels) -> np.ndarray:
        return np.array(
            [
                [len(level.shares.hashes) for level in model]
                for model in lang_models.models
            ]
        )

    full_counts = count_ngrams(languages)
    max_ngrams = len(full_counts) * int(full_counts[:, :-1].sum(axis=1).max())
    pruned_counts = count_ngrams(
        fit_language_models(documents(spark, make_labelled_rows(1_200)), max_ngrams)
    )
    assert pruned_counts.sum() <= max_ngrams < full_counts.sum()
    assert pruned_counts[:, :-1].tolist() == full_counts[:, :-1].tolist()


def test_texts_without_letters_are_undetermined(spark, languages):
    predictions = identify_languages(
        documents(spark, make_edge_case_rows()), languages
    ).collect()
    has_letter = [any(map(str.isalpha, row[1] or "")) for row in make_edge_case_rows()]
    assert [row.doc_id for row in predictions] == [
        row[0] for row in make_edge_case_rows()
    ]
    assert [row.closest != "und" for row in predictions] == has_letter
    assert [0 < row.score <= 1 for row in predictions] == has_letter and predictions[
        4
    ].closest == "aa"


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "kalo", None)])
    assert identify_languages(docs, fit_language_models(docs)).collect() == [
        (1, "und", "und", 0.0, None, True)
    ]


def test_query_is_accurate_on_held_out_texts(spark, larger_corpus):
    predictions_df = queries.document_languages(spark, larger_corpus.folder)
    assert predictions_df.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.filter("held_out").join(
        larger_corpus.documents, "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
