"""Tests for unigram scores against SQL and Python references, and for the maximum-entropy model on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelmark.llm import queries
from reelmark.llm.lm_scoring import score_documents
from reelmark.llm.maxent import N_ROWS, N_SYMBOLS, WIDTH, MaxEnt
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def random_model() -> MaxEnt:
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, (N_ROWS, WIDTH)).astype(np.float32)
    return MaxEnt.untrained(rng.integers(1, 99, N_SYMBOLS)).moved(weights)


def test_conditional_probabilities_sum_to_one(random_model):
    texts = np.array([[5, 900, 17, symbol] for symbol in range(N_SYMBOLS)])
    log_probs = random_model.log10_probabilities(
        texts.ravel(), np.arange(N_SYMBOLS + 1) * 4
    ).reshape(-1, 4)
    assert (10 ** log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs[:, :3], log_probs[0, :3])


def test_long_text_preserves_context_across_batches(random_model):
    symbols = np.tile([3, 700, 41, 41, 12], 2_000)
    log_probs = random_model.log10_probabilities(
        symbols, np.array([0, len(symbols)])
    ).reshape(-1, 5)
    assert np.allclose(log_probs[1:], log_probs[1], atol=1e-6) and not np.allclose(
        log_probs[0], log_probs[1]
    )


def test_sampled_gradient_matches_finite_difference(random_model):
    text, n_copies = np.array([3, 700, 41]), 40_000
    counts = np.zeros((2, N_ROWS * WIDTH), np.int64)
    random_model.add_gradient(
        counts,
        np.tile(text, n_copies),
        np.arange(n_copies + 1) * 3,
        np.arange(n_copies) << 20,
    )
    gradient = (counts[0] - counts[1]) / n_copies
    perturbed_models = (random_model.moved(gradient * step) for step in (0.01, -0.01))
    score_plus, score_minus = (
        model.log10_probabilities(text, np.array([0, 3])).sum()
        for model in perturbed_models
    )
    assert (score_plus - score_minus) / 0.02 * math.log(10) == pytest.approx(
        gradient @ gradient, rel=0.02
    )


def test_counts_are_exact_and_scores_are_independent_of_broadcast_vocab_size(spark):
    rng = random.Random(2)
    rows = [
        *((doc_id, generate_text(rng, 80, "bb").title()) for doc_id in range(60)),
        *make_edge_case_rows(),
    ]
    doc_tokens = [[*tokenize_lowercase(row[1]), None] for row in rows]
    is_held_out = [row[0] is not None and 0 <= row[0] < 20 for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(doc_tokens, is_held_out)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            row[0],
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(log_probs),
        )
        for row, tokens, held_out in zip(rows, doc_tokens, is_held_out)
        for log_probs in [
            (
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            )
        ]
    ]

    def collect_scores(n_broadcast: int, n_partitions: int) -> list:
        scored_df = score_documents(
            documents(spark, rows, n_partitions),
            col("doc_id").between(0, 19),
            2,
            n_broadcast,
        )
        return scored_df.orderBy("doc_id", "n_tokens").collect()

    joined = collect_scores(800, 3)
    broadcast = collect_scores(100_000, 1)
    assert_same_rows([row[:-1] for row in joined], expected)
    assert [row.score for row in joined] == pytest.approx(
        [row.score for row in broadcast], rel=1e-4
    )


def test_learns_skip_gram_dependency(spark):
    rng = random.Random(3)

    def make_text(is_correlated: bool) -> str:
        openings = [rng.randrange(8) for _ in range(50)]
        closings = openings if is_correlated else rng.sample(openings, 50)
        return " ".join(
            f"open{a} filler{rng.randrange(300)} close{b}"
            for a, b in zip(openings, closings)
        )

    docs = documents(
        spark, [(doc_id, make_text(doc_id >= 10)) for doc_id in range(600)]
    )
    scored = (
        score_documents(docs, col("doc_id") < 20, rounds=3)
        .filter("held_out")
        .orderBy("doc_id")
        .collect()
    )
    gains = [(row.score - row.base_score) / row.n_tokens for row in scored]
    assert min(gains[10:]) > max(0, *gains[:10]) + 0.05


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), lit(True), rounds=1
    ).collect()
    assert row[:-1] == (1, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, larger_corpus
):
    scored_df = queries.language_model_scores(spark, larger_corpus.folder)
    assert_matches_sql(
        scored_df.drop("score"), larger_corpus.folder, queries.WORD_COUNT_SCORES_SQL
    )
    gain = (
        scored_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.1
