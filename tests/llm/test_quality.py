"""Tests for the quality classifier against brute-force k-NN and held-out labels. Low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelmark.llm import quality, queries
from tests.comparing import get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_words
from tests.tables import create_dataframe

LABELS_SCHEMA = "doc_id BIGINT, quality INT"

TEXT_CORRUPTIONS = (
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words],
    lambda words: words[:1] * len(words),
)


def make_clean_and_corrupted_texts(n_texts: int) -> list[str]:
    """Return clean texts at even indices and corrupted texts at odd indices."""
    rng = random.Random(n_texts)
    word_lists = (
        generate_words(rng, rng.randrange(20, 120), rng.choice(["aa", "bb"]))
        for _ in range(n_texts)
    )
    return [
        " ".join(TEXT_CORRUPTIONS[i % 3](words) if i % 2 else words)
        for i, words in enumerate(word_lists)
    ]


@pytest.fixture(scope="module")
def voters(spark) -> quality.QualityModel:
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(400)),
        (0, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (-1, 1),
    ]
    docs = documents(
        spark, [*enumerate(make_clean_and_corrupted_texts(300)), *make_edge_case_rows()]
    )
    return quality.fit_quality_model(
        docs, create_dataframe(spark, LABELS_SCHEMA, labels), max_examples=200
    )


def test_scores_match_exact_weighted_knn(voters):
    texts = pa.array(
        [
            f"{first} {second[:99]}"
            for first, second in zip(
                make_clean_and_corrupted_texts(400),
                make_clean_and_corrupted_texts(400)[1:],
            )
        ]
    )
    vectors = quality._compute_term_weights(texts) @ voters.projection
    cosines = vectors @ voters.vectors.T / np.linalg.norm(vectors, axis=1)[:, None]
    top_k_indices = np.argsort(-cosines)[:, : voters.neighbors]
    top_k_cosines = np.take_along_axis(cosines, top_k_indices, axis=1)
    expected = np.average(
        voters.labels[top_k_indices],
        axis=1,
        weights=top_k_cosines / (1.01 - top_k_cosines),
    )
    assert 199 <= len(voters.labels) <= 200 and ((0 < expected) & (expected < 1)).any()
    assert voters.scores(texts) == pytest.approx(expected, abs=1e-6)


def test_drops_unseen_corrupted_rows_and_preserves_clean_rows(spark, voters):
    docs = documents(spark, enumerate(make_clean_and_corrupted_texts(60)))
    filtered_df = quality.drop_low_quality_documents(docs, voters)
    assert sorted(filtered_df.collect()) == sorted(
        docs.where("doc_id % 2 = 0").collect()
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_scores_all_edge_case_rows(spark, voters):
    scored = quality.compute_quality_scores(
        documents(spark, make_edge_case_rows()), voters
    ).collect()
    assert [row.doc_id for row in scored] == [row[0] for row in make_edge_case_rows()]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert [row.score for row in scored[:3]] == [0, 0, 0] and scored[4].predicted == 1


def test_accepts_all_non_blank_texts_without_training_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = quality.fit_quality_model(docs, create_dataframe(spark, LABELS_SCHEMA, []))
    assert quality.compute_quality_scores(docs, model).collect() == [
        (1, 1.0, 1),
        (2, 0.0, 0),
    ]


def test_query_is_accurate_on_held_out_labels(spark, larger_corpus):
    scored_df = queries.document_quality(spark, larger_corpus.folder)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    labelled = scored_df.join(larger_corpus.labels, "doc_id").toPandas()
    assert (
        len(queries.fit_corpus_quality_model(larger_corpus).labels)
        == (~labelled.held_out).sum()
    )
    assert (
        labelled[labelled.held_out]
        .eval("right = predicted == quality")
        .groupby("quality")
        .right.mean()
        .min()
        > 0.9
    )
