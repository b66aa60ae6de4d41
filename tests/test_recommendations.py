"""Check a fitted model's scores against brute-force dot products, and test cold-start handling."""

import math

import numpy as np
import pytest
from reelmark.recommender.baseline import predict_cold_pairs
from tests.brute_force import (
    rmse,
    collect_vectors,
)
from tests.tables import create_dataframe

PAIRS_SCHEMA = "user_id BIGINT, movie_id BIGINT"
UNKNOWN_ID = 424_242


def test_cold_start_policies_differ_only_for_unknown_ids(spark, model):
    pairs = create_dataframe(
        spark,
        PAIRS_SCHEMA,
        [(1, 7), (UNKNOWN_ID, 7), (1, UNKNOWN_ID), (UNKNOWN_ID, UNKNOWN_ID)],
    )
    null_scores, nan_scores, drop_scores = (
        dict(row[2:] for row in model.score(pairs, policy).collect())
        for policy in ("null", "nan", "drop")
    )
    assert drop_scores == {
        "scored": pytest.approx(
            collect_vectors(model.users)[1] @ collect_vectors(model.movies)[7]
        )
    }
    assert null_scores == drop_scores | dict.fromkeys(
        ["new_user", "new_movie", "both_new"]
    )
    assert {
        status: None if math.isnan(score) else score
        for status, score in nan_scores.items()
    } == null_scores


def test_cold_start_pairs_are_predicted_from_profiles_and_genres(spark, dataset_of):
    def get_true_rating(user: int, movie: int) -> int:
        return 1 + 2 * (user % 2) + 2 * (movie % 2)

    data = dataset_of(
        ratings=[
            (user, movie, get_true_rating(user, movie), 1)
            for user in range(40)
            for movie in range(40)
        ]
        + [(40, 1, 9, 1)],
        raters=[
            (user, None, " ", ["critic", " FAN\n"][user % 2], None)
            for user in range(44)
        ],
        movies=[
            (movie, None, "soon", None, None, [None, movie % 2, 1 - movie % 2])
            for movie in range(44)
        ],
    )
    ids = [0, 1, 40, 41, UNKNOWN_ID]
    pairs = create_dataframe(
        spark, PAIRS_SCHEMA, [(user, movie) for user in ids for movie in ids]
    )
    rows = {
        row[:2]: row
        for row in predict_cold_pairs(
            pairs, data.ratings, data.raters, data.movies
        ).collect()
    }

    assert len(rows) == 21 and all(1 <= row.prediction <= 5 for row in rows.values())
    assert [rows[pair].status for pair in [(40, 1), (1, 40), (41, UNKNOWN_ID)]] == [
        "new_user",
        "new_movie",
        "both_new",
    ]
    assert rows[UNKNOWN_ID, UNKNOWN_ID].prediction == 3
    pairs_with_features = [pair for pair in rows if UNKNOWN_ID not in pair]
    labels = [get_true_rating(*pair) for pair in pairs_with_features]
    assert rmse(
        (rows[pair].prediction for pair in pairs_with_features), labels
    ) < 0.2 * rmse([3] * len(labels), labels)
