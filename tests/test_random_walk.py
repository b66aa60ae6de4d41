"""Check the blocked, batched random walk against power iteration and bound its shuffle size. All ratings are synthetic."""

import numpy as np
import pytest

from reelmark.recommender import random_walk
from tests.costs import bytes_written, recorded_stages


def test_blocked_walk_matches_power_iteration_without_shuffling_user_mass(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(random_walk, "LARGEST_BLOCK", 5_000, raising=False)
    ratings = spark.range(20_000).selectExpr(
        "id div 4 AS user_id", "pmod(hash(id), 60L) AS movie_id", "3 AS rating"
    )
    with recorded_stages(spark) as stages:
        actual = random_walk.recommend_by_walk(
            ratings, spark.range(-1, 19).toDF("user_id"), n=5
        ).collect()

    adjacency = np.zeros((5_000, 60))
    adjacency[tuple(np.array(ratings.collect()).T[:2])] = 1
    restart_vectors = np.eye(19, 5_000)
    user_mass, movie_mass = restart_vectors, np.zeros((19, 60))
    for _ in range(9):
        incoming_mass = 0.85 * movie_mass / adjacency.sum(axis=0) @ adjacency.T
        user_mass, movie_mass = (
            incoming_mass + 0.15 * restart_vectors,
            0.85 * user_mass / adjacency.sum(axis=1) @ adjacency,
        )
    top_movies = np.argsort(-movie_mass * (1 - adjacency[:19]), axis=1)[:, :5]
    expected = [
        (user, rank + 1, movie) for (user, rank), movie in np.ndenumerate(top_movies)
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert [row.score for row in actual] == pytest.approx(
        [movie_mass[row.user_id, row.movie_id] for row in actual]
    )
    assert bytes_written(stages) < 100 * 20_000
