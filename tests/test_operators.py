"""Operator tests for edge cases that the full test datasets do not cover."""

import random

import pytest

from reelmark.analytics.trends import compute_point_in_time_averages
from reelmark.operators.ranking import number_rows
from reelmark.recommender.popular import HEAD_MOVIES, recommend_top_unseen
from tests.awkward_data import LARGEST_ID, SMALLEST_ID
from tests.brute_force import group_rows
from tests.comparing import assert_same_rows


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "17")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        session.range(1_000).selectExpr("id", "id % 3 AS tie"), ["tie", "id"]
    )
    expected = sorted(range(1_000), key=lambda row_id: (row_id % 3, row_id))
    assert sorted(numbered_df.select("place", "id").collect()) == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("n", [1, 20, HEAD_MOVIES, HEAD_MOVIES + 1])
def test_recommends_top_unseen_movies_for_any_history_size(dataset_of, n):
    rng = random.Random(9)
    movies = range(HEAD_MOVIES + 30)
    # User 0 has rated no movies and user 30 has rated all of them; user 7 is not a target user.
    rows = [
        (user, movie, rng.randint(1, 5), None) for user in range(31) for movie in movies
    ]
    rows = [row for row in rows if rng.random() < row[0] / 30]
    users = [user for user in range(31) if user != 7]
    data = dataset_of(
        ratings=rows * 2 + [(0, 0, None, 1)],
        target_users=[(user,) for user in users * 2],
    )

    means = {
        movie: sum(row[2] for row in movie_rows) / len(movie_rows)
        for movie, movie_rows in group_rows(rows, position=1).items()
    }
    ranking = sorted(means, key=lambda movie: (-means[movie], movie))
    seen_pairs = {row[:2] for row in rows}
    expected = [
        (user, rank, movie, means[movie])
        for user in users
        for rank, movie in enumerate(
            [movie for movie in ranking if (user, movie) not in seen_pairs][:n], start=1
        )
    ]
    assert_same_rows(
        recommend_top_unseen(
            data.ratings, data.target_users, n, candidate_above=0
        ).collect(),
        expected,
    )


def test_point_in_time_averages_handle_int64_timestamp_bounds(dataset_of):
    timestamps = [SMALLEST_ID, SMALLEST_ID, SMALLEST_ID + 1, LARGEST_ID]
    ratings = dataset_of(
        ratings=[
            (1, 1, rating, rated_at)
            for rating, rated_at in enumerate(timestamps, start=1)
        ]
    ).ratings
    prior_averages = compute_point_in_time_averages(ratings).select(
        "rating", "movie_prior_ratings", "movie_prior_avg"
    )
    assert sorted(prior_averages.collect()) == [
        (1, 0, None),
        (2, 0, None),
        (3, 2, 1.5),
        (4, 3, 2.0),
    ]
