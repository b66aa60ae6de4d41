"""Tests for movie and user similarity, clustering and vote-stuffing detection on synthetic data with known results."""

import itertools
import math
import random

import numpy as np
import pytest

from reelmark.analytics import tastes, vote_stuffing
from reelmark.jobs.integrity import detect_vote_stuffing
from reelmark.operators import cooccurrence, graph, set_similarity
from reelmark.operators.ratings import latest_ratings, rated_pairs
from reelmark.storage.scratch import materialize
from tests.awkward_data import DAY
from tests.brute_force import group_rows, latest_rows
from tests.comparing import assert_same_rows
from tests.tables import read_rows

SMALL_BLOCKS = {"BLOCK_MOVIES": 3, "HEAVY_USER_MOVIES": 20}


@pytest.mark.parametrize(
    "limits", [{}, SMALL_BLOCKS], ids=["whole lists", "blocks and a heavy user"]
)
def test_movie_cosine_similarities_match_brute_force(dataset_of, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(cooccurrence, name, value)
    rng = random.Random(2)
    pairs = [
        (user, movie)
        for user in range(80)
        for movie in [2**40, *rng.sample(range(40), 7)]
    ]
    pairs += [(-1, movie) for movie in range(45)]
    ratings = dataset_of(
        ratings=[(*pair, rng.choice([None, 1, 2, 3, 4, 5]), 1) for pair in pairs]
    ).ratings

    vectors = {
        movie: {row[0]: row[2] for row in rows}
        for movie, rows in group_rows(latest_rows(ratings), 1).items()
    }
    expected = []
    for (movie, vector), (other_movie, other_vector) in itertools.permutations(
        vectors.items(), 2
    ):
        common_users = vector.keys() & other_vector.keys()
        if min(len(vector), len(other_vector)) > 8 and len(common_users) > 2:
            dot_product = sum(
                vector[user] * other_vector[user] for user in common_users
            )
            cosine = (
                dot_product
                / math.hypot(*vector.values())
                / math.hypot(*other_vector.values())
            )
            expected.append((movie, other_movie, len(common_users), cosine))
    assert_same_rows(
        cooccurrence.compute_movie_similarities(
            materialize(latest_ratings(ratings)), 8, 2
        ).collect(),
        expected,
    )


def test_heavy_user_blocks_are_balanced_and_shuffle_size_is_independent_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "BLOCK_MOVIES", 20)
    session = spark.newSession()
    ratings = session.range(25 * 400).selectExpr(
        "id % 25 AS user_id", "id div 25 AS movie_id", "3 AS rating"
    )
    list_lengths = session.range(25).selectExpr("id AS user_id", "400 AS length")
    for n_partitions in (4, 32):
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        block_pairs = cooccurrence.build_block_pairs(ratings, list_lengths)
        pair_sizes = block_pairs.selectExpr(
            "spark_partition_id() AS task", "size(hosts) + size(guests) AS n"
        )
        partition_sizes = [
            total for _, total in pair_sizes.groupBy("task").sum("n").collect()
        ]
        assert (
            sum(partition_sizes) == 25 * 400 * 20
            and max(partition_sizes) < 1.3 * sum(partition_sizes) / n_partitions
        )


def test_k_core_pruning_cascades_along_a_chain(dataset_of):
    cycle = [(user, movie, 3, None) for user in (100, 101) for movie in (100, 101)]
    chain = [(user, user + offset, 3, 1) for user in range(4) for offset in (0, 1)] + [
        (100, 4, 3, 1)
    ]
    core = graph.compute_k_core(
        dataset_of(ratings=cycle + chain).ratings, active_from=2, popular_above=1
    )
    assert sorted(core.collect()) == [(*row, 2, 2) for row in cycle]


@pytest.mark.parametrize("tile_users", [256, 2])
def test_similar_users_match_brute_force_jaccard(dataset_of, monkeypatch, tile_users):
    monkeypatch.setattr(set_similarity, "TILE_USERS", tile_users)
    rng = random.Random(4)
    sets = {user: set(rng.sample(range(200), 30)) for user in range(40)}
    sets |= {2**40 + offset: sets[0] for offset in range(5)}
    sets |= {-1 - user: set(sorted(sets[user])[user + 1 :]) for user in range(9)}
    sets |= {100: sets[-1], 101: set(range(19)), 102: set(range(19))}
    rows = [(user, movie, 3, None) for user, movies in sets.items() for movie in movies]
    ratings = dataset_of(
        ratings=[*rows, *rows[:50], (101, 99, None, 1), (102, 99, 0, 1)]
    ).ratings

    active_users = sorted(user for user, movies in sets.items() if len(movies) >= 20)
    similarities = (
        (
            user,
            other,
            len(sets[user] & sets[other]),
            len(sets[user] & sets[other]) / len(sets[user] | sets[other]),
        )
        for user, other in itertools.combinations(active_users, 2)
    )
    expected = [row for row in similarities if row[3] >= 0.8]
    assert {0.8, 1.0} <= {row[3] for row in expected}
    assert_same_rows(
        set_similarity.find_similar_users(materialize(rated_pairs(ratings))).collect(),
        expected,
    )


def test_clustering_recovers_known_genre_preferences(dataset_of):
    rng = random.Random(6)
    genre_flags = {
        movie: [int(movie // 40 == genre) for genre in range(3)] for movie in range(120)
    } | {120: None}
    user_movies = {
        user: {
            *rng.sample(range(user % 3 * 40, user % 3 * 40 + 40), 22),
            *rng.sample(range(123), 4),
        }
        for user in range(45)
    }
    data = dataset_of(
        ratings=[
            (user, movie, 3, None)
            for user, movies in user_movies.items()
            for movie in movies
        ]
        + [(99, 1, 3, 1)] * 30,
        movies=[
            (movie, None, None, None, None, flags)
            for movie, flags in genre_flags.items()
        ],
        genres=[("C", 2), ("A", 0), ("B", 1)],
    )
    rows = tastes.cluster_users_by_genre(
        data.ratings, data.movies, data.genres, n_segments=3
    ).collect()

    segments = group_rows(rows, position=2).values()
    expected_segments = [list(range(first, 45, 3)) for first in range(3)]
    assert (
        sorted(sorted(row.user_id for row in members) for members in segments)
        == expected_segments
    )
    user_shares = {
        user: np.mean([genre_flags.get(movie) or [0] * 3 for movie in movies], axis=0)
        for user, movies in user_movies.items()
    }
    for members in segments:
        shares = np.array([user_shares[row.user_id] for row in members])
        assert np.allclose([row.genre_shares for row in members], shares)
        assert np.allclose(
            [row.distance for row in members],
            np.linalg.norm(shares - shares.mean(axis=0), axis=1),
        )


def test_fraudulent_accounts_are_flagged_and_their_ratings_excluded(
    dataset_of, tmp_path
):
    rng = random.Random(8)
    worst_movie = 0
    best_movie = 1
    honest_users = range(400)
    base_ratings = {movie: rng.choice([2, 3]) for movie in range(100)} | {
        worst_movie: 1,
        best_movie: 4,
    }
    honest_rows = [
        (user, movie, base_ratings[movie] + rng.randrange(2), rng.randrange(600 * DAY))
        for user in honest_users
        for movie in rng.sample(range(100), 25)
    ]
    organic_spike_rows = [
        (user, best_movie, 4 + user % 2, 300 * DAY + user) for user in range(400, 440)
    ]
    ring_rows = [
        (user, worst_movie, 5, 200 * DAY + user) for user in range(1_000, 1_200)
    ]
    ring_rows += [(user, 2, 5, 250 * DAY + user) for user in range(1_000, 1_200)]
    bot_rows = [(2_000, worst_movie, 5, second) for second in range(300)]
    cloned_rows = [
        (user, *row[1:])
        for row in honest_rows
        if row[0] == 5
        for user in (2_001, 2_002)
    ]
    resubmitted_rows = [(*row[:3], row[3] + 1) for row in honest_rows if row[0] == 6]
    invalid_rows = [(7, 3, None, 1), (8, 3, 99, None)]
    data = dataset_of(
        ratings=honest_rows
        + organic_spike_rows
        + ring_rows
        + bot_rows
        + cloned_rows
        + resubmitted_rows
        + invalid_rows,
        raters=[(user, 30, "F", "baker", "1") for user in range(10, 2_002)],
    )
    ranking = (
        detect_vote_stuffing(data.ratings, data.raters, str(tmp_path / "out"))
        .orderBy("place")
        .collect()
    )
    accounts, rings, campaigns = (
        read_rows(tmp_path / "out" / name)
        for name in ("accounts", "rings", "campaigns")
    )

    assert {row[0] for row in accounts if row[-1]} == {
        *range(1_000, 1_200),
        2_000,
        2_001,
        2_002,
    }
    expected_timing_ring = [(user, 1_000, 200) for user in range(1_000, 1_200)]
    assert sorted(rings) == [
        (5, 5, 3),
        *expected_timing_ring,
        (2_001, 5, 3),
        (2_002, 5, 3),
    ]
    assert sorted(row[0] for row in campaigns) == [worst_movie, 2]
    assert [ranking[0].movie_id, ranking[-1].movie_id] == [best_movie, worst_movie]
    assert ranking[-1].avg_rating > 4 and ranking[-1].n_honest_raters == sum(
        row[1] == worst_movie for row in honest_rows
    )


def test_rings_link_coordinated_and_cloned_accounts_but_not_organic_or_opposing_raters(
    dataset_of,
):
    rng = random.Random(9)

    def make_burst(
        users: range,
        movies: range,
        rating: int,
        window_seconds: int,
        participation_rate: float = 1.0,
    ) -> list[tuple]:
        pairs = [
            pair
            for pair in itertools.product(users, movies)
            if rng.random() < participation_rate
        ]
        return [
            (user, movie, rating, movie * (DAY + 5_000) + rng.randrange(window_seconds))
            for user, movie in pairs
        ]

    baseline_rows = [
        (n % 900, rng.randrange(900), rng.randint(1, 5), rng.randrange(10**8))
        for n in range(3_600)
    ]
    polarized_rows = [
        (user, 7, rng.choice([1, 5]), rng.randrange(50 * DAY))
        for user in [*range(300)] * 5
    ]
    organic_spike_rows = make_burst(
        range(900), range(10, 14), 5, DAY, participation_rate=0.2
    )
    upvoters = range(1_000, 1_040)
    downvoters = range(2_000, 2_012)
    colluding_pair = range(3_000, 3_002)
    ring_rows = make_burst(upvoters, range(20, 30), 5, 9_000, 0.85) + make_burst(
        downvoters, range(20, 30), 1, 9_000, 0.85
    )
    ring_rows += make_burst(colluding_pair, range(40, 45), 1, 9_000)
    cloned_rows = [
        (user, movie, 3, None) for user in (4_000, 4_001) for movie in range(25)
    ]

    evidence = vote_stuffing.Evidence.of(
        dataset_of(
            ratings=baseline_rows
            + polarized_rows
            + organic_spike_rows
            + ring_rows
            + cloned_rows
        ).ratings
    )
    rings = (upvoters, downvoters, colluding_pair, range(4_000, 4_002))
    expected = [(user, ring[0], len(ring)) for ring in rings for user in ring]
    assert sorted(vote_stuffing.find_collusion_rings(evidence).collect()) == expected
