"""Check coordinated account links against a brute-force pairwise comparison. All votes are synthetic."""

import itertools
import random

import pytest

from reelmark.operators.coordination import (
    MIN_CO_VOTED_MOVIES,
    CO_VOTE_WINDOW_SECONDS,
    coordinated_links,
)
from tests.awkward_data import DAY
from tests.brute_force import group_rows

# Enough isolated votes that four co-votes cannot be explained by chance.
ISOLATED_VOTES = [(10_000 + i, 1_000 + i, 5, 1 + i) for i in range(20_000)]


def make_simultaneous_votes(users, movie: int) -> list[tuple]:
    return [(user, movie, 5, (movie + 1) * DAY) for user in users]


def make_group_votes_with_overlapping_bursts() -> list[tuple]:
    votes = [
        vote
        for movie in range(4)
        for vote in make_simultaneous_votes([500, 501, 502], movie)
    ]
    for i, movies in enumerate(itertools.combinations(range(4), 2)):
        votes += [
            vote
            for movie in movies
            for vote in make_simultaneous_votes([i, 900 + i], movie)
        ]
    return votes


def make_interleaved_votes(users: range, movies: range) -> list[tuple]:
    votes = [vote for movie in movies for vote in make_simultaneous_votes(users, movie)]
    interleaved_movies = (
        movie + 1 + 3 * user + offset
        for movie in movies
        for offset in range(3)
        for user in users
    )
    for user, movie in zip(itertools.cycle(users), interleaved_movies):
        votes += make_simultaneous_votes([user, 5_000 + movie], movie)
    return votes


def make_dense_votes() -> list[tuple]:
    rng = random.Random(3)
    pairs = [
        (user, movie)
        for user in range(80)
        for movie in rng.sample(range(10), rng.randint(2, 8))
    ]
    return [
        (user, movie, 5, (movie + 1) * DAY + rng.randrange(DAY))
        for user, movie in pairs
    ]


@pytest.mark.parametrize(
    "votes",
    [
        make_group_votes_with_overlapping_bursts(),
        make_interleaved_votes(range(2), range(0, 40, 10)),
        make_dense_votes(),
    ],
    ids=["overlapping crowds", "other votes between", "dense votes"],
)
def test_links_all_account_pairs_meeting_co_vote_threshold(dataset_of, votes):
    vote_times = {
        user: {row[1]: row[3] for row in rows}
        for user, rows in group_rows(votes, 0).items()
    }
    expected = set()
    for user_a, user_b in itertools.combinations(sorted(vote_times), 2):
        common_movies = vote_times[user_a].keys() & vote_times[user_b].keys()
        n_co_votes = sum(
            abs(vote_times[user_a][movie] - vote_times[user_b][movie])
            <= CO_VOTE_WINDOW_SECONDS
            for movie in common_movies
        )
        if n_co_votes >= MIN_CO_VOTED_MOVIES:
            expected.add((user_a, user_b, n_co_votes))
    links = coordinated_links(
        dataset_of(ratings=votes + ISOLATED_VOTES).ratings
    ).collect()
    assert (
        expected
        and {(*sorted(link[:2]), link.n_together) for link in links} == expected
    )


def test_links_coordinated_group_despite_interleaved_votes(dataset_of):
    votes = make_interleaved_votes(range(10), range(0, 200, 100))
    links = coordinated_links(dataset_of(ratings=votes).ratings).collect()
    assert sorted(links) == [(user, 0, 2) for user in range(1, 10)]
