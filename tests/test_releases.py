"""Invariant and file round-trip tests for dataset releases, train/test splits and samples."""

import math
from collections import Counter

import pytest

from reelmark.jobs import releases
from reelmark.sources.catalog_lines import parse_movies
from reelmark.sources.lines import read_lines
from reelmark.sources.rater_lines import parse_raters
from tests.brute_force import group_rows, latest_rows
from tests.comparing import assert_same_rows
from tests.tables import read_text


def read_ratings(directory) -> list[tuple]:
    return [
        tuple(int(field) if field else None for field in line.split("\t"))
        for line in read_text(directory)
    ]


def assert_split_files(directory, rows: list, split) -> None:
    assert_same_rows(
        read_ratings(directory / f"split_{split}" / "test"),
        [row[:4] for row in rows if row[4] == split],
    )
    assert_same_rows(
        read_ratings(directory / f"split_{split}" / "training"),
        [row[:4] for row in rows if row[4] != split],
    )


def test_release_round_trips_with_contiguous_one_based_ids(spark, awkward, tmp_path):
    output_dir = tmp_path / "release"
    rows = releases.build_release(
        awkward.ratings, awkward.raters, awkward.movies, str(output_dir)
    ).collect()
    assert_same_rows(
        read_ratings(output_dir / "ratings"),
        [(row.new_user_id, row.new_movie_id, *row[2:4]) for row in rows],
    )

    n_users = len(group_rows(rows, position=0))
    n_movies = len(group_rows(rows, position=1))
    users = parse_raters(read_lines(spark, str(output_dir / "users"))).select(
        "user_id", "reason"
    )
    movies = parse_movies(read_lines(spark, str(output_dir / "movies"))).select(
        "movie_id", "reason"
    )
    assert sorted(users.collect()) == [(index + 1, None) for index in range(n_users)]
    assert sorted(movies.collect()) == [(index + 1, None) for index in range(n_movies)]
    assert read_text(output_dir / "totals.txt") == [
        f"{n_users} users",
        f"{n_movies} movies",
        f"{len(rows)} ratings",
    ]


def test_folds_split_latest_ratings_evenly(awkward, tmp_path):
    rows = releases.write_folds(awkward.ratings, str(tmp_path / "folds")).collect()
    assert_same_rows([row[:4] for row in rows], latest_rows(awkward.ratings))
    groups = [
        rows,
        *group_rows(rows, position=1).values(),
        *group_rows(rows, position=2).values(),
    ]
    for fold in range(1, 6):
        assert_split_files(tmp_path / "folds", rows, fold)
        for group in groups:
            assert abs(
                sum(row.test_fold == fold for row in group) - len(group) / 5
            ) <= 3 * math.sqrt(len(group))


def test_each_holdout_set_has_ten_ratings_per_user_with_at_least_twenty(
    awkward, tmp_path
):
    rows = releases.write_holdout_splits(
        awkward.ratings, str(tmp_path / "holdout")
    ).collect()
    assert_same_rows([row[:4] for row in rows], latest_rows(awkward.ratings))
    assert {19, 20} <= {len(user_rows) for user_rows in group_rows(rows).values()}
    for user_rows in group_rows(rows).values():
        assert Counter(row.test_set for row in user_rows if row.test_set) == (
            {"a": 10, "b": 10} if len(user_rows) >= 20 else {}
        )
    for split in "ab":
        assert_split_files(tmp_path / "holdout", rows, split)


def test_sample_contains_all_rows_of_sampled_users(awkward, tmp_path):
    rows = releases.write_user_sample(
        awkward.ratings, str(tmp_path / "sample"), one_in=3
    ).collect()
    users = group_rows(rows, position=0)
    movies = group_rows(rows, position=1)
    assert_same_rows(
        rows, [row for row in awkward.ratings.collect() if row.user_id in users]
    )
    assert any(row.rating is None for row in rows)
    totals = [f"{len(users)} users", f"{len(movies)} movies", f"{len(rows)} ratings"]
    assert read_text(tmp_path / "sample" / "totals.txt") == totals
