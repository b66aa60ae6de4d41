"""Tests for the physical plan properties that the library relies on at scale."""

import re

from reelmark.analytics import genres, movies, users
from reelmark.operators import skew
from reelmark.operators.ranking import top_n, top_n_per_group
from reelmark.operators.ratings import latest_ratings, movie_totals
from reelmark.operators.skew import HotKeys
from reelmark.sources.lines import filter_accepted, read_lines
from reelmark.sources.rating_lines import parse_valid
from tests.comparing import get_physical_plan


def test_movie_totals_read_two_columns_and_shuffle_once(sample):
    plan = get_physical_plan(
        top_n(movie_totals(sample.ratings), 10, ["avg_rating", "movie_id"])
    )
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    assert "GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)" in plan
    assert (
        plan.count("Exchange") == 1
        and "partial_count" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_top_n_avoids_sort_merge_join_with_catalog(sample, as_if_large):
    assert "SortMergeJoin" not in get_physical_plan(
        movies.get_lowest_rated_movies(movie_totals(sample.ratings), sample.movies, 10)
    )


def test_latest_ratings_use_partial_aggregation_without_sorting(sample):
    plan = get_physical_plan(latest_ratings(sample.ratings))
    assert plan.count("Exchange") == 1 and "partial_max" in plan and "Sort" not in plan


def test_top_n_per_group_applies_group_limit_before_shuffle(sample):
    pre_shuffle_plan = get_physical_plan(
        top_n_per_group(sample.ratings, ["movie_id"], 10, ["user_id"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_per_user_reports_shuffle_by_user_only_once(sample, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 10**6)
    favorites = genres.get_favorite_genres(sample.ratings, sample.movies, sample.genres)
    for report in (
        favorites,
        users.build_rating_profiles(sample.ratings),
        users.compute_cohort_retention(sample.ratings),
    ):
        assert get_physical_plan(report).count("hashpartitioning(user_id") == 1


def test_parser_splits_each_line_only_once(spark, sample):
    assert (
        get_physical_plan(
            filter_accepted(parse_valid(read_lines(spark, sample.path("rating_lines"))))
        ).count("split(")
        == 1
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ratings = session.range(600_000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 7, id % 10000) AS movie_id"
    )
    totals = ratings.groupBy("movie_id").count().hint("merge")
    joined = HotKeys.find(ratings, "movie_id").join(
        ratings, totals, spread_by="user_id"
    )
    partition_sizes = [
        size
        for _, size in joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 60_000
