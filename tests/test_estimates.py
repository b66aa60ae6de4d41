"""Check sketches against exact counts, using data large enough that the results are approximate."""

import itertools

import pytest
from pyspark.sql.functions import expr

from reelmark.analytics import estimates
from reelmark.plans.sql_parts import DATED_CTE, MOVIE_GENRES_CTE, RATED_MONTH
from tests.brute_force import group_rows, valid_rows
from tests.comparing import query_duckdb

EXACT_AUDIENCES_SQL = f"""
WITH {DATED_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, coalesce(label, 'all'), count(*), count(DISTINCT user_id)
FROM (SELECT *, {RATED_MONTH} AS label FROM dated) JOIN movie_genres USING (movie_id) GROUP BY genre, ROLLUP (label)
"""


@pytest.fixture(params=["awkward", "larger_sample"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_user_estimates_are_within_five_percent(data, tmp_path):
    rows = sorted(
        estimates.store_audiences(
            data.ratings, data.movies, data.genres, str(tmp_path / "out")
        ).collect()
    )
    exact_rows = sorted(query_duckdb(data.folder, EXACT_AUDIENCES_SQL))
    assert [row[:3] for row in rows] == [row[:3] for row in exact_rows]
    assert [row.approx_users for row in rows] == pytest.approx(
        [row[3] for row in exact_rows], rel=0.05
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(data):
    valid_ratings = valid_rows(data.ratings)
    user_groups = group_rows(valid_ratings, position=0).values()
    movie_groups = group_rows(valid_ratings, position=1).values()
    metrics = {
        "ratings_per_user": [len(rows) for rows in user_groups],
        "ratings_per_movie": [len(rows) for rows in movie_groups],
        "movie_average": [
            sum(row[2] for row in rows) / len(rows) for rows in movie_groups
        ],
    }
    rows = estimates.compute_activity_quantiles(data.ratings).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(metrics, estimates.PERCENTILES)
    )
    for metric, pct, n_values, estimate in rows:
        values = metrics[metric]
        assert n_values == len(values) and estimate in values
        assert 100 * sum(value < estimate for value in values) / n_values <= pct + 0.5
        assert 100 * sum(value <= estimate for value in values) / n_values >= pct - 0.5


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, order):
    movie_id_expr = "CASE WHEN id < 400 THEN -1 WHEN id < 599 THEN -2 WHEN id < 14000 THEN shiftleft(7L, 40) ELSE id END"
    ratings = (
        spark.range(40_100)
        .orderBy(expr(order))
        .selectExpr(f"{movie_id_expr} movie_id", "if(id < 40000, 3, 0) rating")
    )
    heavy_hitters = estimates.find_heavy_hitters(ratings, min_share=0.01).collect()
    assert {row.movie_id: row.approx_ratings for row in heavy_hitters} == pytest.approx(
        {-1: 400, 7 << 40: 13_401}, abs=200
    )
    assert {row.total_ratings for row in heavy_hitters} == {40_000}
