"""Tests for the shuffle cost of serving a large model. All vectors, ratings and titles are synthetic."""

import pytest

from reelmark.jobs.models import serve_requests
from reelmark.operators import skew
from reelmark.plans import models
from reelmark.recommender.model import Model, ALSSettings
from tests.costs import bytes_written, recorded_stages

N_USERS, N_MOVIES = 5_000, 30


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def large_model(spark, tmp_path) -> Model:
    """Build a rank-1 model that predicts ``user_id * movie_id``, with IDs starting at 1."""
    columns = "id AS entity_id", "200L AS n_ratings", "array(float(id)) AS factors"
    users = spark.range(1, N_USERS + 1).selectExpr("'user' AS side", *columns)
    movies = spark.range(1, N_MOVIES + 1).selectExpr("'movie' AS side", *columns)
    return Model(users.union(movies), ALSSettings(rank=1)).save(str(tmp_path / "model"))


def max_rows_shuffled(stages) -> int:
    return max(stage.rows_fetched for stage in stages)


def test_small_batch_is_scored_without_shuffling_full_model(spark, large_model):
    batch = spark.sql(
        "SELECT * FROM VALUES (2L, 3L), (2L, 3L), (0L, 3L), (2L, NULL) AS batch(user_id, movie_id)"
    )
    with recorded_stages(spark) as stages:
        scored = (
            large_model.for_pairs(batch)
            .score(batch)
            .select("status", "prediction")
            .collect()
        )
    assert sorted(map(tuple, scored)) == [
        ("new_movie", None),
        ("new_user", None),
        ("scored", 6),
        ("scored", 6),
    ]
    assert max_rows_shuffled(stages) < 20 and bytes_written(stages) < 10_000


@pytest.fixture
def titles(spark):
    return spark.range(1, N_MOVIES).selectExpr(
        "id AS movie_id", "'Film ' || id AS title"
    )


def test_serving_shuffles_only_requested_user_vectors(
    spark, large_model, titles, tmp_path
):
    requests = spark.sql("SELECT 2L AS user_id, 3L AS movie_id")
    with recorded_stages(spark) as stages:
        responses = serve_requests(
            large_model, requests, requests, titles, str(tmp_path / "answers"), n=1
        ).collect()
    assert sorted((row.request, row.title, row.prediction) for row in responses) == [
        ("list", None, 60),
        ("pair", "Film 3", 6),
    ]
    assert max_rows_shuffled(stages) < 100


def test_pair_scoring_shuffles_only_feed_user_vectors(
    spark, awkward, large_model, monkeypatch
):
    monkeypatch.setattr(models, "_trained", lambda data: large_model)
    with recorded_stages(spark) as stages:
        drop_policy_rows = [
            row
            for row in models.als_pair_scores(spark, awkward.folder).collect()
            if row.cold_start == "drop"
        ]
    assert drop_policy_rows and all(
        row.prediction == row.user_id * row.movie_id for row in drop_policy_rows
    )
    assert max_rows_shuffled(stages) < N_USERS


def test_recommendations_join_titles_without_shuffling_catalog(
    spark, large_model, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "_trained", lambda data: large_model)
    catalog = (
        spark.range(20_000)
        .filter(f"id <> {N_MOVIES}")
        .selectExpr("id AS movie_id", "'Film ' || id AS title")
    )
    catalog.write.parquet(str(tmp_path / "movies.parquet"))
    spark.range(1, 3).toDF("user_id").write.parquet(
        str(tmp_path / "target_users.parquet")
    )
    with recorded_stages(spark) as stages:
        rows = sorted(models.als_recommendation_rows(spark, str(tmp_path)).collect())
    assert [row.title for row in rows] == 2 * [
        None,
        *(f"Film {N_MOVIES - offset}" for offset in range(1, 20)),
    ]
    assert bytes_written(stages) < 20_000
