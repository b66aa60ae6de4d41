"""Tests for single-block and multi-block ALS training against NumPy least squares and holdout accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from reelmark.operators import skew
from reelmark.operators.ratings import valid_ratings
from reelmark.recommender import blocks, training
from reelmark.recommender.model import Model, ALSSettings
from reelmark.recommender.training import train
from tests.brute_force import (
    assert_close_vectors,
    solve_user_vector,
    group_rows,
    rmse,
    valid_rows,
    collect_vectors,
)
from tests.comparing import get_physical_plan
from tests.stops import stopped


@pytest.fixture
def many_blocks(as_if_large, monkeypatch):
    monkeypatch.setattr(training, "SMALLEST_BLOCK", 100)
    monkeypatch.setattr(training, "LARGEST_BLOCK", 400)
    monkeypatch.setattr(blocks, "_IDS_AT_ONCE", 7)


@pytest.fixture(params=["one block", "many blocks and hot ids"])
def each_way(request):
    if request.param != "one block":
        request.getfixturevalue("many_blocks")


@pytest.mark.parametrize("implicit", [False, True])
def test_all_ids_have_vectors_and_user_vectors_match_least_squares(
    awkward, each_way, implicit
):
    model = train(
        valid_ratings(awkward.ratings),
        settings=ALSSettings(rank=4, iterations=1, implicit=implicit),
    )
    rows = valid_rows(awkward.ratings)
    counts = Counter(("user", row[0]) for row in rows) + Counter(
        ("movie", row[1]) for row in rows
    )
    assert sorted(row[:3] for row in model.vectors.collect()) == sorted(
        (*key, n) for key, n in counts.items()
    )
    user_vectors = collect_vectors(model.users)
    movie_vectors = collect_vectors(model.movies)
    for user, user_ratings in group_rows(rows).items():
        assert_close_vectors(
            user_vectors[user], solve_user_vector(user_ratings, movie_vectors, implicit)
        )


def test_recovers_synthetic_preferences_on_holdout_pairs(spark, each_way):
    ratings = (
        spark.range(20_000)
        .selectExpr("id div 100 AS u", "id % 100 AS m")
        .filter("pmod(hash(u, m), 10) < 6")
        .selectExpr(
            "shiftleft(u, 33) AS user_id",
            "-m AS movie_id",
            "double(1 + 0.4 * (7 * u % 5) + 0.4 * (3 * m % 5)) AS rating",
            "(13 * u + 5 * m) % 7 = 6 AS is_test",
        )
    )
    scored_rows = (
        train(ratings.filter("NOT is_test")).score(ratings.filter("is_test")).collect()
    )
    assert (
        rmse(
            (row.prediction for row in scored_rows), (row.rating for row in scored_rows)
        )
        < 0.1
    )


def test_model_is_independent_of_block_partitioning(awkward, request):
    def fit_factors() -> np.ndarray:
        model = train(
            valid_ratings(awkward.ratings), settings=ALSSettings(rank=3, iterations=6)
        )
        return np.array([row.factors for row in sorted(model.vectors.collect())])

    single_block_factors = fit_factors()
    request.getfixturevalue("many_blocks")
    assert np.allclose(fit_factors(), single_block_factors, atol=1e-4)


def test_hot_key_does_not_skew_blocks_and_pairs_are_shuffled_once_per_side(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 200)
    monkeypatch.setattr(training, "LARGEST_BLOCK", 1_000)
    ratings = spark.range(12_000).selectExpr(
        "id div 3 AS user_id", "if(id % 3 = 0, 7, id % 499) movie_id", "3 rating"
    )
    training_set = training.TrainingSet(ratings)
    plans = []
    packed_blocks = pa.concat_tables(
        [training_set._users.toArrow(), training_set._movies.toArrow()]
    )["packed"]
    assert (
        max(len(blocks.Block.unpacked(block).owner) for block in packed_blocks) < 1_300
    )

    def execute_and_capture_plan(checkpoint, messages_df):
        messages_df.collect()
        plans.append(get_physical_plan(messages_df).split("Initial Plan")[0])
        return messages_df

    monkeypatch.setattr(
        training.IterationCheckpoint, "replace", execute_and_capture_plan
    )
    training_set.fit(ALSSettings(iterations=3))
    assert plans[0].count("FileScan") == 2 and plans[0].count("ReusedExchange") == 4


def test_trains_when_one_side_has_fewer_ids_than_blocks(spark, many_blocks):
    ratings = spark.range(3_000).selectExpr(
        "id div 3 AS user_id", "id % 3 AS movie_id", "3 AS rating"
    )
    assert train(ratings, settings=ALSSettings(iterations=1)).vectors.count() == 1_003


def test_fits_outlier_rating_unclipped_without_degrading_other_users(spark):
    normal_df = spark.range(300).selectExpr(
        "id div 5 AS user_id", "id % 5 AS movie_id", "1 + (id + id div 5) % 5 rating"
    )
    outlier_df = spark.sql(
        "SELECT 99L AS user_id, 0L AS movie_id, 1672531200L AS rating"
    )
    scored_rows = (
        train(normal_df.union(outlier_df))
        .score(normal_df.filter("user_id = 0").union(outlier_df))
        .collect()
    )
    assert [row.prediction for row in scored_rows] == pytest.approx(
        [row.rating for row in scored_rows], rel=0.05, abs=1
    )


def test_ids_do_not_share_vectors_at_32_bit_collision_scale(spark):
    user_id_expr = "if(id % 3 = 0, shiftleft(id, 32), id) AS user_id"
    ratings = spark.range(300_000).selectExpr(
        user_id_expr, "id % 9 AS movie_id", "pmod(hash(id), 5) + 1 AS rating"
    )
    scored_df = train(ratings, settings=ALSSettings(rank=1, iterations=1)).score(
        ratings
    )
    # For a user with one rating, regularization shrinks the prediction by a factor that depends only on the movie.
    spread_df = scored_df.groupBy("movie_id").agg(
        expr("max(prediction / rating) / min(prediction / rating)")
    )
    assert scored_df.filter("status = 'scored'").count() == 300_000
    assert [spread for _, spread in spread_df.collect()] == pytest.approx(
        [1] * 9, rel=1e-5
    )


def test_model_save_is_atomic(spark, model, tmp_path):
    path = str(tmp_path / "model")
    tuned = Model(model.vectors, ALSSettings(regularization=0.5, seed=1))
    with stopped():
        tuned.save(path)
    assert not list(tmp_path.iterdir())
    tuned.save(path)
    loaded = Model.load(spark, path)
    assert (loaded.settings, sorted(loaded.vectors.collect())) == (
        tuned.settings,
        sorted(model.vectors.collect()),
    )


def test_settings_must_be_positive():
    with pytest.raises(ValueError):
        ALSSettings(regularization=0)
