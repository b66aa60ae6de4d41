"""Tests for the shuffle, disk and memory usage of training. All ratings are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelmark.functions.packing import narrowed, pack_arrays, unpack_arrays
from reelmark.recommender import training
from reelmark.recommender.blocks import Block, init_vectors
from reelmark.recommender.model import ALSSettings
from tests.costs import bytes_written, recorded_stages


@pytest.fixture
def ratings(spark, monkeypatch):
    monkeypatch.setattr(training, "LARGEST_BLOCK", 7_500)
    movie_id_expr = "pmod(hash(id), 50L) AS movie_id"
    return spark.range(60_000).selectExpr(
        "id div 12 AS user_id", movie_id_expr, "1 + pmod(hash(id, 1), 5) AS rating"
    )


def test_user_vectors_are_not_shuffled_to_popular_movies(spark, ratings):
    with recorded_stages(spark) as stages:
        training.train(ratings)
    assert bytes_written(stages) < 60 * 60_000


@pytest.mark.parametrize(
    "values",
    [[], [0, 255], [256], [-1], [2**31], [-(2**63), 2**63 - 1], [0.5], [1e300, 3.0]],
)
def test_packing_round_trip_is_lossless(values):
    (restored,) = unpack_arrays(pa.scalar(pack_arrays([narrowed(np.array(values))])))
    assert restored.tolist() == values


def test_implicit_training_has_low_write_overhead_over_explicit(spark, ratings):
    def measure_bytes_written(implicit: bool) -> int:
        with recorded_stages(spark) as stages:
            training.train(
                ratings, settings=ALSSettings(iterations=2, implicit=implicit)
            )
        return bytes_written(stages)

    assert measure_bytes_written(implicit=True) < 1.2 * measure_bytes_written(
        implicit=False
    )


def test_building_block_and_messages_has_bounded_peak_memory_per_rating():
    n, rng = 400_000, np.random.default_rng(1)
    # Arrow imports pandas when it creates its first array; keep that import out of the measurement.
    pa.array([0])
    tracemalloc.start()
    try:
        columns = {
            name: rng.integers(2**40, 2**40 + n // 14, n) for name in ("id", "partner")
        }
        columns |= {
            "partner_block": (columns["partner"] % 36).astype("u1"),
            "is_lent": np.zeros(n, bool),
        }
        columns |= {"n_ratings": np.ones(n, "u1"), "rating_sum": np.full(n, 3, "u1")}
        block = Block.of(columns)
        build_peak_bytes = tracemalloc.get_traced_memory()[1]
        block.mail(init_vectors(block.ids, ALSSettings()), ALSSettings(), 0, 36)
        message_peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (block.n_ratings.sum(), block.rating_sum.sum()) == (n, 3 * n)
    assert build_peak_bytes < 50 * n and message_peak_bytes < 55 * n


def test_stored_ratings_produce_same_model_without_being_copied(spark, ratings):
    def fit_and_measure(**options) -> tuple[list, int]:
        with recorded_stages(spark) as stages:
            model = training.train(
                ratings, settings=ALSSettings(iterations=1), **options
            )
        return sorted(model.vectors.collect()), bytes_written(stages)

    (default_vectors, default_bytes), (stored_vectors, stored_bytes) = (
        fit_and_measure(),
        fit_and_measure(is_stored=True),
    )
    assert stored_vectors == default_vectors and stored_bytes < default_bytes - 60_000


@pytest.mark.parametrize("implicit", [False, True])
def test_more_blocks_than_cores_produce_same_model_with_low_write_overhead(
    spark, monkeypatch, implicit
):
    movie_id_expr = "pmod(hash(id), if(id % 2 = 0, 80L, 3000L)) AS movie_id"
    ratings = spark.range(60_000).selectExpr(
        "id div 20 AS user_id", movie_id_expr, "1 + pmod(hash(id, 1), 5) AS rating"
    )
    monkeypatch.setattr(training, "SMALLEST_BLOCK", 100)

    def fit_and_measure(n_blocks: int) -> tuple[np.ndarray, int]:
        monkeypatch.setattr(training, "LARGEST_BLOCK", 60_000 // n_blocks)
        with recorded_stages(spark) as stages:
            model = training.train(
                ratings,
                settings=ALSSettings(iterations=3, implicit=implicit),
                is_stored=True,
            )
        rows = [
            [row.entity_id, row.n_ratings, *row.factors]
            for row in sorted(model.vectors.collect())
        ]
        return np.array(rows), bytes_written(stages)

    (two_block_rows, two_block_bytes), (six_block_rows, six_block_bytes) = (
        fit_and_measure(2),
        fit_and_measure(6),
    )
    assert (
        np.allclose(six_block_rows, two_block_rows, rtol=0, atol=1e-4)
        and six_block_bytes < 1.15 * two_block_bytes
    )


def test_movies_with_shared_raters_avoid_shuffling_equations_larger_than_user_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "SMALLEST_BLOCK", 100)
    movie_id_expr = "pmod(hash(id), 1000L) AS movie_id"
    ratings = spark.range(60_000).selectExpr(
        "id div 60 AS user_id", movie_id_expr, "1 + pmod(hash(id, 1), 5) AS rating"
    )
    with recorded_stages(spark) as stages:
        model = training.train(ratings, is_stored=True)
    assert sum(row.n_ratings for row in model.vectors.collect()) == 2 * 60_000
    assert bytes_written(stages) < 40 * 60_000
