"""Check block-based scoring against join-based scoring. All vectors and pairs are synthetic."""

from collections import Counter

import pytest

from reelmark.recommender import lookup
from reelmark.recommender.model import Model, ALSSettings

IDS = [-(2**63), -1, 0, 1, 2, 2**53, 2**53 + 1, 2**63 - 1]


@pytest.fixture(autouse=True, params=["one block", "many blocks"])
def each_way(request, monkeypatch):
    if request.param == "many blocks":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(lookup, "SMALLEST_BLOCK", 1)
        monkeypatch.setattr(lookup, "LARGEST_BLOCK", 20)


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory) -> Model:
    rows = [
        (side, entity_id, 1, [i / 7, len(side) / 3])
        for side in ("user", "movie")
        for i, entity_id in enumerate(IDS)
    ]
    vectors = spark.createDataFrame(
        rows, "side STRING, entity_id BIGINT, n_ratings BIGINT, factors ARRAY<FLOAT>"
    )
    return Model(vectors, ALSSettings(rank=2)).save(
        str(tmp_path_factory.mktemp("small") / "model")
    )


def assert_block_scores_match_join(model: Model, pairs) -> None:
    block_scores = model.score(pairs, in_blocks=True)
    join_scores = model.score(pairs)
    assert block_scores.dtypes == join_scores.dtypes
    assert Counter(block_scores.collect()) == Counter(join_scores.collect())


def test_preserves_rows_and_schema_for_duplicate_unknown_null_and_extreme_ids(
    spark, small_model
):
    requested_ids = [*IDS, 99, None]
    rows = [
        (label, user, movie)
        for user in requested_ids
        for movie in requested_ids
        for label in ("seen", "seen", None)
    ]
    assert_block_scores_match_join(
        small_model,
        spark.createDataFrame(rows, "block STRING, user_id BIGINT, movie_id BIGINT"),
    )


@pytest.mark.parametrize(
    "ids", [(0, 0), (0, 3), (50, 53)], ids=["no pairs", "known ids", "no vectors"]
)
def test_handles_empty_pairs_missing_vectors_and_int32_ids(spark, small_model, ids):
    assert_block_scores_match_join(
        small_model,
        spark.range(*ids).selectExpr("int(id) AS user_id", "int(id) AS movie_id"),
    )
