"""Task sizes stay bounded even when the session has few shuffle partitions. All ratings are synthetic."""

import pytest

from reelmark.analytics import vote_stuffing
from reelmark.jobs import releases
from reelmark.jobs.integrity import detect_vote_stuffing
from reelmark.operators import skew
from tests.costs import max_rows_per_task, recorded_stages


@pytest.fixture
def ratings(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 2_000, raising=False)
    monkeypatch.setattr(skew, "_TASK_BYTES", 16_384, raising=False)
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_min_size = spark.conf.get(min_size_key)
    spark.conf.set(min_size_key, "1k")
    columns = (
        "id % 800 AS user_id",
        "pmod(hash(id), 900L) AS movie_id",
        "3 AS rating",
        "1 + 9999 * id AS rated_at",
    )
    yield spark.range(24_000).selectExpr(*columns)
    spark.conf.set(min_size_key, original_min_size)


def test_holdout_splits_limit_task_size(spark, ratings, tmp_path):
    with recorded_stages(spark) as stages:
        releases.write_holdout_splits(ratings, str(tmp_path / "splits"))
    assert max_rows_per_task(stages) <= 2_000


def test_build_release_limits_task_size(spark, ratings, awkward, tmp_path):
    with recorded_stages(spark) as stages:
        releases.build_release(
            ratings, awkward.raters, awkward.movies, str(tmp_path / "release")
        )
    assert max_rows_per_task(stages) <= 2_000


def test_vote_stuffing_detection_limits_task_size_and_preserves_session_conf(
    spark, ratings, awkward
):
    original_conf = spark.conf.getAll
    with recorded_stages(spark) as stages:
        evidence = vote_stuffing.Evidence.of(ratings)
        vote_stuffing.rank_without_suspects(
            evidence, vote_stuffing.score_accounts(evidence, awkward.raters)
        )
    assert max_rows_per_task(stages) < 8_000 and spark.conf.getAll == original_conf


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_build_release_limits_task_size_without_broadcast_joins(
    spark, ratings, awkward, no_broadcasts, tmp_path
):
    profile_columns = (
        "30 AS age",
        "'F' AS gender",
        "'artist' AS occupation",
        "'00000' AS zip_code",
    )
    raters = spark.range(800).selectExpr("id AS user_id", *profile_columns)
    original_conf = spark.conf.getAll
    with recorded_stages(spark) as stages:
        release_rows = releases.build_release(
            ratings, raters, awkward.movies, str(tmp_path / "release")
        ).collect()
    assert sorted(row[:2] for row in release_rows) == sorted(
        {row[:2] for row in ratings.collect()}
    )
    assert max_rows_per_task(stages) < 2_500 and spark.conf.getAll == original_conf


def test_find_collusion_rings_limits_task_size(spark, ratings, no_broadcasts):
    user_pairs = (
        spark.range(12_000)
        .filter("id % 4 > 0")
        .selectExpr("id AS user_id", "id - id % 4 AS partner")
    )
    duplicates = user_pairs.withColumnRenamed("partner", "original").limit(0)
    evidence = vote_stuffing.Evidence(
        ratings, ratings, duplicates, user_pairs, n_bystanders=0, n_ratings=24_000
    )
    with recorded_stages(spark) as stages:
        rings = vote_stuffing.find_collusion_rings(evidence).collect()
    assert sorted(map(tuple, rings)) == [
        (user, user - user % 4, 4) for user in range(12_000)
    ]
    assert max_rows_per_task(stages) < 4_000


def test_ranking_large_catalog_without_suspects_limits_task_size(
    spark, ratings, awkward, tmp_path
):
    large_catalog_ratings = ratings.withColumn("movie_id", ratings.rated_at)
    original_conf = spark.conf.getAll
    ranking = detect_vote_stuffing(
        large_catalog_ratings, awkward.raters, str(tmp_path / "record")
    )
    assert sorted(row.place for row in ranking.collect()) == list(range(1, 24_001))
    assert len(ranking.inputFiles()) >= 12 and spark.conf.getAll == original_conf
