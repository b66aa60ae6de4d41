"""Streaming jobs that fail around a commit and restart must produce the same tables as an uninterrupted run."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from reelmark.plans import streams
from reelmark.session import CLUSTER_SETTINGS, shuffle_partitions
from reelmark.sources.dataset import FEED_SCHEMA
from reelmark.streaming import events, totals, users
from reelmark.streaming.replay import get_streaming_session
from tests import awkward_data
from tests.brute_force import group_rows, rmse, collect_vectors
from tests.comparing import query_duckdb, assert_matches_sql
from tests.stops import stopped
from tests.tables import write_rows, write_text

BATCHES = [
    rows
    for _, rows in sorted(
        group_rows(awkward_data.generate_tables()["rating_feed"], position=6).items()
    )
]


class StreamingJobPaths:
    """Landing and output directories for a streaming job."""

    def __init__(self, base_dir: Path) -> None:
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")

    def process(self, start_job: Callable) -> None:
        """Start the job and wait until it has processed all files in the landing directory."""
        for query in reversed(
            start_job(landing=str(self.landing), output=self.output, once=True)
        ):
            query.awaitTermination()

    def feed_with_stops(self, start_job: Callable) -> None:
        """Process the feed, injecting one failure just after a commit (so Spark replays the batch) and one before."""
        write_rows(self.landing / "1.parquet", FEED_SCHEMA, BATCHES[0])
        self.process(start_job)
        write_rows(self.landing / "2.parquet", FEED_SCHEMA, BATCHES[1])
        with stopped("batch-1", after_rename=True):
            self.process(start_job)
        write_rows(self.landing / "3.parquet", FEED_SCHEMA, BATCHES[2])
        with stopped("batch-2"):
            self.process(start_job)
        self.process(start_job)


@pytest.fixture
def run(tmp_path) -> StreamingJobPaths:
    return StreamingJobPaths(tmp_path)


def read_side_output_ids(
    spark, run: StreamingJobPaths, output_name: str
) -> list[tuple]:
    return sorted(
        spark.read.parquet(f"{run.output}/{output_name}").select("feed_id").collect()
    )


def test_local_replay_uses_one_state_partition_per_core_without_modifying_session(
    spark,
):
    assert get_streaming_session(spark) is spark
    base_session = spark.newSession()
    base_session.conf.set("spark.sql.shuffle.partitions", "200")
    base_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    replay_session = get_streaming_session(base_session)
    assert (shuffle_partitions(base_session), shuffle_partitions(replay_session)) == (
        200,
        spark.sparkContext.defaultParallelism,
    )
    assert replay_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_histogram_is_published_after_each_batch(spark, run):
    start_job = partial(totals.start_histogram, spark)
    # The input intentionally includes invalid lines.
    write_text(run.landing / "a.txt", ["1\t1\t+4\t1", "x"])
    with stopped("batch-0", after_rename=True):
        run.process(start_job)
    assert totals.read_histogram(spark, run.output).collect() == [(4, 1, 1.0)]
    write_text(
        run.landing / "b.txt", ["1\t1\t4\t1", "1\t1\t4\t1", "1\t1\t2\t1", "1\t1\t9\t1"]
    )
    run.process(start_job)
    assert sorted(totals.read_histogram(spark, run.output).collect()) == [
        (2, 1, 0.25),
        (4, 3, 0.75),
    ]
    rejected_df = spark.read.parquet(f"{run.output}/rejected").select(
        "file_name", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        ("a.txt", "field_count"),
        ("b.txt", "out_of_range"),
    ]


def test_worst_movies(spark, awkward, run):
    run.feed_with_stops(
        partial(totals.start_worst_movies, awkward.ratings, awkward.movies)
    )
    assert_matches_sql(
        totals.read_worst_movies(spark, run.output),
        awkward.folder,
        streams.STREAM_WORST_POPULAR_MOVIES_SQL,
    )


def test_daily_genres_and_late_rows(spark, awkward, run):
    run.feed_with_stops(
        partial(totals.start_daily_genres, awkward.movies, awkward.genres)
    )
    assert_matches_sql(
        totals.read_daily_genres(spark, run.output),
        awkward.folder,
        streams.STREAM_DAILY_GENRE_RATINGS_SQL,
    )
    late_ids_sql = """SELECT feed_id FROM rating_feed
              WHERE rating BETWEEN 1 AND 5 AND epoch_us(arrived_at) > (rated_at + 604800) * 1000000 ORDER BY 1"""
    assert read_side_output_ids(spark, run, "late") == query_duckdb(
        awkward.folder, late_ids_sql
    )


def test_trending(spark, awkward, run):
    run.feed_with_stops(partial(totals.start_trending, awkward.movies))
    assert_matches_sql(
        totals.read_trending(spark, run.output),
        awkward.folder,
        streams.STREAM_TRENDING_MOVIES_SQL,
    )


def test_sessions(spark, awkward, run):
    run.feed_with_stops(partial(users.start_sessions, spark))
    assert_matches_sql(
        users.read_sessions(spark, run.output),
        awkward.folder,
        streams.STREAM_RATING_SESSIONS_SQL,
    )


def test_profiles(spark, awkward, run):
    run.feed_with_stops(partial(users.start_profiles, spark))
    assert_matches_sql(
        users.read_profiles(spark, run.output),
        awkward.folder,
        streams.STREAM_USER_PROFILES_SQL,
    )


def test_unique_ratings_with_cluster_state_store(spark, awkward, run):
    session = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        session.conf.set(key, value)
    run.feed_with_stops(partial(events.start_unique_ratings, session))
    assert_matches_sql(
        events.read_unique_ratings(spark, run.output),
        awkward.folder,
        streams.STREAM_UNIQUE_RATINGS_SQL,
    )
    invalid_ids_sql = "SELECT feed_id FROM rating_feed WHERE coalesce(rating, 0) NOT BETWEEN 1 AND 5 ORDER BY 1"
    assert read_side_output_ids(spark, run, "rejected") == query_duckdb(
        awkward.folder, invalid_ids_sql
    )


def test_milestones(spark, awkward, run):
    run.feed_with_stops(partial(events.start_milestones, awkward.ratings))
    assert_matches_sql(
        events.read_milestones(spark, run.output),
        awkward.folder,
        streams.STREAM_POPULARITY_MILESTONES_SQL,
    )


def test_batches_in_one_file_are_processed_in_order(spark, awkward, run):
    write_rows(
        run.landing / "all.parquet",
        FEED_SCHEMA,
        [row for rows in reversed(BATCHES) for row in rows],
    )
    run.process(partial(events.start_milestones, awkward.ratings))
    assert_matches_sql(
        events.read_milestones(spark, run.output),
        awkward.folder,
        streams.STREAM_POPULARITY_MILESTONES_SQL,
    )


def test_model_monitor_scores_each_valid_row_exactly_once(
    spark, model, model_path, run
):
    run.feed_with_stops(partial(events.start_model_monitor, spark, model_path))
    rows = sorted(events.read_model_scores(spark, run.output).collect())
    valid_ids = sorted(
        row[0] for batch in BATCHES for row in batch if row[3] in range(1, 6)
    )
    assert [row.feed_id for row in rows] == valid_ids

    user_vectors = collect_vectors(model.users)
    movie_vectors = collect_vectors(model.movies)
    for row in rows:
        assert row.is_scored == (
            row.user_id in user_vectors and row.movie_id in movie_vectors
        )
        expected = (
            user_vectors[row.user_id] @ movie_vectors[row.movie_id]
            if row.is_scored
            else None
        )
        assert row.prediction == pytest.approx(expected, abs=1e-5)

    metrics = {
        row.batch_no: (row.rmse, row.unscored_share)
        for row in events.read_model_errors(spark, run.output).collect()
    }
    assert len(metrics) == len(BATCHES)
    for batch_no, batch in group_rows(rows, position=1).items():
        scored_rows = [row for row in batch if row.is_scored]
        expected_rmse = rmse(
            (row.prediction for row in scored_rows), (row.rating for row in scored_rows)
        )
        assert metrics[batch_no] == pytest.approx(
            (expected_rmse, 1 - len(scored_rows) / len(batch))
        )
