"""Append-only streams: deduplicated ratings, milestones and model scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from reelmark.operators.ranking import top_n_per_group
from reelmark.operators.ratings import (
    count_and_sum,
    is_valid_rating,
    movie_totals,
    sum_columns,
    valid_ratings,
)
from reelmark.recommender.model import Model
from reelmark.session import run_concurrently
from reelmark.sources.dataset import RATING_COLUMNS, RATINGS_SCHEMA
from reelmark.storage.commits import KeyedTable, CommitStore
from reelmark.storage.scratch import temporary_tables, write_table
from reelmark.streaming.runtime import commit_each_batch, read_feed, start_side_output
from reelmark.thresholds import CANDIDATE_THRESHOLD, POPULARITY_THRESHOLD

UNIQUE_SCHEMA = f"feed_id BIGINT, {RATINGS_SCHEMA}, batch_no INT"
MILESTONES_SCHEMA = (
    "movie_id BIGINT, threshold INT, feed_id BIGINT, batch_no INT, avg_rating DOUBLE"
)
SCORES_SCHEMA = "feed_id BIGINT, batch_no INT, user_id BIGINT, movie_id BIGINT, rating INT, is_scored BOOLEAN, prediction FLOAT"
ERRORS_SCHEMA = "batch_no INT, n_ratings BIGINT, n_scored BIGINT, squared_error DOUBLE, rmse DOUBLE, unscored_share DOUBLE"

MILESTONES = (POPULARITY_THRESHOLD, CANDIDATE_THRESHOLD)


def start_unique_ratings(
    spark: SparkSession, landing: str, output: str, once: bool = False
) -> list[StreamingQuery]:
    """Append the first occurrence of each rating to a table and route invalid rows to ``rejected``.

    Duplicates can arrive arbitrarily late, so state is retained for every rating. ``dropDuplicates`` would
    keep an arbitrary copy within a micro-batch; the aggregation selects the earliest. ``current_timestamp``
    is constant within a micro-batch, so a rating is new if its minimum and maximum ``seen_at`` are equal.
    """
    feed = read_feed(spark, landing)
    deduplicated = (
        valid_ratings(feed)
        .withColumn("seen_at", current_timestamp())
        .groupBy(*RATING_COLUMNS)
        .agg(
            F.min(struct("batch_no", "feed_id")).alias("first"),
            expr("min(seen_at) = max(seen_at) AS is_new"),
        )
        .filter("is_new")
        .select("first.feed_id", *RATING_COLUMNS, "first.batch_no")
    )

    def append_batch(batch: DataFrame, commit_path: str) -> None:
        batch.write.parquet(f"{commit_path}/ratings")

    return [
        commit_each_batch(
            deduplicated, CommitStore(spark, output), append_batch, once, "update"
        ),
        start_side_output(feed.filter(~is_valid_rating()), output, "rejected", once),
    ]


def read_unique_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated ratings written by :func:`start_unique_ratings`."""
    return CommitStore(spark, output).appended("ratings", UNIQUE_SCHEMA)


def start_milestones(
    ratings: DataFrame, landing: str, output: str, once: bool = False
) -> list[StreamingQuery]:
    """Emit an event when a feed row takes a movie's rating count past the popularity or candidate threshold.

    Counts are initialized from the totals of ``ratings``, which are committed on the first run.
    """
    store = CommitStore(ratings.sparkSession, output)
    totals = KeyedTable(
        store,
        "totals",
        "movie_id BIGINT, n_ratings BIGINT, rating_sum BIGINT",
        ("movie_id",),
    )
    if not store.commits():
        with store.commit("start") as initial_commit_path:
            totals.upsert(movie_totals(ratings), initial_commit_path)

    def process_batch(batch: DataFrame, commit_path: str) -> None:
        previous_totals = totals.lookup(batch)
        combined = previous_totals.unionByName(
            batch.groupBy("movie_id").agg(*count_and_sum())
        )
        run_concurrently(
            store.spark,
            lambda: totals.upsert(
                combined.groupBy("movie_id").agg(
                    *sum_columns("n_ratings", "rating_sum")
                ),
                commit_path,
            ),
            lambda: _find_milestone_crossings(batch, previous_totals).write.parquet(
                f"{commit_path}/milestones"
            ),
        )

    return [
        commit_each_batch(
            valid_ratings(read_feed(store.spark, landing)), store, process_batch, once
        )
    ]


def _find_milestone_crossings(
    batch: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Return rows that cross a milestone. Only each movie's first ``max(MILESTONES) + 1`` rows can qualify."""
    earliest = top_n_per_group(
        batch, ["movie_id"], max(MILESTONES) + 1, ["batch_no", "arrived_at", "feed_id"]
    )
    return (
        earliest.withColumn(
            "fed_sum",
            F.sum("rating").over(Window.partitionBy("movie_id").orderBy("place")),
        )
        .join(previous_totals, "movie_id", "left")
        .withColumn("threshold", expr("coalesce(n_ratings, 0) + place - 1"))
        .filter(col("threshold").isin(*MILESTONES))
        .selectExpr(
            "movie_id",
            "int(threshold) AS threshold",
            "feed_id",
            "batch_no",
            "(coalesce(rating_sum, 0) + fed_sum) / (threshold + 1) AS avg_rating",
        )
    )


def read_milestones(spark: SparkSession, output: str) -> DataFrame:
    """Read the milestone events written by :func:`start_milestones`."""
    store = CommitStore(spark, output)
    return store.read("milestones", MILESTONES_SCHEMA, store.commits()[1:]).drop(
        "commit"
    )


def start_model_monitor(
    spark: SparkSession, model_path: str, landing: str, output: str, once: bool = False
) -> list[StreamingQuery]:
    """Score valid feed ratings with a saved model and track its error and coverage per ``batch_no``."""
    model = Model.load(spark, model_path)

    def score_batch(batch: DataFrame, commit_path: str) -> None:
        with temporary_tables(spark):
            scored = (
                model.for_pairs(batch)
                .score(batch)
                .withColumn("is_scored", isnotnull("prediction"))
            )
            rows = scored.select(
                "feed_id",
                "batch_no",
                "user_id",
                "movie_id",
                "rating",
                "is_scored",
                "prediction",
            )
            errors = _accumulate_errors(
                read_model_errors(spark, output),
                write_table(rows, f"{commit_path}/scores"),
            )
        errors.write.parquet(f"{commit_path}/errors")

    return [
        commit_each_batch(
            valid_ratings(read_feed(spark, landing)),
            CommitStore(spark, output),
            score_batch,
            once,
        )
    ]


def _accumulate_errors(previous_errors: DataFrame, scored: DataFrame) -> DataFrame:
    batch_errors = scored.selectExpr(
        "batch_no",
        "1 AS n_ratings",
        "int(is_scored) AS n_scored",
        "pow(prediction - rating, 2) AS squared_error",
    )
    return (
        previous_errors.select(*batch_errors.columns)
        .unionByName(batch_errors)
        .groupBy("batch_no")
        .agg(*sum_columns("n_ratings", "n_scored", "squared_error"))
        .selectExpr(
            "*",
            "sqrt(try_divide(squared_error, n_scored)) rmse",
            "1 - n_scored / n_ratings unscored_share",
        )
    )


def read_model_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scored rows written by :func:`start_model_monitor`."""
    return CommitStore(spark, output).appended("scores", SCORES_SCHEMA)


def read_model_errors(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``rmse`` and ``unscored_share`` for each ``batch_no``."""
    return CommitStore(spark, output).newest("errors", ERRORS_SCHEMA)
