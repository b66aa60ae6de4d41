"""Long-term storage: a ratings archive partitioned by month, and each user's rating revision history."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from reelmark.functions.dates import format_month, utc_day
from reelmark.operators.ratings import exclude_existing_ratings
from reelmark.operators.timeline import build_rating_history
from reelmark.sources.dataset import RATING_COLUMNS, RATINGS_SCHEMA
from reelmark.storage.commits import CommitStore
from reelmark.storage.files import exists

ARCHIVE_SCHEMA = f"{RATINGS_SCHEMA}, from_feed BOOLEAN, rated_month STRING"
HISTORY_SCHEMA = "user_id BIGINT, movie_id BIGINT, version_no INT, rating INT, valid_from BIGINT, valid_to BIGINT"

# If the input spans more months than this, skip partition pruning and compare against the whole archive.
_MAX_LISTED_MONTHS = 1_000


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all archived rows. Filtering on ``rated_month`` enables partition pruning."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)


def append_to_archive(ratings: DataFrame, archive_path: str, from_feed: bool) -> None:
    """Append distinct rows that are not yet archived, partitioned by UTC month (or ``unknown``).

    The write is append-only and idempotent: rerunning after a partial write neither loses nor
    duplicates rows.
    """
    spark = ratings.sparkSession
    month = coalesce(format_month(utc_day(col("rated_at"))), lit("unknown")).alias(
        "rated_month"
    )
    new_ratings = ratings.select(*RATING_COLUMNS).distinct()
    if exists(spark, archive_path):
        archived = read_archive(spark, archive_path)
        months = [
            row.rated_month
            for row in ratings.select(month).distinct().take(_MAX_LISTED_MONTHS + 1)
        ]
        if len(months) <= _MAX_LISTED_MONTHS:
            archived = archived.filter(col("rated_month").isin(months))
        new_ratings = exclude_existing_ratings(new_ratings, archived)
    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    rebalanced = new_ratings.select("*", lit(from_feed).alias("from_feed"), month).hint(
        "rebalance", "rated_month"
    )
    # A random attempt id prevents this write from committing files left behind by a killed job.
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    rebalanced.write.options(**write_options).mode("append").partitionBy(
        "rated_month"
    ).parquet(archive_path)


def archive_ratings(
    ratings: DataFrame, feed: DataFrame, archive_path: str
) -> DataFrame:
    """Archive the stored ratings and then the feed, including invalid rows, and return monthly archive statistics."""
    append_to_archive(ratings, archive_path, from_feed=False)
    append_to_archive(feed, archive_path, from_feed=True)
    return (
        read_archive(ratings.sparkSession, archive_path)
        .groupBy("rated_month")
        .agg(
            count("*").alias("n_rows"),
            count_if("from_feed").alias("n_added"),
            count_distinct("user_id").alias("n_users"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def write_revision_history(all_ratings: DataFrame, store_path: str) -> DataFrame:
    """Publish the ``history`` table: each version of a user's rating of a movie, with its validity interval."""
    store = CommitStore(all_ratings.sparkSession, store_path)
    with store.commit("history") as commit_dir:
        build_rating_history(all_ratings).write.parquet(f"{commit_dir}/history")
    return store.newest("history", HISTORY_SCHEMA)
