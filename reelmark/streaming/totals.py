"""Streaming aggregates, published after each micro-batch.

High-cardinality aggregates are keyed tables in the job's commit store. Each batch is pre-aggregated and
upserted into the affected rows, so only incoming or changed data is shuffled.

These jobs do not use watermarks. A rating counts however late it arrives, and a single future-dated
row would advance the watermark past on-time rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lit,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from reelmark.analytics.movies import get_lowest_rated_movies
from reelmark.functions.dates import SECONDS_PER_DAY, period_index, utc_day
from reelmark.operators.catalog import movie_genres, with_titles
from reelmark.operators.ranking import top_n_per_group
from reelmark.operators.ratings import (
    PAIR_KEY,
    count_and_sum,
    dated_ratings,
    mean_rating,
    movie_totals,
)
from reelmark.session import run_concurrently
from reelmark.sources.lines import filter_accepted, rejected
from reelmark.sources.rating_lines import parse_valid
from reelmark.storage.buckets import write_buckets
from reelmark.storage.commits import KeyedTable, CommitStore
from reelmark.storage.scratch import materialize, scratch_path
from reelmark.streaming.runtime import (
    commit_each_batch,
    read_feed,
    read_landing_lines,
    start_side_output,
)
from reelmark.thresholds import POPULARITY_THRESHOLD

HISTOGRAM_SCHEMA = "rating INT, n_ratings BIGINT, rating_share DOUBLE"
WORST_SCHEMA = (
    "place INT, movie_id BIGINT, title STRING, n_ratings BIGINT, avg_rating DOUBLE"
)
TRENDING_SCHEMA = (
    "last_day DATE, place INT, movie_id BIGINT, title STRING, n_raters BIGINT"
)

_MOVIE_TOTALS_SCHEMA = "movie_id BIGINT, n_ratings BIGINT, rating_sum BIGINT"
_DAILY_GENRES_SCHEMA = (
    "rated_day DATE, genre STRING, n_ratings BIGINT, rating_sum BIGINT"
)
_RATED_DAYS_SCHEMA = "user_id BIGINT, movie_id BIGINT, days ARRAY<DATE>"
_PERIOD_RATERS_SCHEMA = "last_day DATE, movie_id BIGINT, n_raters BIGINT"


def start_histogram(
    spark: SparkSession,
    landing: str,
    output: str,
    line_end: str = "",
    once: bool = False,
) -> list[StreamingQuery]:
    """Maintain a rating histogram over incoming files, routing malformed lines to ``rejected``."""
    parsed_df = parse_valid(read_landing_lines(spark, landing, line_end))
    counts_df = (
        filter_accepted(parsed_df).groupBy("rating").agg(count("*").alias("n_ratings"))
    )

    def write_histogram(batch_df: DataFrame, commit_dir: str) -> None:
        share = col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy())
        batch_df.withColumn("rating_share", share).write.parquet(
            f"{commit_dir}/histogram"
        )

    return [
        commit_each_batch(
            counts_df, CommitStore(spark, output), write_histogram, once, "complete"
        ),
        start_side_output(rejected(parsed_df), output, "rejected", once),
    ]


def read_histogram(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot published by :func:`start_histogram`."""
    return CommitStore(spark, output).newest("histogram", HISTOGRAM_SCHEMA)


def start_worst_movies(
    ratings: DataFrame,
    movies: DataFrame,
    landing: str,
    output: str,
    n: int = 10,
    popular_above: int = POPULARITY_THRESHOLD,
    once: bool = False,
) -> list[StreamingQuery]:
    """Maintain a ranking of the lowest-rated popular movies across historical ratings and the feed.

    The first run bootstraps the totals from ``ratings``. Any movie can enter the ranking when a ranked one
    improves, so each batch scans all totals, with each task keeping only its bottom ``n`` rows.
    """
    store = CommitStore(ratings.sparkSession, output)
    totals_table = KeyedTable(store, "totals", _MOVIE_TOTALS_SCHEMA, ("movie_id",))

    def upsert_batch(batch_df: DataFrame, commit_dir: str) -> None:
        updated_df = totals_table.upsert(
            totals_table.added(movie_totals(batch_df).drop("avg_rating")), commit_dir
        )
        totals_df = totals_table.read_with(updated_df).withColumn(
            "avg_rating", mean_rating()
        )
        get_lowest_rated_movies(totals_df, movies, n, popular_above).write.parquet(
            f"{commit_dir}/worst"
        )

    if not store.commits():
        with store.commit("start") as initial_commit_dir:
            upsert_batch(ratings, initial_commit_dir)
    return [
        commit_each_batch(read_feed(store.spark, landing), store, upsert_batch, once)
    ]


def read_worst_movies(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot published by :func:`start_worst_movies`."""
    return CommitStore(spark, output).newest("worst", WORST_SCHEMA)


def start_daily_genres(
    movies: DataFrame,
    genres: DataFrame,
    landing: str,
    output: str,
    max_delay_seconds: int = 7 * SECONDS_PER_DAY,
    once: bool = False,
) -> list[StreamingQuery]:
    """Maintain the rating count and mean per UTC day and genre, routing late arrivals to ``late``.

    Lateness depends only on each row's event and arrival times, not on batch boundaries. Batches are pre-aggregated
    by movie and day so that popular movies do not skew the catalog join. The catalog is bucketed once, at startup.
    """
    spark = movies.sparkSession
    table = _daily_genres_table(spark, output)
    movie_genres_df = movie_genres(movies, genres).select("movie_id", "genre")
    catalog_df = write_buckets(
        movie_genres_df, scratch_path(spark, "genres"), ["movie_id"]
    )

    def upsert_batch(batch_df: DataFrame, commit_dir: str) -> None:
        per_movie_df = batch_df.groupBy(
            "movie_id", utc_day(col("rated_at")).alias("rated_day")
        ).agg(*count_and_sum())
        per_genre_df = (
            per_movie_df.dropna(subset="rated_day")
            .join(catalog_df, "movie_id")
            .drop("movie_id")
        )
        table.upsert(table.added(per_genre_df), commit_dir)

    feed_df = dated_ratings(read_feed(spark, landing))
    last_second_before_arrival = period_index(unix_micros("arrived_at") - 1, 1_000_000)
    is_late = col("rated_at") <= last_second_before_arrival - max_delay_seconds
    return [
        commit_each_batch(feed_df.filter(~is_late), table.store, upsert_batch, once),
        start_side_output(feed_df.filter(is_late), output, "late", once),
    ]


def read_daily_genres(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_daily_genres`."""
    return (
        _daily_genres_table(spark, output)
        .read()
        .withColumn("avg_rating", mean_rating())
        .drop("rating_sum")
    )


def _daily_genres_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        CommitStore(spark, output), "days", _DAILY_GENRES_SCHEMA, ("rated_day", "genre")
    )


def start_trending(
    movies: DataFrame,
    landing: str,
    output: str,
    n: int = 10,
    period_days: int = 7,
    once: bool = False,
) -> list[StreamingQuery]:
    """Maintain the top ``n`` movies by distinct raters for each sliding window of UTC days.

    Rating dates are keyed by user and movie, which spreads a popular movie across all buckets. A batch counts
    a rater only in windows not covered by their stored dates. Counts never decrease, so a window's top ``n`` can be
    recomputed from its previous ranking and the updated counts. Only rankings that change are written.
    """
    spark = movies.sparkSession
    catalog_df = write_buckets(
        movies.select("movie_id", "title"), scratch_path(spark, "titles"), ["movie_id"]
    )
    rankings_table = _trending_table(spark, output)
    days_table = KeyedTable(
        rankings_table.store, "days", _RATED_DAYS_SCHEMA, tuple(PAIR_KEY)
    )
    counts_table = KeyedTable(
        rankings_table.store, "raters", _PERIOD_RATERS_SCHEMA, ("last_day", "movie_id")
    )

    def window_end_dates(days_col: str) -> Column:
        return flatten(
            transform(
                days_col,
                lambda day: array(*(day + offset for offset in range(period_days))),
            )
        )

    def upsert_batch(batch_df: DataFrame, commit_dir: str) -> None:
        batch_days_df = batch_df.groupBy(*PAIR_KEY).agg(
            collect_set(utc_day(col("rated_at"))).alias("fed_days")
        )
        joined_df = materialize(
            batch_days_df.join(
                days_table.lookup(batch_days_df), PAIR_KEY, "left"
            ).withColumn("days", coalesce("days", array()))
        )
        new_window_end = explode(
            array_except(window_end_dates("fed_days"), window_end_dates("days"))
        ).alias("last_day")
        increments_df = joined_df.select(
            new_window_end, "movie_id", lit(1).alias("n_raters")
        )
        run_concurrently(
            spark,
            lambda: days_table.upsert(
                joined_df.withColumn("days", array_union("days", "fed_days")),
                commit_dir,
            ),
            lambda: upsert_rankings(
                counts_table.upsert(counts_table.added(increments_df), commit_dir),
                commit_dir,
            ),
        )

    def upsert_rankings(updated_counts_df: DataFrame, commit_dir: str) -> None:
        previous_top_df = rankings_table.lookup(updated_counts_df).select(
            *updated_counts_df.columns, lit(False).alias("is_raised")
        )
        candidates_df = (
            updated_counts_df.withColumn("is_raised", lit(True))
            .unionByName(previous_top_df)
            .groupBy("last_day", "movie_id")
            .agg(
                F.max("n_raters").alias("n_raters"),
                F.max("is_raised").alias("is_raised"),
            )
        )
        top_df = top_n_per_group(
            candidates_df, ["last_day"], n, [desc("n_raters"), "movie_id"]
        )
        flagged_df = top_df.withColumn(
            "has_changed", F.max("is_raised").over(Window.partitionBy("last_day"))
        )
        rankings_table.upsert(
            with_titles(flagged_df.filter("has_changed"), catalog_df), commit_dir
        )

    return [
        commit_each_batch(
            dated_ratings(read_feed(spark, landing)),
            rankings_table.store,
            upsert_batch,
            once,
        )
    ]


def read_trending(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_trending`."""
    return _trending_table(spark, output).read()


def _trending_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        CommitStore(spark, output), "trending", TRENDING_SCHEMA, ("last_day",)
    )
