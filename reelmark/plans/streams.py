"""Queries that replay archived batches through a streaming job and return its final output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmark.jobs.models import train_model
from reelmark.plans.sql_parts import (
    ALL_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    RATED_DAY,
    STRICT_PARSE_CTE,
    TOTALS_CTE,
    VALID_FEED_CTE,
    latest_ratings_sql,
)
from reelmark.sources.dataset import Dataset
from reelmark.sources.lines import read_lines
from reelmark.storage.scratch import scratch_path
from reelmark.streaming import events, totals, users
from reelmark.streaming.replay import replay_feed, replay_lines, get_streaming_session


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating histogram after all rating files have been ingested."""
    lines = read_lines(spark, Dataset(spark, data_dir).lines("rating_lines"))
    output_path = scratch_path(spark, "histogram")
    replay_lines(
        lines,
        partial(
            totals.start_histogram,
            get_streaming_session(spark),
            output=output_path,
            line_end="\n",
        ),
    )
    return totals.read_histogram(spark, output_path)


STREAM_RATING_HISTOGRAM_SQL = f"""
WITH {STRICT_PARSE_CTE}
SELECT rating::INT AS rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS rating_share
FROM checked WHERE status = 'ok' GROUP BY 1
"""


def stream_worst_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-rated popular movies across the stored ratings and the replayed feed."""
    dataset = Dataset(get_streaming_session(spark), data_dir)
    output_path = scratch_path(spark, "worst")
    replay_feed(
        dataset.rating_feed,
        partial(
            totals.start_worst_movies,
            dataset.ratings,
            dataset.movies,
            output=output_path,
        ),
    )
    return totals.read_worst_movies(spark, output_path)


STREAM_WORST_POPULAR_MOVIES_SQL = f"""
WITH {ALL_RATINGS_CTE}, popular AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
    FROM everything WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id HAVING count(*) > 10)
SELECT (row_number() OVER (ORDER BY avg_rating, movie_id))::INT AS place, movie_id, title, n_ratings, avg_rating
FROM popular LEFT JOIN movies USING (movie_id) QUALIFY place <= 10
"""


def stream_daily_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of streamed ratings per day and genre, excluding events over a week late."""
    dataset = Dataset(get_streaming_session(spark), data_dir)
    output_path = scratch_path(spark, "daily")
    replay_feed(
        dataset.rating_feed,
        partial(
            totals.start_daily_genres,
            dataset.movies,
            dataset.genres,
            output=output_path,
        ),
    )
    return totals.read_daily_genres(spark, output_path)


STREAM_DAILY_GENRE_RATINGS_SQL = f"""
WITH {VALID_FEED_CTE}, {MOVIE_GENRES_CTE}
SELECT {RATED_DAY} AS rated_day, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid_feed JOIN movie_genres USING (movie_id)
WHERE epoch_us(arrived_at) <= (rated_at::HUGEINT + 604800) * 1000000 GROUP BY ALL
"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by distinct raters in each seven-day sliding window of the feed."""
    dataset = Dataset(get_streaming_session(spark), data_dir)
    output_path = scratch_path(spark, "trending")
    replay_feed(
        dataset.rating_feed,
        partial(totals.start_trending, dataset.movies, output=output_path),
    )
    return totals.read_trending(spark, output_path)


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {VALID_FEED_CTE}, periods AS (
    SELECT last_day, movie_id, count(DISTINCT user_id) AS n_raters
    FROM (SELECT *, {RATED_DAY} + unnest(range(7))::INT AS last_day FROM valid_feed WHERE rated_at IS NOT NULL)
    GROUP BY ALL)
SELECT last_day, (row_number() OVER (PARTITION BY last_day ORDER BY n_raters DESC, movie_id))::INT AS place,
       movie_id, title, n_raters
FROM periods LEFT JOIN movies USING (movie_id) QUALIFY place <= 10
"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed ratings using a 30-minute inactivity gap."""
    output_path = scratch_path(spark, "sessions")
    replay_feed(
        Dataset(spark, data_dir).rating_feed,
        partial(users.start_sessions, spark, output=output_path),
    )
    return users.read_sessions(spark, output_path)


STREAM_RATING_SESSIONS_SQL = f"""
WITH {VALID_FEED_CTE}, gaps AS (
    SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800, true) AS is_start
    FROM valid_feed WHERE rated_at IS NOT NULL),
numbered AS (SELECT *, sum(is_start::INT) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM gaps)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
"""


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating statistics and most recently rated movies after applying updates and late events."""
    output_path = scratch_path(spark, "profiles")
    replay_feed(
        Dataset(spark, data_dir).rating_feed,
        partial(users.start_profiles, spark, output=output_path),
    )
    return users.read_profiles(spark, output_path)


STREAM_USER_PROFILES_SQL = f"""
SELECT user_id, count(*) AS n_movies, avg(rating) AS avg_rating, count(*) >= 20 AS is_active,
       list(movie_id ORDER BY rated_at DESC NULLS LAST, movie_id)[:10] AS recent_movies
FROM {latest_ratings_sql('rating_feed')} GROUP BY user_id
"""


def stream_unique_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's valid ratings, keeping the first occurrence of each."""
    dataset = Dataset(get_streaming_session(spark), data_dir)
    output_path = scratch_path(spark, "unique")
    replay_feed(
        dataset.rating_feed,
        partial(events.start_unique_ratings, dataset.spark, output=output_path),
    )
    return events.read_unique_ratings(spark, output_path)


STREAM_UNIQUE_RATINGS_SQL = f"""
WITH {VALID_FEED_CTE}
SELECT feed_id, user_id, movie_id, rating, rated_at, batch_no FROM valid_feed
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY batch_no, feed_id) = 1
"""


def stream_popularity_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed events at which a movie's rating count first exceeded 10 or 100."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "milestones")
    replay_feed(
        dataset.rating_feed,
        partial(events.start_milestones, dataset.ratings, output=output_path),
    )
    return events.read_milestones(spark, output_path)


STREAM_POPULARITY_MILESTONES_SQL = f"""
WITH {VALID_FEED_CTE}, {TOTALS_CTE}, counted AS (
    SELECT *, coalesce(n_ratings, 0) + count(*) OVER so_far AS n,
           coalesce(rating_sum, 0) + sum(rating) OVER so_far AS total
    FROM valid_feed LEFT JOIN totals USING (movie_id)
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY batch_no, arrived_at, feed_id))
SELECT movie_id, (n - 1)::INT AS threshold, feed_id, batch_no, total / n AS avg_rating FROM counted WHERE n IN (11, 101)
"""


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid feed rating with its score from a model saved before the stream started."""
    dataset = Dataset(spark, data_dir)
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "monitor")
    train_model(dataset.ratings, model_path, is_stored=True)
    replay_feed(
        dataset.rating_feed,
        partial(events.start_model_monitor, spark, model_path, output=output_path),
    )
    return events.read_model_scores(spark, output_path)
