"""Data profiling and data quality queries, both exact and sketch-based."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.analytics import estimates, quality
from reelmark.plans.sql_parts import (
    WHITESPACE_FIELDS,
    STRICT_PARSE_CTE,
    VALID_CTE,
    parse_decimal_sql,
    parse_integer_sql,
)
from reelmark.sources.dataset import Dataset
from reelmark.sources.lines import read_lines
from reelmark.storage.scratch import scratch_path


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's user, movie and rating counts, rating matrix density and time range."""
    data = Dataset(spark, data_dir)
    return quality.summarize_ratings(data.ratings, data.movies)


DATASET_TOTALS_SQL = f"""
WITH {VALID_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, (SELECT count(*) FROM movies) AS n_catalog_movies,
       avg(rating) AS avg_rating, n_pairs / nullif(n_users * n_movies, 0) AS density,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid
"""


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings that are null, out of range, missing a timestamp, orphaned or duplicated."""
    data = Dataset(spark, data_dir)
    return quality.audit_ratings(data.ratings, data.movies, data.raters)


_FAILURES = {
    "rating_missing": "rating IS NULL",
    "rating_out_of_range": "rating NOT BETWEEN 1 AND 5",
    "time_missing": "coalesce(rated_at, 0) <= 0",
    "unknown_user": "user_id NOT IN (SELECT user_id FROM raters)",
    "unknown_movie": "movie_id NOT IN (SELECT movie_id FROM movies)",
    "repeated_row": "row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) > 1",
    "repeated_pair": "row_number() OVER (PARTITION BY user_id, movie_id) > 1",
}
RATINGS_QUALITY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{check_name}' AS check_name, count(*) FILTER (fails) AS n_failed,
           count(DISTINCT user_id) FILTER (fails) AS n_users, n_failed / nullif(count(*), 0) AS failed_share
    FROM (SELECT user_id, {failure_condition} AS fails FROM ratings)
    """ for check_name, failure_condition in _FAILURES.items())


def catalog_rating_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies with no catalog entry or title, and catalog movies with no ratings."""
    data = Dataset(spark, data_dir)
    return quality.find_catalog_mismatches(data.ratings, data.movies)


CATALOG_RATING_MISMATCHES_SQL = """
FROM (
    SELECT movie_id,
           CASE WHEN count(movies.movie_id) = 0 THEN 'not_in_catalog' WHEN count(user_id) = 0 THEN 'never_rated'
                WHEN coalesce(trim(max(title), ' '), '') = '' THEN 'no_title' END AS problem,
           count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM ratings FULL JOIN movies USING (movie_id) GROUP BY 1)
WHERE problem IS NOT NULL
"""


def rating_parse_mode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each parse mode accepts per rating file, to explain discrepancies between jobs."""
    return quality.compare_parse_modes(
        read_lines(spark, Dataset(spark, data_dir).lines("rating_lines"))
    )


RATING_PARSE_MODE_AUDIT_SQL = f"""
WITH {STRICT_PARSE_CTE}, readings AS (
    SELECT file_name, status IN ('ok', 'out_of_range') AS is_strict,
           movie_id IS NOT NULL AND rating IS NOT NULL AS is_loose,
           {parse_integer_sql('w[2]')} IS NOT NULL AND {parse_decimal_sql('w[3]')} IS NOT NULL AS is_spaced,
           movie_id <> {parse_integer_sql('w[2]')} OR rating <> {parse_decimal_sql('w[3]')} AS differs
    FROM (SELECT *, {WHITESPACE_FIELDS} AS w FROM checked))
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_strict) AS n_strict, count(*) FILTER (is_loose) AS n_loose,
       count(*) FILTER (is_spaced) AS n_spaced, count(*) FILTER (NOT is_loose AND NOT is_spaced) AS n_unreadable,
       count(*) FILTER (is_loose AND is_spaced AND differs) AS n_conflicting
FROM readings GROUP BY file_name
"""


def approx_genre_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct users per genre from stored sketches."""
    data = Dataset(spark, data_dir)
    return estimates.store_audiences(
        data.ratings, data.movies, data.genres, scratch_path(spark, "audiences")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ratings per user, ratings per movie and average movie rating."""
    return estimates.compute_activity_quantiles(Dataset(spark, data_dir).ratings)


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitter movies (at least 0.1% of all stored and feed ratings), with estimated counts."""
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).all_ratings)
