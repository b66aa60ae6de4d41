"""Load, upsert and erasure queries, each writing to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.ingest import archive, landing, loads, merges
from reelmark.jobs.erasure import LINE_TABLES, TYPED_TABLES, erase_users
from reelmark.plans.sql_parts import (
    DELIVERED_MOVIES_CTE,
    ALL_RATINGS_CTE,
    LATEST_CTE,
    RATED_MONTH,
    STRICT_PARSE_CTE,
    VALID_FEED_CTE,
    parse_catalog_date_sql,
    parse_integer_sql,
    latest_ratings_sql,
)
from reelmark.sources.dataset import Dataset
from reelmark.storage.scratch import scratch_path


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rating lines and return each line's typed values or quarantine reason."""
    return loads.load_ratings(
        spark,
        Dataset(spark, data_dir).lines("rating_lines"),
        scratch_path(spark, "ratings"),
    )


RATINGS_LOAD_SQL = f"""
WITH {STRICT_PARSE_CTE}
SELECT line_id, status, len(f)::INT AS n_fields,
       if(status = 'ok', user_id, NULL) AS user_id, if(status = 'ok', movie_id, NULL) AS movie_id,
       if(status = 'ok', rating, NULL)::INT AS rating, if(status = 'ok', rated_at, NULL) AS rated_at
FROM checked
"""


def movie_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog file into a typed table with parsed dates and arrays of genre names."""
    data = Dataset(spark, data_dir)
    return loads.load_catalog(
        spark, data.lines("movie_lines"), data.genres, scratch_path(spark, "catalog")
    )


MOVIE_CATALOG_LOAD_SQL = f"""
WITH {DELIVERED_MOVIES_CTE}
SELECT movie_id, title, {parse_catalog_date_sql('release_date')} AS release_date, {parse_catalog_date_sql('video_date')} AS video_date, url,
       coalesce((SELECT list(genre ORDER BY flag_index) FROM genres WHERE genre_flags[flag_index + 1] = 1), [])
           AS genre_names
FROM delivered
"""


def rater_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user file into typed profiles, flagging known occupations and complete records."""
    data = Dataset(spark, data_dir)
    return loads.load_profiles(
        spark,
        data.lines("rater_lines"),
        data.occupations,
        scratch_path(spark, "profiles"),
    )


RATER_PROFILE_LOAD_SQL = f"""
WITH fields AS (
    SELECT line_id, [nullif(trim(part, ' '), '') FOR part IN string_split(line, chr(9))] AS f FROM rater_lines),
parsed AS (SELECT *, {parse_integer_sql('f[1]')} AS user_id, {parse_integer_sql('f[2]')} AS stated_age FROM fields WHERE len(f) = 5),
profiles AS (
    SELECT user_id, if(stated_age BETWEEN 1 AND 120, stated_age, NULL)::INT AS age,
           upper(f[3]) AS gender, lower(f[4]) AS occupation, f[5] AS zip_code
    FROM parsed WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1)
SELECT *, coalesce(occupation IN (SELECT occupation FROM occupations), false) AS is_listed,
       age IS NOT NULL AND gender IS NOT NULL AND occupation IS NOT NULL AND zip_code IS NOT NULL AS is_complete
FROM profiles
"""


def rating_files_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rating files incrementally and return the rejected, duplicate and loaded line counts per file."""
    return landing.load_new_files(
        spark,
        Dataset(spark, data_dir).lines("rating_lines"),
        scratch_path(spark, "landed"),
    )


RATING_FILES_INCREMENTAL_LOAD_SQL = f"""
WITH {STRICT_PARSE_CTE}, marked AS (
    SELECT file_name, status = 'ok' AS is_good,
           row_number() OVER (PARTITION BY status, user_id, movie_id, rating, rated_at ORDER BY file_name, line_id) = 1
               AS is_first
    FROM checked),
ledger AS (
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_good) AS n_rejected,
           count(*) FILTER (is_good AND NOT is_first) AS n_repeated, count(*) FILTER (is_good AND is_first) AS n_loaded
    FROM marked GROUP BY file_name)
SELECT *, (sum(n_loaded) OVER (ORDER BY file_name))::BIGINT AS table_rows FROM ledger
"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed batches into the stored ratings and return the latest rating per user and movie."""
    data = Dataset(spark, data_dir)
    return merges.merge_ratings(
        data.ratings, data.rating_feed, scratch_path(spark, "current")
    )


RATINGS_UPSERT_SQL = f"""
WITH {ALL_RATINGS_CTE}, {LATEST_CTE}, merged AS {latest_ratings_sql('everything')}
SELECT merged.*,
       CASE WHEN latest.rating IS NULL THEN 'inserted'
            WHEN latest.rating = merged.rating AND latest.rated_at IS NOT DISTINCT FROM merged.rated_at THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged LEFT JOIN latest USING (user_id, movie_id)
"""


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog file into the stored catalog and return each movie with its merge outcome."""
    data = Dataset(spark, data_dir)
    return merges.merge_catalog(
        spark, data.lines("movie_lines"), data.movies, scratch_path(spark, "catalog")
    )


MOVIE_CATALOG_UPSERT_SQL = f"""
WITH {DELIVERED_MOVIES_CTE}, stored_movies AS (SELECT movie_id, title, release_date, video_date, url, genre_flags FROM movies),
same AS (FROM delivered INTERSECT FROM stored_movies)
SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM same) THEN 'unchanged'
               WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'updated' ELSE 'inserted' END AS outcome
FROM delivered
UNION ALL SELECT *, 'kept' FROM stored_movies ANTI JOIN delivered USING (movie_id)
"""


def movie_stats_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rater count, rating sum and average rating of the affected movies after each feed batch."""
    data = Dataset(spark, data_dir)
    return merges.refresh_movie_totals(
        data.ratings, data.rating_feed, scratch_path(spark, "totals")
    )


MOVIE_STATS_INCREMENTAL_REFRESH_SQL = f"""
WITH {ALL_RATINGS_CTE}, {VALID_FEED_CTE}, touched AS (SELECT DISTINCT batch_no, movie_id FROM valid_feed),
votes AS (
    SELECT t.batch_no, t.movie_id, rating
    FROM touched t JOIN everything e ON e.movie_id = t.movie_id AND coalesce(e.batch_no <= t.batch_no, true)
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY t.batch_no, t.movie_id, user_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)
SELECT batch_no, movie_id, count(*) AS n_raters, sum(rating)::BIGINT AS rating_sum, avg(rating) AS avg_rating
FROM votes GROUP BY ALL
"""


def ratings_monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored ratings, then the feed, and summarize each monthly partition."""
    data = Dataset(spark, data_dir)
    return archive.archive_ratings(
        data.ratings, data.rating_feed, scratch_path(spark, "archive")
    )


RATINGS_MONTHLY_ARCHIVE_SQL = f"""
WITH {ALL_RATINGS_CTE}, archived AS (
    SELECT user_id, movie_id, rating, rated_at, bool_and(batch_no IS NOT NULL) AS is_added FROM everything GROUP BY ALL)
SELECT coalesce({RATED_MONTH}, 'unknown') AS rated_month, count(*) AS n_rows, count(*) FILTER (is_added) AS n_added,
       count(DISTINCT user_id) AS n_users, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM archived GROUP BY ALL
"""


def rating_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history per user and movie from the stored and feed ratings."""
    return archive.write_revision_history(
        Dataset(spark, data_dir).all_ratings, scratch_path(spark, "history")
    )


RATING_REVISION_HISTORY_SQL = f"""
WITH {ALL_RATINGS_CTE}, moments AS (
    SELECT user_id, movie_id, rated_at, max(rating) AS rating FROM everything
    WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL GROUP BY ALL),
changes AS (
    FROM moments QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at))
SELECT user_id, movie_id, (row_number() OVER pair)::INT AS version_no, rating,
       rated_at AS valid_from, lead(rated_at) OVER pair AS valid_to
FROM changes WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY rated_at)
"""


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the target users from copies of all ratings, profiles and raw lines, and return an audit report."""
    return erase_users(
        spark,
        data_dir,
        Dataset(spark, data_dir).path("target_users"),
        scratch_path(spark, "erased"),
    )


_OWNERS = dict.fromkeys(TYPED_TABLES, "user_id") | dict.fromkeys(
    LINE_TABLES, parse_integer_sql(r"regexp_extract(line, '^ *([^\t ,|]*)', 1)")
)
USER_ERASURE_JOB_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, user_id, count(owner) AS n_removed,
           ((SELECT count(*) FROM {table}) - sum(count(owner)) OVER ())::BIGINT AS n_rows_left
    FROM (SELECT DISTINCT user_id FROM target_users) LEFT JOIN (SELECT {user_id_expr} AS owner FROM {table}) ON owner = user_id
    GROUP BY user_id
    """ for table, user_id_expr in _OWNERS.items())
