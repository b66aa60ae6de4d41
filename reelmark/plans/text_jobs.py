"""Queries that run the jobs over raw rating and catalog lines."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.jobs import counts, rankings, recommend
from reelmark.plans.sql_parts import (
    WHITESPACE_FIELDS,
    TAB_SPLIT_CTE,
    TITLES_CTE,
    parse_decimal_sql,
    parse_integer_sql,
)
from reelmark.sources.catalog_lines import build_title_lookup
from reelmark.sources.dataset import Dataset
from reelmark.sources.lines import read_lines
from reelmark.storage.scratch import scratch_path
from reelmark.thresholds import POPULARITY_THRESHOLD

_LOOSE_TOTALS = f"""{TAB_SPLIT_CTE}, totals AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating)::DOUBLE / count(*) AS avg_rating
    FROM (SELECT {parse_integer_sql('f[2]')} AS movie_id, {parse_integer_sql('f[3]')} AS rating FROM tabbed)
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id)"""


def _ratings(spark: SparkSession, data_dir: str) -> str:
    return Dataset(spark, data_dir).lines("rating_lines")


def _catalog(spark: SparkSession, data_dir: str) -> str:
    return Dataset(spark, data_dir).lines("movie_lines")


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per rating value without validating the other fields."""
    return counts.rating_histogram(
        spark, _ratings(spark, data_dir), scratch_path(spark, "histogram")
    )


RATING_HISTOGRAM_JOB_SQL = """
SELECT f[3] AS rating_text, count(*) AS n_ratings
FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM rating_lines) WHERE len(f) >= 3 GROUP BY ALL
"""


def rating_breakdown_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count four-field lines per rating value and include the output line, keyed by the JSON-encoded rating."""
    return counts.rating_breakdown(
        spark, _ratings(spark, data_dir), scratch_path(spark, "breakdown")
    )


RATING_BREAKDOWN_JSON_JOB_SQL = f"""
WITH {TAB_SPLIT_CTE}
SELECT rating_text, n_ratings, to_json(rating_text)::VARCHAR || chr(9) || n_ratings AS output_line
FROM (SELECT f[3] AS rating_text, count(*) AS n_ratings FROM tabbed WHERE len(f) = 4 GROUP BY ALL)
"""


def movie_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies in the rating files by ascending rating count and include a zero-padded count."""
    return counts.movie_popularity(
        spark, _ratings(spark, data_dir), scratch_path(spark, "popularity")
    )


MOVIE_POPULARITY_JOB_SQL = f"""
WITH {TAB_SPLIT_CTE}
SELECT *, printf('%05d', n_ratings) AS padded_count, row_number() OVER (ORDER BY n_ratings, movie_text) AS place
FROM (SELECT f[2] AS movie_text, count(*) AS n_ratings FROM tabbed WHERE len(f) = 4 GROUP BY ALL)
"""


def worst_ten_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-rated popular movies, with titles, from whitespace-delimited rating files."""
    paths = _ratings(spark, data_dir), _catalog(spark, data_dir)
    return rankings.worst_movies(spark, *paths, scratch_path(spark, "worst"))


WORST_TEN_MOVIES_JOB_SQL = f"""
WITH {TITLES_CTE}, parsed AS (
    SELECT {parse_integer_sql('f[2]')} AS movie_id, {parse_decimal_sql('f[3]')} AS rating
    FROM (SELECT {WHITESPACE_FIELDS} AS f FROM rating_lines)),
popular AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating FROM parsed
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id HAVING count(*) > 10)
SELECT (row_number() OVER (ORDER BY avg_rating, movie_id))::INT AS place, movie_id, title, n_ratings, avg_rating
FROM popular LEFT JOIN titles USING (movie_id) QUALIFY place <= 10
"""


def worst_hundred_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 lowest-rated popular movies from tab-delimited rating files as fixed-width report lines."""
    paths = _ratings(spark, data_dir), _catalog(spark, data_dir)
    return rankings.worst_movies_table(
        spark, *paths, scratch_path(spark, "worst-table")
    )


WORST_HUNDRED_REPORT_JOB_SQL = f"""
WITH {TITLES_CTE}, {_LOOSE_TOTALS}
SELECT (row_number() OVER (ORDER BY avg_rating, movie_id))::INT AS place, movie_id, title, avg_rating,
       printf('%10d  ', movie_id) || coalesce(title, 'null') || repeat(' ', 80 - length(coalesce(title, 'null')))
           || ' : ' || avg_rating AS report_line
FROM totals LEFT JOIN titles USING (movie_id) WHERE n_ratings > 10 QUALIFY place <= 100
"""


def movie_rating_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three reports from the rating files: least-rated popular, most-rated and lowest-rated popular movies."""
    return rankings.movie_reports(
        spark, _ratings(spark, data_dir), scratch_path(spark, "reports")
    )


MOVIE_RATING_REPORTS_JOB_SQL = f"""
WITH {_LOOSE_TOTALS}
SELECT 'least_rated' AS report, (row_number() OVER (ORDER BY n_ratings, movie_id))::INT AS place, *
FROM totals WHERE n_ratings > 10 QUALIFY place <= 100
UNION ALL
SELECT 'most_rated', (row_number() OVER (ORDER BY n_ratings DESC, movie_id))::INT AS place, *
FROM totals QUALIFY place <= 100
UNION ALL
SELECT 'worst', (row_number() OVER (ORDER BY avg_rating, movie_id))::INT AS place, *
FROM totals WHERE n_ratings > 10 QUALIFY place <= 10
"""


def popular_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popular movies and their rating counts by running SQL over the parsed rating files."""
    query = """
        SELECT movie_id, count(movie_id) AS n_ratings FROM movie_ratings
        GROUP BY movie_id HAVING count(movie_id) > :popular_above
    """
    return rankings.query_rating_files(
        spark, _ratings(spark, data_dir), query, popular_above=POPULARITY_THRESHOLD
    )


POPULAR_MOVIE_COUNTS_SQL = (
    f"WITH {_LOOSE_TOTALS} SELECT movie_id, n_ratings FROM totals WHERE n_ratings > 10"
)


def movie_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's original and ASCII-only title from the catalog file."""
    return build_title_lookup(read_lines(spark, _catalog(spark, data_dir)))


MOVIE_TITLE_LOOKUP_SQL = rf"""
WITH {TITLES_CTE}
SELECT movie_id, title, regexp_replace(title, '[^\x00-\x7F]', '', 'g') AS ascii_title, n_lines FROM titles
"""


def recommend_popular_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the frequently rated movies in the rating files for user 0 and flag the top 20 as recommended."""
    paths = _ratings(spark, data_dir), _catalog(spark, data_dir)
    return recommend.recommend_popular_movies(
        spark, *paths, scratch_path(spark, "recommend-popular")
    )


def recommend_all_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user 0's top 20 of all movies in the rating files, with the factor vectors used for each score."""
    paths = _ratings(spark, data_dir), _catalog(spark, data_dir)
    return recommend.recommend_all_movies(
        spark, *paths, scratch_path(spark, "recommend-all")
    )
