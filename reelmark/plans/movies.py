"""Queries for movie rankings, statistics and rating trends."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.analytics import movies, trends
from reelmark.operators.ratings import movie_totals
from reelmark.plans.sql_parts import (
    DATED_CTE,
    LATEST_CTE,
    RATED_DAY,
    TOTALS_CTE,
    VALID_CTE,
    parse_catalog_date_sql,
)
from reelmark.sources.dataset import Dataset


def _ranking_sql(order_by: str, popular_above: int, n: int) -> str:
    return f"""
        WITH {TOTALS_CTE}
        SELECT (row_number() OVER (ORDER BY {order_by}, movie_id))::INT AS place, movie_id, title, n_ratings, avg_rating
        FROM totals LEFT JOIN movies USING (movie_id) WHERE n_ratings > {popular_above} QUALIFY place <= {n}
    """


def worst_rated_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest-rated popular movies based on the stored ratings."""
    data = Dataset(spark, data_dir)
    return movies.get_lowest_rated_movies(movie_totals(data.ratings), data.movies, 10)


WORST_RATED_POPULAR_MOVIES_SQL = _ranking_sql("avg_rating", popular_above=10, n=10)


def best_rated_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-rated popular movies."""
    data = Dataset(spark, data_dir)
    return movies.get_highest_rated_movies(movie_totals(data.ratings), data.movies, 100)


BEST_RATED_POPULAR_MOVIES_SQL = _ranking_sql("avg_rating DESC", popular_above=10, n=100)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count, rating sum and average rating of every rated movie."""
    data = Dataset(spark, data_dir)
    return movies.compute_rating_stats(data.ratings, data.movies)


MOVIE_RATING_STATS_SQL = f"""
WITH {VALID_CTE}
SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, sum(rating)::BIGINT AS rating_sum,
       avg(rating) AS avg_rating, count(*) > 10 AS is_popular
FROM valid LEFT JOIN movies USING (movie_id) GROUP BY ALL
"""


def popularity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies by rating count and measure concentration as cumulative shares of movies and ratings."""
    return movies.compute_popularity_concentration(Dataset(spark, data_dir).ratings)


POPULARITY_GROUPS_SQL = f"""
WITH {TOTALS_CTE}
SELECT n_ratings, count(*) AS n_movies, min(movie_id) AS lowest_movie_id, max(movie_id) AS highest_movie_id,
       sum(count(*)) OVER from_top / sum(count(*)) OVER () AS movie_share,
       sum(sum(n_ratings)) OVER from_top / sum(sum(n_ratings)) OVER () AS rating_share
FROM totals GROUP BY n_ratings WINDOW from_top AS (ORDER BY n_ratings DESC)
"""


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram, median, mode and standard deviation for each popular movie."""
    return movies.compute_rating_distribution(Dataset(spark, data_dir).ratings)


MOVIE_RATING_DISTRIBUTION_SQL = f"""
WITH {VALID_CTE}, shapes AS (
    SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (rating = 1) AS n_1, count(*) FILTER (rating = 2) AS n_2,
           count(*) FILTER (rating = 3) AS n_3, count(*) FILTER (rating = 4) AS n_4,
           count(*) FILTER (rating = 5) AS n_5, median(rating::DOUBLE) AS median_rating,
           stddev_pop(rating) AS rating_stddev
    FROM valid GROUP BY movie_id HAVING count(*) > 10)
SELECT * EXCLUDE (rating_stddev),
       list_position([n_1, n_2, n_3, n_4, n_5], greatest(n_1, n_2, n_3, n_4, n_5))::INT AS modal_rating, rating_stddev
FROM shapes
"""


def damped_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by damped mean, which shrinks each movie's average toward the global mean."""
    data = Dataset(spark, data_dir)
    return movies.rank_by_damped_mean(data.ratings, data.movies)


DAMPED_MOVIE_RANKING_SQL = f"""
WITH {LATEST_CTE}, scored AS (
    SELECT movie_id, title, count(*) AS n_raters, avg(rating) AS avg_rating,
           (sum(rating) + 10 * (SELECT avg(rating) FROM latest)) / (count(*) + 10) AS score
    FROM latest LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS place FROM scored
"""


def shared_title_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with duplicate titles, with per-movie and pooled per-title rating statistics."""
    data = Dataset(spark, data_dir)
    return movies.find_duplicate_titles(data.ratings, data.movies)


SHARED_TITLE_MOVIES_SQL = f"""
WITH {TOTALS_CTE}
SELECT movie_id, title, min(movie_id) OVER same AS first_movie_id, count(*) OVER same AS n_movies,
       coalesce(totals.n_ratings, 0) AS n_ratings, avg_rating,
       coalesce(sum(totals.n_ratings) OVER same, 0)::BIGINT AS pooled_ratings,
       sum(rating_sum) OVER same / sum(totals.n_ratings) OVER same AS pooled_avg
FROM movies LEFT JOIN totals USING (movie_id) WHERE trim(title, ' ') <> ''
WINDOW same AS (PARTITION BY regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g')) QUALIFY n_movies > 1
"""


def release_year_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, rating count, average rating and lowest-rated popular movie per release year."""
    data = Dataset(spark, data_dir)
    return movies.compute_release_year_stats(data.ratings, data.movies)


RELEASE_YEAR_BREAKDOWN_SQL = rf"""
WITH {TOTALS_CTE}, released AS (
    SELECT movie_id, coalesce(year({parse_catalog_date_sql('release_date')}),
                              regexp_extract_all(title, '\(([0-9]{{4}})\)', 1)[-1]::INT)::INT AS release_year
    FROM movies)
SELECT release_year, count(*) AS n_movies, coalesce(sum(t.n_ratings), 0)::BIGINT AS n_ratings,
       sum(rating_sum) / sum(t.n_ratings) AS avg_rating,
       first(movie_id ORDER BY t.avg_rating, movie_id) FILTER (t.n_ratings > 10) AS worst_movie_id
FROM released LEFT JOIN totals t USING (movie_id) WHERE release_year IS NOT NULL GROUP BY release_year
"""


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly rating count and average, with running totals."""
    return trends.compute_monthly_trend(Dataset(spark, data_dir).ratings)


MOVIE_MONTHLY_TREND_SQL = f"""
WITH {DATED_CTE}, monthly AS (
    SELECT movie_id, date_trunc('month', {RATED_DAY}) AS first_day, count(*) AS n, sum(rating) AS total
    FROM dated GROUP BY ALL)
SELECT m.movie_id, strftime(m.first_day, '%Y-%m') AS rated_month, m.n AS n_ratings, m.total / m.n AS avg_rating,
       coalesce(previous.n, 0) AS previous_ratings, (sum(m.n) OVER so_far)::BIGINT AS total_ratings,
       sum(m.total) OVER so_far / sum(m.n) OVER so_far AS total_avg
FROM monthly m LEFT JOIN monthly previous
    ON previous.movie_id = m.movie_id AND previous.first_day + INTERVAL 1 MONTH = m.first_day
WINDOW so_far AS (PARTITION BY m.movie_id ORDER BY m.first_day)
"""


def rating_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a movie's rating volume spiked relative to the preceding 28 days."""
    return trends.find_burst_days(Dataset(spark, data_dir).ratings)


RATING_BURST_DAYS_SQL = f"""
WITH {DATED_CTE}, daily AS (
    SELECT movie_id, {RATED_DAY} AS rated_day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
           avg(rating) AS avg_rating, sum(rating) AS total
    FROM dated GROUP BY ALL),
compared AS (
    SELECT d.movie_id, d.rated_day, d.n_ratings, d.n_raters, d.avg_rating,
           coalesce(sum(p.n_ratings), 0)::BIGINT AS prior_ratings, sum(p.total) / sum(p.n_ratings) AS prior_avg
    FROM daily d LEFT JOIN daily p ON p.movie_id = d.movie_id AND d.rated_day - p.rated_day BETWEEN 1 AND 28
    WHERE d.n_ratings > 10 GROUP BY ALL)
FROM compared WHERE n_ratings > 5 * prior_ratings / 28
"""


def ratings_with_prior_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the count and average of strictly earlier ratings for its movie and for its user."""
    return trends.compute_point_in_time_averages(Dataset(spark, data_dir).ratings)


RATINGS_WITH_PRIOR_AVERAGES_SQL = f"""
WITH {DATED_CTE}
SELECT *, count(*) OVER of_movie AS movie_prior_ratings, avg(rating) OVER of_movie AS movie_prior_avg,
       count(*) OVER of_user AS user_prior_ratings, avg(rating) OVER of_user AS user_prior_avg
FROM dated
WINDOW of_movie AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_user AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
