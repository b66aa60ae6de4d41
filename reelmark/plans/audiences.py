"""Genre and user analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.analytics import genres, users
from reelmark.plans.sql_parts import (
    LATEST_CTE,
    MOVIE_GENRES_CTE,
    RATED_DAY,
    TOTALS_CTE,
    VALID_CTE,
)
from reelmark.sources.dataset import Dataset


def genre_rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram, average rating and movie count for each genre."""
    data = Dataset(spark, data_dir)
    return genres.compute_genre_histograms(data.ratings, data.movies, data.genres)


GENRE_RATING_BREAKDOWN_SQL = f"""
WITH {VALID_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       count(*) FILTER (rating = 1) AS n_1, count(*) FILTER (rating = 2) AS n_2, count(*) FILTER (rating = 3) AS n_3,
       count(*) FILTER (rating = 4) AS n_4, count(*) FILTER (rating = 5) AS n_5, avg(rating) AS avg_rating
FROM genres LEFT JOIN movie_genres USING (genre) LEFT JOIN valid USING (movie_id) GROUP BY genre
"""


def genre_combination_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rating count and average rating for each distinct genre combination."""
    data = Dataset(spark, data_dir)
    return genres.compute_genre_combination_stats(
        data.ratings, data.movies, data.genres
    )


GENRE_COMBINATION_BREAKDOWN_SQL = f"""
WITH {VALID_CTE}, {MOVIE_GENRES_CTE}, combined AS (
    SELECT movie_id, coalesce(string_agg(genre, '|' ORDER BY flag_index), '') AS combination,
           count(genre)::INT AS n_genres
    FROM movies LEFT JOIN movie_genres USING (movie_id) GROUP BY movie_id)
SELECT combination, n_genres, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       avg(rating) AS avg_rating
FROM combined LEFT JOIN valid USING (movie_id) GROUP BY ALL
"""


def worst_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest-rated popular movies in each genre."""
    data = Dataset(spark, data_dir)
    return genres.get_lowest_rated_per_genre(data.ratings, data.movies, data.genres)


WORST_MOVIES_PER_GENRE_SQL = f"""
WITH {TOTALS_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY avg_rating, movie_id))::INT AS place,
       movie_id, title, n_ratings, avg_rating
FROM totals JOIN movie_genres USING (movie_id) WHERE n_ratings > 10 QUALIFY place <= 10
"""


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most-rated genres with the user's average rating for each."""
    data = Dataset(spark, data_dir)
    return genres.get_favorite_genres(data.ratings, data.movies, data.genres)


USER_GENRE_PREFERENCES_SQL = f"""
WITH {LATEST_CTE}, {MOVIE_GENRES_CTE}, per_genre AS (
    SELECT user_id, genre, flag_index, n_all, count(*) AS n_movies, sum(rating) / count(*) AS avg_rating
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_all FROM latest) JOIN movie_genres USING (movie_id)
    GROUP BY ALL)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY n_movies DESC, avg_rating DESC, flag_index))::INT AS place,
       genre, n_movies, avg_rating, n_movies / n_all AS movie_share
FROM per_genre QUALIFY place <= 3
"""


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings by the target users, with movie titles."""
    data = Dataset(spark, data_dir)
    return users.get_rating_history(data.ratings, data.movies, data.target_users)


USER_RATING_HISTORY_SQL = """
SELECT user_id, movie_id, title, rating, rated_at
FROM ratings SEMI JOIN target_users USING (user_id) LEFT JOIN movies USING (movie_id)
"""


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and how their ratings compare with the movies' overall averages."""
    return users.build_rating_profiles(Dataset(spark, data_dir).ratings)


USER_RATING_PROFILES_SQL = f"""
WITH {VALID_CTE}, {TOTALS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, n_movies >= 20 AS is_active,
       avg(rating) AS avg_rating, stddev_pop(rating) AS rating_stddev, avg(totals.avg_rating) AS crowd_avg,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid JOIN totals USING (movie_id) GROUP BY user_id
"""


def demographic_rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings into a cube over age band, gender and occupation."""
    data = Dataset(spark, data_dir)
    return users.build_demographic_cube(data.ratings, data.raters, data.occupations)


DEMOGRAPHIC_RATING_BREAKDOWN_SQL = f"""
WITH {VALID_CTE}, labelled AS (
    SELECT user_id, rating, if(age BETWEEN 1 AND 120, (age // 10 * 10) || 's', 'Unknown') AS a,
           coalesce(nullif(upper(trim(gender, ' ')), ''), 'Unknown') AS g, coalesce(listed.occupation, 'Unknown') AS o
    FROM valid LEFT JOIN raters USING (user_id)
    LEFT JOIN occupations listed ON listed.occupation = lower(trim(raters.occupation, ' ')))
SELECT coalesce(a, 'All') AS age_band, coalesce(g, 'All') AS gender, coalesce(o, 'All') AS occupation,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM labelled GROUP BY CUBE (a, g, o) HAVING count(*) > 0
"""


def occupation_favorite_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated movies per occupation, with each movie's average across all users."""
    data = Dataset(spark, data_dir)
    return users.get_top_movies_per_occupation(
        data.ratings, data.raters, data.occupations, data.movies
    )


OCCUPATION_FAVORITE_MOVIES_SQL = f"""
WITH {LATEST_CTE}, overall AS (SELECT movie_id, avg(rating) AS overall_avg FROM latest GROUP BY movie_id),
cells AS (
    SELECT listed.occupation, movie_id, count(*) AS n_raters, sum(rating) / count(*) AS avg_rating
    FROM latest JOIN raters USING (user_id)
    JOIN occupations listed ON listed.occupation = lower(trim(raters.occupation, ' '))
    GROUP BY ALL HAVING count(*) > 10)
SELECT occupation, (row_number() OVER (PARTITION BY occupation ORDER BY avg_rating DESC, movie_id))::INT AS place,
       movie_id, title, n_raters, avg_rating, overall_avg
FROM cells JOIN overall USING (movie_id) LEFT JOIN movies USING (movie_id) QUALIFY place <= 10
"""


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    return users.compute_cohort_retention(Dataset(spark, data_dir).ratings)


RATER_COHORT_RETENTION_SQL = f"""
WITH {VALID_CTE}, months AS (
    SELECT user_id, date_trunc('month', {RATED_DAY}) AS month FROM valid WHERE rated_at BETWEEN 1 AND 253402300799),
cohorts AS (
    SELECT user_id, min(month) AS cohort, count(*) OVER (PARTITION BY cohort) AS n_cohort FROM months GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since, n_cohort,
       count(DISTINCT user_id) AS n_active, count(*) AS n_ratings, count(DISTINCT user_id) / n_cohort AS retention
FROM months JOIN cohorts USING (user_id) GROUP BY cohort, month, n_cohort
"""
