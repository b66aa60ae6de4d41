"""Queries that generate recommendations directly from ratings, without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.operators.ratings import latest_votes
from reelmark.operators.skew import materialize_by_user
from reelmark.plans.sql_parts import LATEST_CTE, LINKS_CTE, TOTALS_CTE
from reelmark.recommender import neighbors, popular
from reelmark.recommender.random_walk import recommend_by_walk
from reelmark.sources.dataset import Dataset


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each target user with every frequently rated movie to generate candidates for scoring."""
    data = Dataset(spark, data_dir)
    return popular.pair_with_candidates(data.ratings, data.target_users)


CANDIDATE_PAIRS_SQL = f"""
WITH {TOTALS_CTE}, {LINKS_CTE}, pairs AS (
    SELECT unnest((SELECT list(DISTINCT user_id) FROM target_users)) AS user_id, movie_id, n_ratings
    FROM totals WHERE n_ratings > 100)
SELECT pairs.*, links.user_id IS NOT NULL AS already_rated FROM pairs LEFT JOIN links USING (user_id, movie_id)
"""


def unseen_popular_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unseen, frequently rated movies by average rating for each user with a profile or rating."""
    data = Dataset(spark, data_dir)
    users = data.raters.select("user_id").unionByName(data.ratings.select("user_id"))
    return popular.recommend_top_unseen(data.ratings, users)


UNSEEN_POPULAR_RECOMMENDATIONS_SQL = f"""
WITH {TOTALS_CTE}, {LINKS_CTE}, pairs AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM totals WHERE n_ratings > 100)) AS movie_id
    FROM (SELECT user_id FROM raters UNION SELECT user_id FROM ratings))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, movie_id))::INT AS place,
       movie_id, avg_rating
FROM pairs ANTI JOIN links USING (user_id, movie_id) JOIN totals USING (movie_id) QUALIFY place <= 20
"""


def similar_movies_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequently rated movie's 10 nearest neighbors by cosine similarity of ratings."""
    return neighbors.movie_neighbors(
        materialize_by_user(Dataset(spark, data_dir).ratings, latest_votes)
    )


SIMILAR_MOVIES_BY_RATINGS_SQL = f"""
WITH {LATEST_CTE}, used AS (
    SELECT *, sqrt(sum(rating * rating) OVER movie) AS norm FROM latest
    WINDOW movie AS (PARTITION BY movie_id) QUALIFY count(*) OVER movie > 100),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
           sum(a.rating * b.rating) / max(a.norm * b.norm) AS similarity
    FROM used a JOIN used b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) > 10)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id))::INT AS place,
       similar_movie_id, n_common, similarity
FROM cosines QUALIFY place <= 10
"""


def movie_neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 movies per user by item-based collaborative filtering, each with its most similar liked movie."""
    latest_ratings = materialize_by_user(Dataset(spark, data_dir).ratings, latest_votes)
    return neighbors.recommend_by_movies(
        latest_ratings, neighbors.movie_neighbors(latest_ratings)
    )


MOVIE_NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {LATEST_CTE}, neighbors AS ({SIMILAR_MOVIES_BY_RATINGS_SQL}), scores AS (
    SELECT user_id, similar_movie_id AS movie_id, sum(similarity) AS score,
           first(latest.movie_id ORDER BY round(similarity, 9) DESC, latest.movie_id) AS because_movie_id
    FROM latest JOIN neighbors USING (movie_id) WHERE rating >= 4 GROUP BY user_id, similar_movie_id)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS place,
       movie_id, score, because_movie_id
FROM scores ANTI JOIN latest USING (user_id, movie_id) QUALIFY place <= 10
"""


def user_neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 movies per target user by user-based collaborative filtering."""
    data = Dataset(spark, data_dir)
    latest_ratings = materialize_by_user(data.ratings, latest_votes)
    return neighbors.recommend_by_users(
        latest_ratings, neighbors.user_neighbors(latest_ratings, data.target_users)
    )


USER_NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {LATEST_CTE}, centred AS (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS mean FROM latest),
weights AS (
    SELECT a.user_id, a.mean, b.user_id AS neighbor, corr(a.rating, b.rating) AS weight
    FROM centred a JOIN latest b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    WHERE a.user_id IN (SELECT user_id FROM target_users) GROUP BY ALL
    HAVING count(*) >= 5 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)),
neighbors AS (
    FROM weights WHERE round(weight, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 9) DESC, neighbor) <= 30),
predictions AS (
    SELECT n.user_id, movie_id, n.mean + sum(weight * (rating - c.mean)) / sum(weight) AS prediction,
           count(*)::INT AS n_neighbors
    FROM neighbors n JOIN centred c ON c.user_id = n.neighbor GROUP BY n.user_id, movie_id, n.mean HAVING count(*) >= 2)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id))::INT AS place,
       movie_id, prediction, n_neighbors
FROM predictions ANTI JOIN latest USING (user_id, movie_id) QUALIFY place <= 20
"""


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unseen movies per target user by random walk with restart on the user-movie graph."""
    data = Dataset(spark, data_dir)
    return recommend_by_walk(data.ratings, data.target_users)


_WALK_STEPS = ", ".join(f"""
    mass_{step} AS MATERIALIZED (
        SELECT walker, is_movie, id, sum(mass) AS mass
        FROM (SELECT walker, NOT is_movie AS is_movie, next_id AS id, 0.85 * mass / degree AS mass
              FROM mass_{step - 1} JOIN moves USING (is_movie, id)
              UNION ALL SELECT walker, false, walker, 0.15 * mass FROM mass_{step - 1})
        GROUP BY ALL)
    """ for step in range(1, 10))
RANDOM_WALK_RECOMMENDATIONS_SQL = f"""
WITH {LINKS_CTE}, moves AS (
    SELECT *, count(*) OVER (PARTITION BY is_movie, id) AS degree
    FROM (SELECT false AS is_movie, user_id AS id, movie_id AS next_id FROM links
          UNION ALL SELECT true, movie_id, user_id FROM links)),
mass_0 AS (SELECT DISTINCT user_id AS walker, false AS is_movie, user_id AS id, 1::DOUBLE AS mass FROM target_users),
{_WALK_STEPS}, scores AS (SELECT walker AS user_id, id AS movie_id, mass AS score FROM mass_9 WHERE is_movie)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id))::INT AS place,
       movie_id, score
FROM scores ANTI JOIN links USING (user_id, movie_id) QUALIFY place <= 20
"""
