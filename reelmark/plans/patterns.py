"""Graph analysis, pattern mining and vote stuffing detection queries over user-movie ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.analytics import tastes, vote_stuffing
from reelmark.jobs.integrity import detect_vote_stuffing
from reelmark.operators import graph
from reelmark.operators.ratings import latest_votes, rated_pairs
from reelmark.operators.set_similarity import find_similar_users
from reelmark.operators.skew import materialize_by_user
from reelmark.plans.sql_parts import LATEST_CTE, LINKS_CTE
from reelmark.recommender.baseline import fit_biases
from reelmark.sources.dataset import Dataset
from reelmark.storage.scratch import scratch_path


def dense_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core ratings, where every user has at least 20 movies and every movie has more than 10 users."""
    return graph.compute_k_core(Dataset(spark, data_dir).ratings)


DENSE_CORE_RATINGS_SQL = f"""
WITH RECURSIVE {LATEST_CTE}, peeled AS (
    SELECT *, 0::BIGINT AS user_ratings, 0::BIGINT AS movie_ratings, false AS is_core FROM latest
    UNION ALL
    FROM (
        SELECT *, bool_and(of_user >= 20 AND of_movie > 10) OVER ()
        FROM (SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id) AS of_user,
                     count(*) OVER (PARTITION BY movie_id) AS of_movie
              FROM peeled WHERE NOT is_core))
    WHERE of_user >= 20 AND of_movie > 10)
SELECT * EXCLUDE (is_core) FROM peeled WHERE is_core
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph."""
    return graph.find_connected_components(Dataset(spark, data_dir).ratings)


RATING_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINKS_CTE}, spread AS (
    SELECT *, movie_id AS component_id, false AS is_settled FROM links
    UNION ALL
    SELECT user_id, movie_id, lowest, bool_and(lowest = component_id) OVER ()
    FROM (SELECT *, min(of_user) OVER (PARTITION BY movie_id) AS lowest
          FROM (SELECT *, min(component_id) OVER (PARTITION BY user_id) AS of_user FROM spread WHERE NOT is_settled))),
members AS (
    SELECT 'user' AS side, user_id AS entity_id, component_id FROM spread WHERE is_settled
    UNION SELECT 'movie', movie_id, component_id FROM spread WHERE is_settled)
SELECT *, count(*) FILTER (side = 'user') OVER (PARTITION BY component_id) AS n_users,
       count(*) FILTER (side = 'movie') OVER (PARTITION BY component_id) AS n_movies
FROM members
"""


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate movie and user bias terms relative to the global mean rating."""
    return fit_biases(
        materialize_by_user(Dataset(spark, data_dir).ratings, latest_votes)
    )


_BIAS_STEPS = ", ".join(f"""
    movies_{step} AS (
        SELECT movie_id, count(*) AS n, sum(centred - bias) / (count(*) + 10) AS bias
        FROM residuals JOIN users_{step - 1} USING (user_id) GROUP BY movie_id),
    users_{step} AS (
        SELECT user_id, count(*) AS n, sum(centred - bias) / (count(*) + 10) AS bias
        FROM residuals JOIN movies_{step} USING (movie_id) GROUP BY user_id)
    """ for step in range(1, 6))
RATING_BIAS_BASELINE_SQL = f"""
WITH {LATEST_CTE}, residuals AS (SELECT *, rating - avg(rating) OVER () AS centred FROM latest),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM latest), {_BIAS_STEPS}
SELECT *, (SELECT avg(rating) FROM latest) AS overall_avg
FROM (SELECT 'user' AS side, user_id AS entity_id, n AS n_ratings, bias FROM users_5
      UNION ALL SELECT 'movie', * FROM movies_5)
"""


def movies_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of liked movies and compute their lift."""
    return tastes.find_frequent_itemsets(Dataset(spark, data_dir).ratings)


MOVIES_LIKED_TOGETHER_SQL = f"""
WITH RECURSIVE {LATEST_CTE}, likes AS (
    SELECT user_id, movie_id, count(DISTINCT user_id) OVER () AS n_all, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM latest WHERE rating >= 4 QUALIFY n_fans > 20 AND n_fans * 500 >= n_all),
grown AS (
    SELECT user_id, n_all, [movie_id] AS ids, n_fans / n_all AS chance, n_fans AS n_users FROM likes
    UNION ALL
    SELECT user_id, likes.n_all, list_append(ids, movie_id), chance * n_fans / likes.n_all,
           count(*) OVER (PARTITION BY ids, movie_id) AS n_together
    FROM grown JOIN likes USING (user_id) WHERE movie_id > ids[-1]
    QUALIFY n_together > 20 AND n_together * 500 >= likes.n_all)
SELECT DISTINCT array_to_string(ids, ',') AS movie_set, len(ids)::INT AS n_movies, n_users,
       n_users / n_all / chance AS lift
FROM grown WHERE len(ids) > 1
"""


def approx_lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active users with nearly identical sets of rated movies."""
    return find_similar_users(
        materialize_by_user(Dataset(spark, data_dir).ratings, rated_pairs)
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genre distribution of their rated movies."""
    data = Dataset(spark, data_dir)
    return tastes.cluster_users_by_genre(data.ratings, data.movies, data.genres)


def account_suspicion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote stuffing signals per account from the stored and feed ratings, and flag suspicious accounts."""
    data = Dataset(spark, data_dir)
    return vote_stuffing.score_accounts(
        vote_stuffing.Evidence.of(data.all_ratings), data.raters
    )


def vote_stuffing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts with coordinated or copied votes into collusion rings, using stored, feed and poll ratings."""
    data = Dataset(spark, data_dir)
    return vote_stuffing.find_collusion_rings(
        vote_stuffing.Evidence.of(data.all_ratings.unionByName(data.poll_ratings))
    )


def vote_stuffing_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies excluding votes from suspicious accounts, with the unfiltered statistics for comparison."""
    data = Dataset(spark, data_dir)
    return detect_vote_stuffing(
        data.all_ratings, data.raters, scratch_path(spark, "vote-stuffing")
    )
