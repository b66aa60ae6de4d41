"""Item-based and user-based collaborative filtering.

``latest_ratings`` holds the latest rating per user and movie. It is read several times, so it should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    min_by,
    struct,
    when,
)

from reelmark.operators.cooccurrence import compute_movie_similarities
from reelmark.operators.ranking import number_rows, to_fixed_point, top_n_per_group
from reelmark.operators.ratings import PAIR_KEY
from reelmark.operators.skew import transform_per_key
from reelmark.storage.scratch import materialize
from reelmark.thresholds import (
    CANDIDATE_THRESHOLD,
    MIN_LIKED_RATING,
    POPULARITY_THRESHOLD,
)


def movie_neighbors(
    latest_ratings: DataFrame,
    n: int = 10,
    candidate_above: int = CANDIDATE_THRESHOLD,
    common_above: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``n`` most similar popular movies for each popular movie, by cosine similarity of their ratings."""
    similarities = compute_movie_similarities(
        latest_ratings, candidate_above, common_above
    )
    nearest = top_n_per_group(
        similarities,
        ["movie_id"],
        n,
        [to_fixed_point("similarity").desc(), "similar_movie_id"],
    )
    return nearest.select(
        "movie_id", "place", "similar_movie_id", "n_common", "similarity"
    )


def recommend_by_movies(
    latest_ratings: DataFrame, neighbors: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top ``n`` unrated movies, ranked by total similarity to the movies they like.

    ``neighbors`` comes from :func:`movie_neighbors`. ``because_movie_id`` is the liked movie that contributed most.
    """
    # Replacing the composite sort key with a single number lets the large aggregation use a hash aggregate.
    ranked = number_rows(
        neighbors,
        [to_fixed_point("similarity").desc(), "movie_id", "place"],
        "precedence",
    )
    candidate = struct("similar_movie_id", "similarity", "precedence")
    candidates_by_movie = materialize(
        ranked.groupBy("movie_id").agg(collect_list(candidate).alias("offers"))
    )
    # Each rated movie is also its own top-precedence candidate, which flags it as rated without a second join.
    self_candidate = expr(
        "array(struct(movie_id AS similar_movie_id, 0D AS similarity, 0L AS precedence))"
    )
    candidates = coalesce(
        when(col("rating") >= MIN_LIKED_RATING, concat(self_candidate, "offers")),
        self_candidate,
    )

    def select_top_candidates(ratings: DataFrame) -> DataFrame:
        scores = (
            ratings.select(*PAIR_KEY, inline(candidates))
            .groupBy("user_id", "similar_movie_id")
            .agg(
                F.sum("similarity").alias("score"),
                min_by("movie_id", "precedence").alias("because_movie_id"),
            )
            .filter("because_movie_id <> similar_movie_id")
            .withColumnRenamed("similar_movie_id", "movie_id")
        )
        return top_n_per_group(
            scores, ["user_id"], n, [to_fixed_point("score").desc(), "movie_id"]
        )

    recommendations = transform_per_key(
        latest_ratings,
        ["user_id"],
        select_top_candidates,
        about_movies=candidates_by_movie,
    )
    return recommendations.select(
        "user_id", "place", "movie_id", "score", "because_movie_id"
    )


def user_neighbors(
    latest_ratings: DataFrame, users: DataFrame, n: int = 30, min_shared: int = 5
) -> DataFrame:
    """Return the ``n`` most similar users for each ``target`` in ``users``, by Pearson correlation on co-rated movies.

    The correlation, ``weight``, is computed from exact integer sums, so zero variance is detected exactly.
    """
    target_ratings = latest_ratings.join(users, "user_id", "left_semi").selectExpr(
        "user_id AS target", "movie_id", "rating AS own"
    )

    def build_co_moment_sql(left: str, right: str) -> str:
        return f"(double(count(*)) * sum({left} * {right}) - double(sum({left})) * sum({right}))"

    denominator = f"sqrt({build_co_moment_sql('own', 'own')} * {build_co_moment_sql('rating', 'rating')})"
    weights = (
        latest_ratings.join(materialize(target_ratings), "movie_id")
        .filter("user_id <> target")
        .groupBy("target", "user_id")
        .agg(
            count("*").alias("n_shared"),
            expr(
                f"try_divide({build_co_moment_sql('own', 'rating')}, {denominator}) weight"
            ),
        )
        .filter((col("n_shared") >= min_shared) & (to_fixed_point("weight") > 0))
    )
    nearest = top_n_per_group(
        weights, ["target"], n, [to_fixed_point("weight").desc(), "user_id"]
    )
    return nearest.select("target", "user_id", "weight")


def recommend_by_users(
    latest_ratings: DataFrame, neighbors: DataFrame, n: int = 20, min_neighbors: int = 2
) -> DataFrame:
    """Return the top ``n`` unrated movies by predicted rating for each target from :func:`user_neighbors`.

    ``prediction`` is the target's mean rating plus the weighted average of the neighbors' mean-centered ratings.
    """
    neighbors = materialize(neighbors)
    relevant_users = neighbors.selectExpr("explode(array(target, user_id)) AS user_id")
    relevant_ratings = materialize(
        latest_ratings.join(relevant_users, "user_id", "left_semi")
    )
    user_means = relevant_ratings.groupBy("user_id").agg(avg("rating").alias("mean"))
    predictions = (
        neighbors.join(user_means, "user_id")
        .join(user_means.selectExpr("user_id AS target", "mean AS own_mean"), "target")
        .join(relevant_ratings, "user_id")
        .groupBy(col("target").alias("user_id"), "movie_id")
        .agg(
            expr(
                "max(own_mean) + sum(weight * (rating - mean)) / sum(weight) AS prediction"
            ),
            expr("int(count(*)) AS n_neighbors"),
        )
        .filter(col("n_neighbors") >= min_neighbors)
        .join(relevant_ratings, PAIR_KEY, "left_anti")
    )
    recommendations = top_n_per_group(
        predictions, ["user_id"], n, [to_fixed_point("prediction").desc(), "movie_id"]
    )
    return recommendations.select(
        "user_id", "place", "movie_id", "prediction", "n_neighbors"
    )
