"""Exact cosine similarity between movies, computed from each user's co-rated pairs.

Each pair is generated once per user, inside the JVM, and partially aggregated before the shuffle. Long
rating lists are split into blocks and the block pairs are distributed across all tasks, which avoids skew
from any number of bot accounts. The few heavy users who would dominate the self-join are excluded from it,
and their contributions are added to the remaining candidate pairs afterwards.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from reelmark.operators.ratings import filter_count_above
from reelmark.operators.skew import hash_bucket, explode_buckets
from reelmark.session import shuffle_partitions
from reelmark.storage.scratch import materialize, materialize_with_metrics

# Target number of movies per block of a user's ratings. Two blocks produce about a million pairs.
BLOCK_MOVIES = 1_000

# Users above both this movie count and this share of all pairs are excluded from the self-join.
HEAVY_USER_MOVIES = 2_000
_HEAVY_USER_SHARE = 0.05


def compute_movie_similarities(
    latest_ratings: DataFrame, count_threshold: int, overlap_threshold: int
) -> DataFrame:
    """Compute ``n_common`` and ``similarity`` for pairs of frequently rated movies with enough common raters.

    Both thresholds are exclusive. ``latest_ratings`` has one rating per user and movie and is scanned several
    times, so it should be materialized. Each pair appears in both directions, as ``movie_id`` and
    ``similar_movie_id``.
    """
    norm = sqrt(F.sum(col("rating") * col("rating"))).alias("norm")
    movie_stats = latest_ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), norm
    )
    movies = materialize(filter_count_above(movie_stats, count_threshold))
    ratings = latest_ratings.join(movies, "movie_id", "left_semi")
    user_counts, metrics = materialize_with_metrics(
        ratings.groupBy("user_id").agg(count("*").alias("length")),
        n_products=expr("coalesce(sum(pow(length, 2)), 0)"),
    )

    # Cap the number of heavy users so that they alone cannot push a pair over the overlap threshold.
    is_heavy = col("length") > max(
        HEAVY_USER_MOVIES, math.sqrt(metrics["n_products"] * _HEAVY_USER_SHARE)
    )
    heavy_users = [
        row.user_id
        for row in user_counts.filter(is_heavy)
        .orderBy(desc("length"), "user_id")
        .take(overlap_threshold)
    ]
    pair_stats = _aggregate_movie_pairs(
        build_block_pairs(
            ratings.filter(~col("user_id").isin(heavy_users)), user_counts
        )
    )
    candidate_pairs = pair_stats.filter(
        col("n_common") > overlap_threshold - len(heavy_users)
    ).selectExpr(
        "stack(2, low, high, high, low) AS (movie_id, similar_movie_id)",
        "n_common",
        "product",
    )

    movies = _with_user_ratings(heavy_users, movies, ratings)
    similar_movies = movies.toDF(*(f"similar_{name}" for name in movies.columns))
    heavy_products = [
        col("votes")[index] * col("similar_votes")[index]
        for index in range(len(heavy_users))
    ]
    return (
        candidate_pairs.join(similar_movies, "similar_movie_id")
        .join(movies, "movie_id")
        .select(
            "movie_id",
            "similar_movie_id",
            sum(
                ((product > 0).cast("int") for product in heavy_products),
                col("n_common"),
            ).alias("n_common"),
            (
                sum(heavy_products, col("product"))
                / (col("norm") * col("similar_norm"))
            ).alias("similarity"),
        )
        .filter(col("n_common") > overlap_threshold)
    )


def _with_user_ratings(
    user_ids: list[int], movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add a ``votes`` array with each given user's rating of the movie, or 0 if unrated."""
    if not user_ids:
        return movies
    rating_array = array(
        *(
            F.max(when(col("user_id") == user_id, col("rating")).otherwise(0))
            for user_id in user_ids
        )
    )
    user_ratings = (
        ratings.filter(col("user_id").isin(user_ids))
        .groupBy("movie_id")
        .agg(rating_array.alias("votes"))
    )
    joined = movies.join(user_ratings, "movie_id", "left")
    return materialize(
        joined.withColumn("votes", coalesce("votes", lit([0] * len(user_ids))))
    )


def build_block_pairs(ratings: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one row per user and block pair, with the two blocks' ratings in ``hosts`` and ``guests``.

    ``guests`` is empty when a block is paired with itself. ``lists`` is a materialized table of each user's
    rating count (``length``). A typical user's ratings fit in one block and are shuffled once.
    """
    multi_block_users = lists.filter(col("length") > BLOCK_MOVIES)
    n_blocks = coalesce(ceil(col("length") / BLOCK_MOVIES), lit(1))
    is_left = col("block") == col("host")
    rating = struct("movie_id", "rating")
    left_ratings = collect_list(when(is_left, rating))
    right_ratings = collect_list(when(~is_left, rating))
    return (
        ratings.join(materialize(multi_block_users), "user_id", "left")
        .select(
            "*",
            hash_bucket(["movie_id"], n_blocks).alias("block"),
            explode_buckets(n_blocks).alias("other"),
        )
        .withColumns(
            {"host": least("block", "other"), "guest": greatest("block", "other")}
        )
        .repartition(
            shuffle_partitions(ratings.sparkSession), "user_id", "host", "guest"
        )
        .groupBy("user_id", "host", "guest")
        .agg(left_ratings.alias("hosts"), right_ratings.alias("guests"))
    )


def _aggregate_movie_pairs(block_pairs: DataFrame) -> DataFrame:
    """Compute ``n_common`` and the rating dot ``product`` for each movie pair (``low``, ``high``)."""
    return (
        block_pairs.selectExpr("*", "posexplode(hosts) AS (place, first)")
        .selectExpr(
            "first",
            "explode(if(host = guest, slice(hosts, 1, place), guests)) AS second",
        )
        .groupBy(
            least("first.movie_id", "second.movie_id").alias("low"),
            greatest("first.movie_id", "second.movie_id").alias("high"),
        )
        .agg(
            count("*").alias("n_common"),
            expr("sum(first.rating * second.rating) AS product"),
        )
    )
