"""User preference analysis: frequent itemsets of liked movies and audience segmentation."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    product,
)

from reelmark.functions.vectors import euclidean_distance
from reelmark.operators.catalog import GenreColumns
from reelmark.operators.ratings import PAIR_KEY, latest_ratings, valid_ratings
from reelmark.operators.skew import transform_per_key, materialize_by_user
from reelmark.session import shuffle_partitions
from reelmark.storage.scratch import materialize, materialize_with_metrics
from reelmark.thresholds import MIN_ACTIVE_USER_MOVIES, MIN_LIKED_RATING


def find_frequent_itemsets(
    ratings: DataFrame, count_threshold: int = 20, support_divisor: int = 500
) -> DataFrame:
    """Find frequent itemsets of two or more movies liked by the same users, with their lift.

    An itemset needs more than ``count_threshold`` users and a support of at least ``1 / support_divisor``
    among users who like any movie. Baskets contain only individually frequent movies. This bounds even the
    most active user's basket at ``support_divisor`` times the average number of likes per user.
    """
    likes = materialize_by_user(ratings, _get_liked_pairs)
    n_users = likes.select("user_id").distinct().count()
    min_count = max(count_threshold + 1, math.ceil(n_users / support_divisor))
    like_counts = likes.groupBy("movie_id").agg(count("*").alias("n_fans"))
    frequent_movies = materialize(like_counts.filter(col("n_fans") >= min_count))
    n_partitions = shuffle_partitions(ratings.sparkSession)
    baskets, metrics = materialize_with_metrics(
        likes.join(frequent_movies, "movie_id")
        .repartition(n_partitions, "user_id")
        .groupBy("user_id")
        .agg(collect_list("movie_id").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )

    # FP-growth expects support as a fraction of baskets; subtracting 0.5 guards against floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(metrics["n_rows"], 1))
    fp_growth = FPGrowth(minSupport=min_support, numPartitions=n_partitions)
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"size(items) > 1 AND freq >= {min_count}")
        .selectExpr(
            "array_join(cast(sort_array(items) AS array<string>), ',') AS movie_set",
            "size(items) AS n_movies",
            "freq AS n_users",
            "explode(items) AS movie_id",
        )
        .join(frequent_movies, "movie_id")
        .groupBy("movie_set", "n_movies", "n_users")
        .agg(
            (col("n_users") / n_users / product(col("n_fans") / n_users)).alias("lift")
        )
    )


def _get_liked_pairs(ratings: DataFrame) -> DataFrame:
    return (
        latest_ratings(ratings)
        .filter(col("rating") >= MIN_LIKED_RATING)
        .select(*PAIR_KEY)
    )


def cluster_users_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    genres: DataFrame,
    n_segments: int = 8,
    min_active_movies: int = MIN_ACTIVE_USER_MOVIES,
    seed: int = 42,
) -> DataFrame:
    """Cluster active users into segments with similar genre shares using k-means.

    ``genre_shares`` holds the share of the user's movies in each genre, in flag order;
    ``distance`` is the Euclidean distance from that vector to the centroid of the user's ``segment``.
    """
    genre_columns = GenreColumns(genres)
    n_genres = len(genre_columns.genres)
    shares = array(
        *(count_if(flag) / count("*") for flag in genre_columns.genres)
    ).cast("array<double>")

    def compute_shares(df: DataFrame) -> DataFrame:
        distinct_pairs = (
            valid_ratings(df).select(*PAIR_KEY, *genre_columns.genres).distinct()
        )
        per_user = distinct_pairs.groupBy("user_id").agg(
            count("*").alias("n_movies"), shares.alias("genre_shares")
        )
        return per_user.filter(col("n_movies") >= min_active_movies)

    users, metrics = materialize_with_metrics(
        transform_per_key(
            ratings, ["user_id"], compute_shares, about_movies=genre_columns.of(movies)
        )
    )
    if metrics["n_rows"] and n_genres:
        user_features = users.withColumn("features", array_to_vector("genre_shares"))
        kmeans = KMeans(
            k=n_segments, seed=seed, predictionCol="segment", maxIter=50, tol=2e-3
        )
        users = kmeans.fit(user_features).transform(user_features)
    else:
        users = users.withColumn("segment", lit(0))
    centroid = array(*(avg(col("genre_shares")[dim]) for dim in range(n_genres))).alias(
        "centre"
    )
    distance = euclidean_distance("genre_shares", "centre", n_genres).alias("distance")
    segment_centroids = broadcast(users.groupBy("segment").agg(centroid))
    return users.join(segment_centroids, "segment").select(
        "user_id", "genre_shares", "segment", distance
    )
