"""Approximate statistics from sketches: fixed-size summaries that can be merged without rescanning the ratings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from reelmark.functions.dates import format_month, utc_month
from reelmark.operators.catalog import GenreColumns
from reelmark.operators.ratings import (
    dated_ratings,
    movie_totals,
    sum_columns,
    valid_ratings,
)
from reelmark.storage.files import publishing

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# A HyperLogLog sketch with 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_audience_sketches(
    ratings: DataFrame, movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the rating count and a HyperLogLog sketch of the users for each genre and UTC month.

    Genres are aggregated as columns of one row per month. Grouping by genre would exceed Spark's 128-group
    limit for hash aggregation of sketches, and every task would fall back to sort-based aggregation.
    """
    genre_columns = GenreColumns(genres)
    genre_aggs = [
        struct(
            lit(genre).alias("genre"),
            count_if(flag).alias("n_ratings"),
            hll_sketch_agg(when(col(flag), col("user_id")), _HLL_LG_CONFIG_K).alias(
                "users"
            ),
        )
        for flag, genre in genre_columns.genres.items()
    ]
    return (
        dated_ratings(ratings)
        .join(genre_columns.of(movies), "movie_id")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(utc_month(col("rated_at")).alias("month"), "merge_group")
        .agg(
            array(*genre_aggs)
            .cast("array<struct<genre: string, n_ratings: bigint, users: binary>>")
            .alias("genres")
        )
        .select(format_month(col("month")).alias("rated_month"), inline("genres"))
        .filter("n_ratings > 0")
        .groupBy("rated_month", "genre")
        .agg(*sum_columns("n_ratings"), hll_union_agg("users").alias("users"))
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and month, plus an all-time row per genre with the month ``all``."""
    all_time = sketches.groupBy("genre").agg(
        lit("all").alias("rated_month"),
        *sum_columns("n_ratings"),
        hll_union_agg("users").alias("users"),
    )
    return sketches.unionByName(all_time).select(
        "genre",
        "rated_month",
        "n_ratings",
        hll_sketch_estimate("users").alias("approx_users"),
    )


def store_audiences(
    ratings: DataFrame, movies: DataFrame, genres: DataFrame, output: str
) -> DataFrame:
    """Write each genre's monthly audience sketches to ``{output}/sketches`` and estimate audience sizes from them."""
    spark = ratings.sparkSession
    sketches = build_audience_sketches(ratings, movies, genres)
    with publishing(spark, output) as staging_dir:
        sketches.write.parquet(f"{staging_dir}/sketches")
    return estimate_audience_sizes(
        spark.read.schema(sketches.schema).parquet(f"{output}/sketches")
    )


def compute_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ratings per user, ratings per movie and movie averages, for tuning thresholds."""
    user_stats = (
        valid_ratings(ratings)
        .groupBy("user_id")
        .agg(count("*").alias("ratings_per_user"))
    )
    movie_stats = movie_totals(ratings).selectExpr(
        "n_ratings AS ratings_per_movie", "avg_rating AS movie_average"
    )
    measures = user_stats.unpivot(
        [], "ratings_per_user", "measure", "value"
    ).unionByName(movie_stats.unpivot([], movie_stats.columns, "measure", "value"))
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        measures.groupBy("measure")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
        .select("measure", "n_values", explode("at").alias("pct", "estimate"))
        .select("measure", "pct", "n_values", "estimate")
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find movies with at least ``min_share`` of the valid ratings, without shuffling by movie.

    A frequent-items sketch that tracks k movies has an error below 2.7 / k of all ratings. It is sized
    to keep the error under a quarter of ``min_share``, so there are no false negatives, and no movie
    with less than half of ``min_share`` is reported.
    """
    max_tracked = math.ceil(12 / min_share)
    partial_sketches = (
        valid_ratings(ratings)
        .select("movie_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(movie_id, {max_tracked}) AS sketch"),
            count("*").alias("n_rows"),
        )
    )
    # approx_top_k_combine fails on empty input. Grouping by a constant returns no rows in that case.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n_rows").alias("total_ratings"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total_ratings",
        )
        .filter(col("count") >= 0.75 * min_share * col("total_ratings"))
        .selectExpr("item AS movie_id", "count AS approx_ratings", "total_ratings")
    )
