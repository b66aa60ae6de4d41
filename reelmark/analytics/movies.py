"""Rating statistics by movie: totals, rankings and popularity distribution."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    lower,
    regexp_replace,
    sqrt,
    struct,
    trim,
    when,
)

from reelmark.functions.text import is_not_blank
from reelmark.operators.catalog import release_year, top_movies, with_titles
from reelmark.operators.ranking import number_rows, to_fixed_point
from reelmark.operators.ratings import (
    count_and_sum,
    latest_ratings,
    level_counts,
    mean_rating,
    movie_totals,
    filter_count_above,
    sum_columns,
    valid_ratings,
)
from reelmark.operators.skew import add_shuffle_boundary
from reelmark.thresholds import POPULARITY_THRESHOLD, RATING_LEVELS

RANKING_COLUMNS = ("place", "movie_id", "title", "n_ratings", "avg_rating")


def compute_rating_stats(
    ratings: DataFrame, movies: DataFrame, count_threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return each rated movie's title, rating count, distinct rater count, rating sum, mean and popularity flag."""
    totals = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(*count_and_sum(), count_distinct("user_id").alias("n_raters"))
    )
    return with_titles(totals, movies).select(
        "movie_id",
        "title",
        "n_ratings",
        "n_raters",
        "rating_sum",
        mean_rating().alias("avg_rating"),
        (col("n_ratings") > count_threshold).alias("is_popular"),
    )


def get_lowest_rated_movies(
    totals: DataFrame,
    movies: DataFrame,
    n: int,
    count_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``n`` popular movies with the lowest mean from per-movie totals, breaking ties by lowest id."""
    popular = filter_count_above(totals, count_threshold)
    return top_movies(popular, movies, n, ["avg_rating", "movie_id"]).select(
        *RANKING_COLUMNS
    )


def get_highest_rated_movies(
    totals: DataFrame,
    movies: DataFrame,
    n: int,
    count_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``n`` popular movies with the highest mean from per-movie totals, breaking ties by lowest id."""
    popular = filter_count_above(totals, count_threshold)
    return top_movies(popular, movies, n, [desc("avg_rating"), "movie_id"]).select(
        *RANKING_COLUMNS
    )


def compute_popularity_concentration(ratings: DataFrame) -> DataFrame:
    """Group movies by rating count and compute the cumulative share of movies and ratings at or above each count.

    Unpartitioned windows are safe here: n ratings yield at most sqrt(2n) distinct counts, which is
    under three million narrow rows for four trillion ratings.
    """
    histogram = (
        movie_totals(ratings)
        .groupBy("n_ratings")
        .agg(
            F.count("*").alias("n_movies"),
            F.min("movie_id").alias("lowest_movie_id"),
            F.max("movie_id").alias("highest_movie_id"),
        )
    )
    cumulative_window = Window.orderBy(desc("n_ratings"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(amount: Column) -> Column:
        return F.sum(amount).over(cumulative_window) / F.sum(amount).over(total_window)

    return histogram.withColumns(
        {
            "movie_share": cumulative_share(col("n_movies")),
            "rating_share": cumulative_share(expr("n_movies * n_ratings")),
        }
    )


def compute_rating_distribution(
    ratings: DataFrame, count_threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Compute each popular movie's rating histogram and derive its exact median, mode and standard deviation."""
    histograms = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(*count_and_sum(), *level_counts())
    )
    counts = {level: col(f"n_{level}") for level in RATING_LEVELS}
    cumulative_counts = dict(zip(counts, accumulate(counts.values())))
    n_ratings = col("n_ratings")

    def find_lowest_level(predicate: Callable[[int], Column]) -> Column:
        return coalesce(*(when(predicate(level), level) for level in RATING_LEVELS))

    lower_median = find_lowest_level(
        lambda level: 2 * cumulative_counts[level] >= n_ratings
    )
    upper_median = find_lowest_level(
        lambda level: 2 * cumulative_counts[level] > n_ratings
    )
    squared_deviation_sum = sum(
        count * (level - mean_rating()) ** 2 for level, count in counts.items()
    )
    return filter_count_above(histograms, count_threshold).select(
        "movie_id",
        "n_ratings",
        *counts.values(),
        ((lower_median + upper_median) / 2).alias("median_rating"),
        find_lowest_level(
            lambda level: counts[level] == greatest(*counts.values())
        ).alias("modal_rating"),
        sqrt(squared_deviation_sum / n_ratings).alias("rating_stddev"),
    )


def damped_mean(
    sum_column: str, count_column: str, global_mean: Column, damping: int
) -> Column:
    """Return a Bayesian average that adds ``damping`` pseudo-ratings at the global mean."""
    return (col(sum_column) + damping * global_mean) / (col(count_column) + damping)


def rank_by_damped_mean(
    ratings: DataFrame, movies: DataFrame, damping: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Rank all rated movies by the damped mean of each user's latest rating, so no minimum count is needed."""
    totals = movie_totals(latest_ratings(ratings)).withColumnRenamed(
        "n_ratings", "n_raters"
    )
    global_mean = totals.select(
        mean_rating(F.sum("rating_sum"), F.sum("n_raters"))
    ).scalar()
    scored = totals.withColumn(
        "score", damped_mean("rating_sum", "n_raters", global_mean, damping)
    )
    ranked = number_rows(scored, [to_fixed_point("score").desc(), "movie_id"])
    return with_titles(ranked, movies).select(
        "movie_id", "title", "n_raters", "avg_rating", "score", "place"
    )


def find_duplicate_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find movies whose titles match after normalizing case and spacing, with pooled statistics for each group."""
    normalized_title = regexp_replace(trim(lower("title")), " +", " ").alias("spelling")
    titled_movies = movies.filter(is_not_blank(col("title"))).select(
        "movie_id", "title", normalized_title
    )
    movie_stats = titled_movies.join(movie_totals(ratings), "movie_id", "left").fillna(
        {"n_ratings": 0}
    )
    title_stats = movie_stats.groupBy("spelling").agg(
        F.min("movie_id").alias("first_movie_id"),
        F.count("*").alias("n_movies"),
        F.sum("n_ratings").alias("pooled_ratings"),
        mean_rating(F.sum("rating_sum"), F.sum("n_ratings")).alias("pooled_avg"),
    )
    return movie_stats.join(
        add_shuffle_boundary(title_stats.filter("n_movies > 1")), "spelling"
    ).select(
        "movie_id",
        "title",
        "first_movie_id",
        "n_movies",
        "n_ratings",
        "avg_rating",
        "pooled_ratings",
        "pooled_avg",
    )


def compute_release_year_stats(
    ratings: DataFrame, movies: DataFrame, count_threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Compute the movie count, rating count, mean rating and lowest-rated popular movie per release year."""
    release_years = movies.select(
        "movie_id", release_year().alias("release_year")
    ).filter("release_year IS NOT NULL")
    sort_key = when(
        col("n_ratings") > count_threshold, struct("avg_rating", "movie_id")
    )
    return (
        release_years.join(movie_totals(ratings), "movie_id", "left")
        .groupBy("release_year")
        .agg(
            F.count("*").alias("n_movies"),
            *sum_columns("n_ratings"),
            mean_rating(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
            F.min(sort_key)["movie_id"].alias("worst_movie_id"),
        )
    )
