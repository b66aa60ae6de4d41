"""Rating statistics by genre. Ratings are pre-aggregated per movie so that popular movies don't skew the joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    size,
)

from reelmark.analytics.movies import RANKING_COLUMNS
from reelmark.operators.catalog import (
    broadcast_genres,
    genre_names,
    movie_genres,
    genre_flag_indices,
)
from reelmark.operators.ranking import top_n_per_group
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
from reelmark.operators.skew import transform_per_key
from reelmark.thresholds import POPULARITY_THRESHOLD, RATING_LEVELS

# Sentinel flag index that applies to every movie. Real genre flag indices start at 0.
_ANY_GENRE = -1


def compute_genre_histograms(
    ratings: DataFrame, movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute each genre's movie count, rating histogram and mean. A rating counts toward every genre of its movie."""
    per_movie = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(*count_and_sum(), *level_counts())
    )
    count_columns = ["n_ratings", *(f"n_{level}" for level in RATING_LEVELS)]
    per_genre = (
        movie_genres(movies.join(per_movie, "movie_id", "left"), genres)
        .groupBy("genre")
        .agg(count("*").alias("n_movies"), *sum_columns(*count_columns, "rating_sum"))
    )
    return (
        genres.join(per_genre, "genre", "left")
        .fillna(0, ["n_movies", *count_columns])
        .select("genre", "n_movies", *count_columns, mean_rating().alias("avg_rating"))
    )


def compute_genre_combination_stats(
    ratings: DataFrame, movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the movie count, rating count and mean rating for each distinct combination of genres."""
    return (
        movies.select("movie_id", genre_names(genres).alias("names"))
        .join(movie_totals(ratings), "movie_id", "left")
        .groupBy(
            array_join("names", "|").alias("combination"),
            size("names").alias("n_genres"),
        )
        .agg(count("*").alias("n_movies"), *sum_columns("n_ratings", "rating_sum"))
        .select(
            "combination",
            "n_genres",
            "n_movies",
            "n_ratings",
            mean_rating().alias("avg_rating"),
        )
    )


def get_lowest_rated_per_genre(
    ratings: DataFrame,
    movies: DataFrame,
    genres: DataFrame,
    n: int = 10,
    count_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``n`` lowest-rated popular movies in each genre."""
    popular = movies.join(
        filter_count_above(movie_totals(ratings), count_threshold), "movie_id"
    )
    lowest_rated = top_n_per_group(
        movie_genres(popular, genres), ["genre"], n, ["avg_rating", "movie_id"]
    )
    return lowest_rated.select("genre", *RANKING_COLUMNS)


def get_favorite_genres(
    ratings: DataFrame, movies: DataFrame, genres: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's ``n`` most-rated genres, with the mean rating and share of the user's movies."""
    any_genre = array(lit(_ANY_GENRE))
    movie_flags = movies.select(
        "movie_id", concat(any_genre, genre_flag_indices()).alias("flags")
    )
    movie_share = col("n_movies") / F.max("n_movies").over(
        Window.partitionBy("user_id")
    )

    def rank_genres(df: DataFrame) -> DataFrame:
        per_genre = (
            latest_ratings(df, "flags")
            .select(
                "user_id",
                "rating",
                explode(coalesce("flags", any_genre)).alias("flag_index"),
            )
            .groupBy("user_id", "flag_index")
            .agg(count("*").alias("n_movies"), avg("rating").alias("avg_rating"))
            .withColumn("movie_share", movie_share)
            .join(broadcast_genres(genres), "flag_index")
        )
        return top_n_per_group(
            per_genre,
            ["user_id"],
            n,
            [desc("n_movies"), desc("avg_rating"), "flag_index"],
        )

    top_genres = transform_per_key(
        ratings, ["user_id"], rank_genres, about_movies=movie_flags
    )
    return top_genres.select(
        "user_id", "place", "genre", "n_movies", "avg_rating", "movie_share"
    )
