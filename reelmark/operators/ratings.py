"""Validate, deduplicate and aggregate ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, try_divide

from reelmark.sources.dataset import RATING_COLUMNS
from reelmark.thresholds import (
    MIN_ACTIVE_USER_MOVIES,
    MAX_RATING,
    MIN_RATING,
    RATING_LEVELS,
)

PAIR_KEY = ["user_id", "movie_id"]
OTHER_ID_COLUMN = {"user_id": "movie_id", "movie_id": "user_id"}

# Composite key for tables that hold both users and movies, whose ids can overlap.
ENTITY_KEY = ["side", "entity_id"]


def is_valid_rating() -> Column:
    """Return whether the rating is in the valid range. A null rating evaluates to false, not null."""
    return expr(
        f"rating IS NOT NULL AND rating >= {MIN_RATING} AND rating <= {MAX_RATING}"
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a rating in the valid range, including duplicates."""
    return ratings.filter(is_valid_rating())


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings with a non-null timestamp."""
    return valid_ratings(ratings).filter("rated_at IS NOT NULL")


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have a valid rating."""
    return valid_ratings(ratings).select(*PAIR_KEY).distinct()


def latest_ratings(ratings: DataFrame, *carried: str, **per_pair: Column) -> DataFrame:
    """Return the latest valid rating per user and movie.

    Null timestamps count as oldest, and ties go to the higher rating. The aggregation tracks the latest
    timestamp per rating level instead of the maximum (timestamp, rating) struct, because numeric columns
    allow hash aggregation whereas a struct would force sort-based aggregation.

    ``carried`` lists pass-through columns that are constant within a pair. ``per_pair`` defines additional
    aggregates over all of the pair's valid ratings.
    """
    timestamp_cols = {level: f"latest_{level}" for level in reversed(RATING_LEVELS)}
    level_aggs = [
        expr(f"max(if(rating = {level}, rated_at, NULL)) AS {column}")
        for level, column in timestamp_cols.items()
    ]
    when_clauses = " ".join(
        f"WHEN {column} THEN {level}" for level, column in timestamp_cols.items()
    )
    return (
        valid_ratings(ratings)
        .groupBy(*PAIR_KEY, *carried)
        .agg(
            F.max("rating").alias("highest"),
            *level_aggs,
            *(value.alias(name) for name, value in per_pair.items()),
        )
        .withColumn("rated_at", greatest(*timestamp_cols.values()))
        .selectExpr(
            *PAIR_KEY,
            f"CASE rated_at {when_clauses} ELSE highest END AS rating",
            "rated_at",
            *carried,
            *per_pair,
        )
    )


def latest_votes(ratings: DataFrame) -> DataFrame:
    """Return :func:`latest_ratings` without the timestamp column."""
    return latest_ratings(ratings).drop("rated_at")


def exclude_existing_ratings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows that match no existing row on all four columns, using null-safe equality.

    A plain anti-join would shuffle the entire existing table. Semi-joining it first lets Spark scan it
    without a shuffle whenever the incoming batch is small enough to broadcast.
    """
    existing_aliased = existing.selectExpr(
        *(f"{name} AS known_{name}" for name in RATING_COLUMNS)
    )
    join_condition = expr(
        " AND ".join(f"{name} <=> known_{name}" for name in RATING_COLUMNS)
    )
    return incoming.join(
        existing_aliased.join(incoming, join_condition, "left_semi"),
        join_condition,
        "left_anti",
    )


def count_and_sum() -> list[Column]:
    """Return the aggregate expressions ``n_ratings`` and ``rating_sum``."""
    return [F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and defaulting to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def mean_rating(
    total: Column | str = "rating_sum", count: Column | str = "n_ratings"
) -> Column:
    """Compute the mean from a sum and a count, or null if the count is 0."""
    return try_divide(total, count)


def level_counts() -> list[Column]:
    """Return the aggregate expressions ``n_1`` to ``n_5``, which count the ratings at each level."""
    return [expr(f"count_if(rating = {level}) AS n_{level}") for level in RATING_LEVELS]


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings``, ``rating_sum`` and ``avg_rating`` over each movie's valid ratings."""
    totals = valid_ratings(ratings).groupBy("movie_id").agg(*count_and_sum())
    return totals.withColumn("avg_rating", mean_rating())


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per user and movie, without validating or deduplicating."""
    return ratings.groupBy(*PAIR_KEY).agg(*count_and_sum())


def filter_count_above(totals: DataFrame, threshold: int) -> DataFrame:
    """Return the rows where ``n_ratings`` is strictly greater than ``threshold``."""
    return totals.filter(col("n_ratings") > threshold)


def active_users(
    pairs: DataFrame, min_movies: int = MIN_ACTIVE_USER_MOVIES
) -> DataFrame:
    """Return the users whose movie count ``n_movies`` is at least ``min_movies``. ``pairs`` must be distinct."""
    user_counts = pairs.groupBy("user_id").agg(F.count("*").alias("n_movies"))
    return user_counts.filter(col("n_movies") >= min_movies)


def union_entities(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows into one table keyed by ``side`` and ``entity_id``."""

    def with_entity_key(df: DataFrame, side: str) -> DataFrame:
        key = f"{side}_id"
        return df.select(
            lit(side).alias("side"), col(key).alias("entity_id"), "*"
        ).drop(key)

    return with_entity_key(users, "user").unionByName(with_entity_key(movies, "movie"))


def aggregate_by_entity(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the same aggregates per user and per movie, and combine them with :func:`union_entities`."""
    return union_entities(*(ratings.groupBy(key).agg(*aggregates) for key in PAIR_KEY))


def select_side(entities: DataFrame, side: str) -> DataFrame:
    """Select the ``user`` or ``movie`` rows from the output of :func:`union_entities`."""
    return (
        entities.filter(col("side") == side)
        .drop("side")
        .withColumnRenamed("entity_id", f"{side}_id")
    )
