"""Rating trends over time.

The monthly and daily windows run over pre-aggregated rows, so their size is bounded by the number of
months or days rather than by a movie's rating count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    lag,
    lit,
    unix_date,
    when,
)

from reelmark.functions.dates import format_month, utc_day, utc_month
from reelmark.operators.ratings import (
    count_and_sum,
    dated_ratings,
    mean_rating,
    filter_count_above,
)
from reelmark.operators.skew import HotKeys
from reelmark.operators.timeline import with_prior_totals
from reelmark.storage.scratch import materialize
from reelmark.thresholds import POPULARITY_THRESHOLD


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count and mean per UTC month, with the previous month's count and running totals."""
    monthly_totals = (
        dated_ratings(ratings)
        .groupBy("movie_id", utc_month(col("rated_at")).alias("month"))
        .agg(*count_and_sum())
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month")
    is_consecutive = lag("month").over(movie_window) == add_months("month", -1)
    return monthly_totals.select(
        "movie_id",
        format_month(col("month")).alias("rated_month"),
        "n_ratings",
        mean_rating().alias("avg_rating"),
        when(is_consecutive, lag("n_ratings").over(movie_window))
        .otherwise(0)
        .alias("previous_ratings"),
        F.sum("n_ratings").over(movie_window).alias("total_ratings"),
        mean_rating(
            F.sum("rating_sum").over(movie_window),
            F.sum("n_ratings").over(movie_window),
        ).alias("total_avg"),
    )


def find_burst_days(
    ratings: DataFrame,
    lookback_days: int = 28,
    factor: int = 5,
    count_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Find UTC days on which a movie's rating count exceeds ``factor`` times its trailing daily average."""
    daily_totals = (
        dated_ratings(ratings)
        .groupBy("movie_id", utc_day(col("rated_at")).alias("rated_day"))
        .agg(*count_and_sum(), count_distinct("user_id").alias("n_raters"))
        .withColumn("day_no", unix_date("rated_day").cast("bigint"))
    )
    prior_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_no")
        .rangeBetween(-lookback_days, -1)
    )
    daily_stats = daily_totals.select(
        "movie_id",
        "rated_day",
        "n_ratings",
        "n_raters",
        mean_rating().alias("avg_rating"),
        coalesce(F.sum("n_ratings").over(prior_window), lit(0)).alias("prior_ratings"),
        mean_rating(
            F.sum("rating_sum").over(prior_window),
            F.sum("n_ratings").over(prior_window),
        ).alias("prior_avg"),
    )
    return filter_count_above(daily_stats, count_threshold).filter(
        f"n_ratings * {lookback_days} > prior_ratings * {factor}"
    )


def compute_point_in_time_averages(ratings: DataFrame) -> DataFrame:
    """Return each dated rating with the count and mean of earlier ratings for its movie and for its user.

    These features are point-in-time correct, so a model can train on them without data leakage.
    """
    dated = dated_ratings(ratings)
    hot_movies = HotKeys.find(dated, "movie_id")
    hot_users = HotKeys.find(dated, "user_id")
    with_movie_stats = with_prior_totals(dated, hot_movies, "movie")
    return with_prior_totals(
        materialize(with_movie_stats) if hot_users else with_movie_stats,
        hot_users,
        "user",
    )
