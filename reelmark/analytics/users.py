"""Rating statistics by user, cohort and demographic group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    lower,
    trim,
    upper,
    when,
)

from reelmark.functions.dates import LAST_SECOND_OF_9999, format_month, utc_month
from reelmark.functions.text import null_if_empty
from reelmark.operators.catalog import with_titles
from reelmark.operators.ranking import top_n_per_group
from reelmark.operators.ratings import (
    PAIR_KEY,
    count_and_sum,
    latest_ratings,
    mean_rating,
    movie_totals,
    filter_count_above,
    sum_columns,
    valid_ratings,
)
from reelmark.operators.skew import transform_per_key
from reelmark.storage.scratch import materialize
from reelmark.thresholds import (
    MIN_ACTIVE_USER_MOVIES,
    MAX_AGE,
    POPULARITY_THRESHOLD,
    MIN_AGE,
)

_DEMOGRAPHIC_COLUMNS = ["age_band", "gender", "occupation"]


def get_rating_history(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return all ratings by the given users, including invalid ones, with movie titles."""
    user_ratings = ratings.join(users, "user_id", "left_semi")
    return with_titles(user_ratings, movies).select(
        "user_id", "movie_id", "title", "rating", "rated_at"
    )


def build_rating_profiles(
    ratings: DataFrame, min_active_movies: int = MIN_ACTIVE_USER_MOVIES
) -> DataFrame:
    """Compute each user's activity, mean and standard deviation, plus all users' mean for the same movies (``crowd_avg``)."""
    movie_means = materialize(movie_totals(ratings).select("movie_id", "avg_rating"))

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        per_pair = df.groupBy(*PAIR_KEY).agg(
            *count_and_sum(),
            expr("sum(rating * rating) AS square_sum"),
            F.sum("avg_rating").alias("crowd_sum"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        return per_pair.groupBy("user_id").agg(
            *sum_columns("n_ratings", "rating_sum", "square_sum"),
            count("*").alias("n_movies"),
            expr("sum(crowd_sum) / sum(n_ratings) AS crowd_avg"),
            F.min("first_rated_at").alias("first_rated_at"),
            F.max("last_rated_at").alias("last_rated_at"),
        )

    variance_sql = (
        "(double(square_sum) * n_ratings - pow(rating_sum, 2)) / pow(n_ratings, 2)"
    )
    return transform_per_key(
        valid_ratings(ratings), ["user_id"], aggregate_by_user, about_movies=movie_means
    ).select(
        "user_id",
        "n_ratings",
        "n_movies",
        (col("n_movies") >= min_active_movies).alias("is_active"),
        mean_rating().alias("avg_rating"),
        expr(f"sqrt(greatest({variance_sql}, 0)) AS rating_stddev"),
        "crowd_avg",
        "first_rated_at",
        "last_rated_at",
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the UTC month of each user's first rating.

    Only valid ratings with an in-range timestamp count. Each user or cohort window holds one row per month.
    """
    in_range_ratings = valid_ratings(ratings).filter(
        col("rated_at").between(1, LAST_SECOND_OF_9999)
    )

    def assign_cohorts(df: DataFrame) -> DataFrame:
        month = utc_month(col("rated_at")).alias("month")
        monthly_counts = df.groupBy("user_id", month).agg(count("*").alias("n_ratings"))
        return monthly_counts.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )

    cohort_size = first("n_active").over(Window.partitionBy("cohort").orderBy("month"))
    return (
        transform_per_key(in_range_ratings, ["user_id"], assign_cohorts)
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active"), *sum_columns("n_ratings"))
        .select(
            format_month(col("cohort")).alias("cohort_month"),
            expr(
                "(year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS months_since"
            ),
            cohort_size.alias("n_cohort"),
            "n_active",
            "n_ratings",
            (col("n_active") / cohort_size).alias("retention"),
        )
    )


def derive_demographic_labels(raters: DataFrame, occupations: DataFrame) -> DataFrame:
    """Derive each user's ten-year age band, gender and occupation. Invalid values and unlisted occupations become null."""
    age_band = when(
        col("age").between(MIN_AGE, MAX_AGE), expr("concat(age div 10 * 10, 's')")
    )
    labels = raters.select(
        "user_id",
        age_band.alias("age_band"),
        null_if_empty(upper(trim("gender"))).alias("gender"),
        lower(trim("occupation")).alias("stated"),
    )
    return labels.join(occupations, col("stated") == col("occupation"), "left").drop(
        "stated"
    )


def build_demographic_cube(
    ratings: DataFrame, raters: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Aggregate ratings by age band, gender and occupation, with subtotals labeled ``All``.

    Each user has one set of labels, so user counts are additive and the cube can be built from
    finest-grain aggregates instead of expanding the ratings into eight grouping sets.
    """
    group_totals = (
        valid_ratings(ratings)
        .groupBy("user_id")
        .agg(*count_and_sum())
        .join(derive_demographic_labels(raters, occupations), "user_id", "left")
        .fillna("Unknown", _DEMOGRAPHIC_COLUMNS)
        .groupBy(*_DEMOGRAPHIC_COLUMNS)
        .agg(*sum_columns("n_ratings", "rating_sum"), count("*").alias("n_users"))
    )
    return (
        group_totals.cube(*_DEMOGRAPHIC_COLUMNS)
        .agg(*sum_columns("n_ratings", "n_users", "rating_sum"))
        .fillna("All", _DEMOGRAPHIC_COLUMNS)
        .select(
            *_DEMOGRAPHIC_COLUMNS,
            "n_ratings",
            "n_users",
            mean_rating().alias("avg_rating"),
        )
    )


def get_top_movies_per_occupation(
    ratings: DataFrame,
    raters: DataFrame,
    occupations: DataFrame,
    movies: DataFrame,
    n: int = 10,
    count_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``n`` highest-rated movies per occupation, with each movie's mean rating across all users."""
    group_totals = (
        latest_ratings(ratings)
        .join(derive_demographic_labels(raters, occupations), "user_id", "left")
        .groupBy("movie_id", "occupation")
        .agg(*count_and_sum())
    )
    # Each movie's window holds at most one row per listed occupation, plus one for all other users.
    movie_window = Window.partitionBy("movie_id")
    overall_avg = mean_rating(
        F.sum("rating_sum").over(movie_window), F.sum("n_ratings").over(movie_window)
    )
    group_means = group_totals.withColumns(
        {"avg_rating": mean_rating(), "overall_avg": overall_avg}
    )
    eligible = filter_count_above(group_means, count_threshold).filter(
        "occupation IS NOT NULL"
    )
    highest_rated = top_n_per_group(
        eligible, ["occupation"], n, [desc("avg_rating"), "movie_id"]
    )
    return with_titles(highest_rated, movies).selectExpr(
        "occupation",
        "place",
        "movie_id",
        "title",
        "n_ratings AS n_raters",
        "avg_rating",
        "overall_avg",
    )
