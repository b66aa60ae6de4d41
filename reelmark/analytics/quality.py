"""Dataset profiling and data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    size,
    when,
)

from reelmark.functions.text import (
    is_not_blank,
    parse_decimal,
    parse_integer,
    parse_integer_part,
)
from reelmark.operators.ratings import (
    PAIR_KEY,
    count_and_sum,
    mean_rating,
    sum_columns,
    valid_ratings,
)
from reelmark.sources.dataset import RATING_COLUMNS
from reelmark.sources.lines import field, with_fields
from reelmark.sources.rating_lines import (
    MOVIE,
    N_FIELDS,
    RATING,
    TIME,
    USER,
    whitespace_fields,
    tab_fields,
)
from reelmark.thresholds import MAX_RATING, MIN_RATING

_VALUE_CHECKS = {
    "rating_missing": "rating IS NULL",
    "rating_out_of_range": f"rating < {MIN_RATING} OR rating > {MAX_RATING}",
    "time_missing": "rated_at IS NULL OR rated_at <= 0",
}
CHECKS = (
    *_VALUE_CHECKS,
    "unknown_user",
    "unknown_movie",
    "repeated_row",
    "repeated_pair",
)


def summarize_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with exact counts of users, movies and valid ratings, plus their density and time range."""
    per_pair = (
        valid_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(
            *count_and_sum(),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
    )
    totals = per_pair.agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        *sum_columns("n_ratings", "rating_sum"),
        count("*").alias("n_pairs"),
        F.min("first_at").alias("first_rated_at"),
        F.max("last_at").alias("last_rated_at"),
    )
    return totals.select(
        "n_users",
        "n_movies",
        "n_ratings",
        "n_pairs",
        movies.select(count("*")).scalar().alias("n_catalog_movies"),
        mean_rating().alias("avg_rating"),
        expr("try_divide(n_pairs, double(n_users) * n_movies) AS density"),
        "first_rated_at",
        "last_rated_at",
    )


def audit_ratings(
    ratings: DataFrame, movies: DataFrame, raters: DataFrame
) -> DataFrame:
    """Report the failed row count, affected user count and failure rate for each of :data:`CHECKS`.

    All checks share a single scan: failures are aggregated per distinct row, then per user-movie pair, then per user.
    """
    row_counts = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("n_rows"))
    per_pair = row_counts.groupBy(*PAIR_KEY).agg(
        *sum_columns("n_rows"),
        *(
            expr(f"sum(if({condition}, n_rows, 0)) AS {check}")
            for check, condition in _VALUE_CHECKS.items()
        ),
        expr("sum(n_rows - 1) AS repeated_row"),
    )
    per_user = (
        per_pair.join(
            movies.selectExpr("movie_id", "true AS in_catalog"), "movie_id", "left"
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("n_rows", "repeated_row", *_VALUE_CHECKS),
            expr("sum(n_rows - 1) AS repeated_pair"),
            expr("sum(if(in_catalog, 0, n_rows)) AS unknown_movie"),
        )
        .join(raters.selectExpr("user_id", "true AS has_profile"), "user_id", "left")
        .withColumn("unknown_user", expr("if(has_profile, 0, n_rows)"))
    )
    findings_sql = ", ".join(
        f"struct('{check}' AS check_name, coalesce(sum({check}), 0) AS n_failed, count_if({check} > 0) AS n_users)"
        for check in CHECKS
    )
    return (
        per_user.selectExpr(
            f"array({findings_sql}) AS findings", "sum(n_rows) AS n_rows"
        )
        .selectExpr("inline(findings)", "n_rows")
        .selectExpr(
            "check_name",
            "n_failed",
            "n_users",
            "try_divide(n_failed, n_rows) AS failed_share",
        )
    )


def find_catalog_mismatches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find rated movies that are ``not_in_catalog`` or have ``no_title``, and catalog movies ``never_rated``."""
    rating_counts = ratings.groupBy("movie_id").agg(
        count("*").alias("n_rows"), count_distinct("user_id").alias("n_users")
    )
    catalog = movies.select("movie_id", is_not_blank(col("title")).alias("has_title"))
    mismatch_type = (
        when(isnull("has_title"), "not_in_catalog")
        .when(isnull("n_rows"), "never_rated")
        .when(~col("has_title"), "no_title")
    )
    return (
        rating_counts.join(catalog, "movie_id", "full")
        .select("movie_id", mismatch_type.alias("problem"), "n_rows", "n_users")
        .filter("problem IS NOT NULL")
        .fillna(0, ["n_rows", "n_users"])
    )


def compare_parse_modes(lines: DataFrame) -> DataFrame:
    """Count the lines accepted by the strict, loose and whitespace parse modes in each rating file.

    ``n_conflicting`` counts lines that the loose and whitespace modes both accept but parse differently.
    """
    whitespace_rating = get("spaced", RATING)
    parsed = with_fields(
        with_fields(lines, fields=tab_fields(), spaced=whitespace_fields()),
        movie=parse_integer(field(MOVIE)),
        rating=parse_integer(field(RATING)),
        has_rest=parse_integer(field(USER)).isNotNull()
        & parse_integer(field(TIME)).isNotNull(),
        spaced_movie=parse_integer(get("spaced", MOVIE)),
        has_spaced_rating=parse_decimal(whitespace_rating).isNotNull(),
    )
    loose_ok = isnotnull("movie") & isnotnull("rating")
    strict_ok = loose_ok & col("has_rest") & (size("fields") == N_FIELDS)
    whitespace_ok = isnotnull("spaced_movie") & col("has_spaced_rating")
    # Check the integer and fractional parts separately, because doubles lose precision on large integers.
    rating_differs = (
        parse_integer_part(whitespace_rating) != col("rating")
    ) | whitespace_rating.rlike(r"\.0*[1-9]")
    return parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(strict_ok).alias("n_strict"),
        count_if(loose_ok).alias("n_loose"),
        count_if(whitespace_ok).alias("n_spaced"),
        count_if(~loose_ok & ~whitespace_ok).alias("n_unreadable"),
        count_if(
            loose_ok & whitespace_ok & (expr("movie <> spaced_movie") | rating_differs)
        ).alias("n_conflicting"),
    )
