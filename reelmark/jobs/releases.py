"""Jobs that build datasets for downstream use: a cleaned release, train/test splits and a sample."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from reelmark.functions.text import join_fields, is_not_blank, sanitize_field
from reelmark.operators.catalog import has_genre_flag
from reelmark.operators.ranking import number_rows
from reelmark.operators.ratings import active_users, latest_ratings
from reelmark.operators.skew import bounded_tasks, materialize_by_user
from reelmark.operators.splits import (
    N_FOLDS,
    TEST_SETS,
    fold_of_pair,
    latest_with_test_sets,
    sample_users,
)
from reelmark.session import run_concurrently
from reelmark.sources.catalog_lines import N_GENRE_FLAGS, TEXT_FIELDS
from reelmark.sources.dataset import RATING_COLUMNS
from reelmark.storage.files import publishing, write_text_file
from reelmark.storage.scratch import materialize, write_table
from reelmark.storage.text import format_rating_line, write_lines
from reelmark.thresholds import (
    MIN_ACTIVE_USER_MOVIES,
    HELD_OUT_PER_USER,
    MAX_AGE,
    MIN_AGE,
)

_PROFILE_TEXT_COLUMNS = ("gender", "occupation", "zip_code")


def build_release(
    ratings: DataFrame,
    raters: DataFrame,
    movies: DataFrame,
    output: str,
    active_from: int = MIN_ACTIVE_USER_MOVIES,
) -> DataFrame:
    """Publish the latest ratings of active users with complete profiles, with IDs renumbered from 1.

    Writes ``ratings``, ``users`` and ``movies`` in the raw input formats, plus ``totals.txt``.
    New IDs preserve the original order. Returns the released ratings with both original and new IDs.
    """
    spark = ratings.sparkSession
    with publishing(spark, output) as staging_dir, bounded_tasks(
        spark, ratings.count()
    ):
        latest = materialize_by_user(ratings, latest_ratings)
        complete_profiles = raters.filter(col("age").between(MIN_AGE, MAX_AGE))
        for name in _PROFILE_TEXT_COLUMNS:
            complete_profiles = complete_profiles.filter(is_not_blank(col(name)))
        eligible_users = complete_profiles.join(
            active_users(latest, active_from), "user_id", "left_semi"
        )
        users = number_rows(eligible_users, ["user_id"], "new_user_id")
        eligible_ratings = latest.join(
            users.select("user_id", "new_user_id"), "user_id"
        )
        movie_id_map = number_rows(
            eligible_ratings.select("movie_id").distinct(), ["movie_id"], "new_movie_id"
        )
        release = materialize(
            eligible_ratings.join(movie_id_map, "movie_id").select(
                *RATING_COLUMNS, "new_user_id", "new_movie_id"
            )
        )

        totals = run_concurrently(
            spark,
            lambda: write_lines(users, _format_profile_line(), f"{staging_dir}/users"),
            lambda: write_lines(
                movie_id_map.join(movies, "movie_id", "left"),
                _format_catalog_line(),
                f"{staging_dir}/movies",
            ),
            lambda: write_lines(
                release,
                format_rating_line("new_user_id", "new_movie_id"),
                f"{staging_dir}/ratings",
            ),
        )
        _write_totals(spark, staging_dir, *totals)
    return release


def _format_profile_line() -> Column:
    return join_fields(
        "\t",
        "new_user_id",
        "age",
        *(sanitize_field(col(name), "\t") for name in _PROFILE_TEXT_COLUMNS),
    )


def _format_catalog_line() -> Column:
    flags = (has_genre_flag(index).cast("int") for index in range(N_GENRE_FLAGS))
    return join_fields(
        "|",
        "new_movie_id",
        *(sanitize_field(col(name), "|") for name in TEXT_FIELDS),
        *flags,
    )


def _write_totals(
    spark: SparkSession, output_dir: str, n_users: int, n_movies: int, n_ratings: int
) -> None:
    write_text_file(
        spark,
        f"{output_dir}/totals.txt",
        f"{n_users} users\n{n_movies} movies\n{n_ratings} ratings\n",
    )


def write_folds(ratings: DataFrame, output: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Split the latest ratings into disjoint test folds and write each with the other folds as its training set.

    The sets are written as rating files under ``split_<fold>/test`` and ``split_<fold>/training``.
    """
    with publishing(ratings.sparkSession, output) as staging_dir:
        ratings_with_fold = materialize(
            latest_ratings(ratings).withColumn("test_fold", fold_of_pair(n_folds))
        )
        _write_splits(
            ratings_with_fold, "test_fold", range(1, n_folds + 1), staging_dir
        )
    return ratings_with_fold


def write_holdout_splits(
    ratings: DataFrame, output: str, per_user: int = HELD_OUT_PER_USER
) -> DataFrame:
    """Write ``split_a`` and ``split_b``, whose disjoint test sets hold ``per_user`` ratings from each user.

    Users with too few ratings to fill both test sets appear only in the training sets.
    """
    with publishing(ratings.sparkSession, output) as staging_dir:
        ratings_with_test_set = materialize(latest_with_test_sets(ratings, per_user))
        _write_splits(ratings_with_test_set, "test_set", TEST_SETS, staging_dir)
    return ratings_with_test_set


def _write_splits(
    ratings: DataFrame, split_column: str, splits: Sequence[int | str], output_dir: str
) -> None:
    line, write_tasks = format_rating_line(), []
    for split in splits:
        is_test = col(split_column).eqNullSafe(split)
        for subset, df in (
            ("training", ratings.filter(~is_test)),
            ("test", ratings.filter(is_test)),
        ):
            write_tasks.append(
                partial(write_lines, df, line, f"{output_dir}/split_{split}/{subset}")
            )
    run_concurrently(ratings.sparkSession, *write_tasks)


def write_user_sample(ratings: DataFrame, output: str, one_in: int = 10) -> DataFrame:
    """Sample about one in ``one_in`` users and write all their rows as a standalone dataset, with ``totals.txt``."""
    spark = ratings.sparkSession
    with publishing(spark, output) as staging_dir:
        sample = write_table(
            sample_users(ratings, one_in), f"{staging_dir}/ratings.parquet"
        )
        totals = sample.select(
            count_distinct("user_id"), count_distinct("movie_id"), count("*")
        ).first()
        _write_totals(spark, staging_dir, *totals)
    return spark.read.schema(ratings.schema).parquet(f"{output}/ratings.parquet")
