"""Queries that build, split and export datasets."""

from pyspark.sql import DataFrame, SparkSession

from reelmark.jobs import export, releases
from reelmark.plans.sql_parts import LATEST_CTE, TOTALS_CTE
from reelmark.sources.dataset import Dataset
from reelmark.storage.scratch import scratch_path


def dataset_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ratings of active users with complete profiles, with user and movie IDs reindexed from 1."""
    dataset = Dataset(spark, data_dir)
    return releases.build_release(
        dataset.ratings, dataset.raters, dataset.movies, scratch_path(spark, "release")
    )


DATASET_RELEASE_JOB_SQL = f"""
WITH {LATEST_CTE}, complete AS (
    FROM raters WHERE age BETWEEN 1 AND 120
    AND trim(gender, ' ') <> '' AND trim(occupation, ' ') <> '' AND trim(zip_code, ' ') <> ''),
kept AS (FROM latest SEMI JOIN complete USING (user_id) QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
SELECT *, dense_rank() OVER (ORDER BY user_id) AS new_user_id, dense_rank() OVER (ORDER BY movie_id) AS new_movie_id
FROM kept
"""


def five_fold_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest rating with its test fold in a five-fold cross-validation split."""
    return releases.write_folds(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "folds")
    )


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest rating with its holdout set, if any. Each of the two sets has ten ratings per active user."""
    return releases.write_holdout_splits(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "holdout")
    )


def trimmed_dataset_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for a deterministic sample of about 10% of users."""
    return releases.write_user_sample(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "sample")
    )


def movie_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each movie's title, rating count and mean rating to TSV, CSV and JSON, then read the files back."""
    dataset = Dataset(spark, data_dir)
    return export.export_movie_report(
        dataset.ratings, dataset.movies, scratch_path(spark, "export")
    )


MOVIE_REPORT_EXPORT_SQL = f"""
WITH {TOTALS_CTE}
SELECT unnest(['tsv', 'csv', 'json']) AS file_format, movie_id, title, coalesce(n_ratings, 0) AS n_ratings, avg_rating
FROM movies LEFT JOIN totals USING (movie_id)
"""
