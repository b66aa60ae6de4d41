"""Full loads of raw text files into typed tables.

Each load atomically commits its table and its ``rejected`` lines as a new version in a store. Readers
see the latest committed version, so a failed load has no effect and reruns are idempotent.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, lower, size, trim

from reelmark.errors import DataError
from reelmark.functions.dates import parse_catalog_date
from reelmark.functions.text import is_not_blank
from reelmark.operators.catalog import genre_names
from reelmark.session import run_concurrently
from reelmark.sources.catalog_lines import get_latest_movies, parse_genres, parse_movies
from reelmark.sources.dataset import RATING_COLUMNS, RATINGS_SCHEMA, Dataset
from reelmark.sources.lines import (
    REJECTED_SCHEMA,
    filter_accepted,
    quarantine,
    read_lines,
    rejected,
    materialize_parsed_rows,
)
from reelmark.sources.rater_lines import PROFILE_FIELDS, get_latest_raters, parse_raters
from reelmark.sources.rating_lines import parse_valid
from reelmark.sources.rating_records import parse_csv, parse_json
from reelmark.storage.commits import CommitStore
from reelmark.storage.files import publishing, write_summary
from reelmark.storage.scratch import write_with_metrics

CATALOG_SCHEMA = "movie_id BIGINT, title STRING, release_date DATE, video_date DATE, url STRING, genre_names ARRAY<STRING>"
PROFILES_SCHEMA = "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING, is_listed BOOLEAN, is_complete BOOLEAN"


def load_ratings(
    spark: SparkSession, ratings_path: str, store_path: str, strict: bool = False
) -> DataFrame:
    """Load rating files into the ``ratings`` table and return each line's ``status``: ``ok`` or a rejection reason."""
    masked_columns = (
        expr(f"if(reason IS NULL, {name}, NULL) AS {name}") for name in RATING_COLUMNS
    )
    parsed = parse_valid(read_lines(spark, ratings_path))
    rows = materialize_parsed_rows(
        parsed, "line_id", size("fields").alias("n_fields"), *masked_columns
    )
    with CommitStore(spark, store_path).commit("load") as commit_dir:
        run_concurrently(
            spark,
            lambda: quarantine(rejected(rows), commit_dir, strict),
            lambda: filter_accepted(rows)
            .select(*RATING_COLUMNS)
            .write.parquet(f"{commit_dir}/ratings"),
        )
    return rows.selectExpr(
        "line_id", "coalesce(reason, 'ok') AS status", "n_fields", *RATING_COLUMNS
    )


def load_rating_records(
    spark: SparkSession,
    store_path: str,
    csv: str = "",
    json: str = "",
    strict: bool = False,
) -> DataFrame:
    """Load CSV files, JSON files or both from separate paths into the ``ratings`` table.

    Rejected records retain any values that could be parsed. Returns every record as stored, with its
    ``file_format`` and ``status``: ``ok`` or a rejection reason.
    """
    sources = [("csv", csv, parse_csv), ("json", json, parse_json)]
    if not (csv or json):
        raise DataError("a path of CSV or of JSON files is needed")
    store = CommitStore(spark, store_path)
    columns = ["file_format", *RATING_COLUMNS]
    with store.commit("load") as commit_dir:
        parsed = (
            materialize_parsed_rows(
                parse(read_lines(spark, path)),
                lit(file_format).alias("file_format"),
                *RATING_COLUMNS,
            )
            for file_format, path, parse in sources
            if path
        )
        rows = functools.reduce(DataFrame.unionByName, parsed)
        run_concurrently(
            spark,
            lambda: quarantine(rejected(rows, *columns), commit_dir, strict),
            lambda: filter_accepted(rows)
            .select(*columns)
            .write.parquet(f"{commit_dir}/ratings"),
        )
    schema = f"file_format STRING, {RATINGS_SCHEMA}, reason STRING"
    stored_records = store.newest("ratings", schema).unionByName(
        store.newest("rejected", schema)
    )
    return stored_records.selectExpr(*columns, "coalesce(reason, 'ok') AS status")


def load_catalog(
    spark: SparkSession,
    catalog_path: str,
    genres: DataFrame,
    store_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load the catalog file into the ``movies`` table, parsing dates and resolving genre flags to names."""
    parsed = parse_movies(read_lines(spark, catalog_path))
    date_columns = {
        name: parse_catalog_date(col(name)) for name in ("release_date", "video_date")
    }
    movies = (
        get_latest_movies(parsed)
        .withColumns({**date_columns, "genre_names": genre_names(genres)})
        .drop("genre_flags")
    )
    store = CommitStore(spark, store_path)
    with store.commit("load") as commit_dir:
        _, (_, metrics) = run_concurrently(
            spark,
            lambda: quarantine(rejected(parsed), commit_dir, strict),
            lambda: write_with_metrics(movies, f"{commit_dir}/movies"),
        )
        write_summary(spark, commit_dir, n_movies=metrics["n_rows"])
    return store.newest("movies", CATALOG_SCHEMA)


def load_profiles(
    spark: SparkSession,
    users_path: str,
    occupations: DataFrame,
    store_path: str,
    separator: str = "\t",
    strict: bool = False,
) -> DataFrame:
    """Load the user file into the ``profiles`` table, flagging known occupations and complete profiles."""
    parsed = parse_raters(read_lines(spark, users_path), separator)
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in PROFILE_FIELDS)
    ).alias("is_complete")
    profiles = (
        get_latest_raters(parsed)
        .join(occupations.withColumn("is_listed", lit(True)), "occupation", "left")
        .select(
            "user_id",
            *PROFILE_FIELDS,
            isnotnull("is_listed").alias("is_listed"),
            is_complete,
        )
    )
    store = CommitStore(spark, store_path)
    with store.commit("load") as commit_dir:
        run_concurrently(
            spark,
            lambda: quarantine(rejected(parsed), commit_dir, strict),
            lambda: profiles.write.parquet(f"{commit_dir}/profiles"),
        )
    return store.newest("profiles", PROFILES_SCHEMA)


def import_dataset(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    genres_path: str,
    output: str,
    users_path: str = "",
    occupations_path: str = "",
    user_separator: str = "\t",
) -> DataFrame:
    """Convert raw text files into a Parquet dataset directory for the reports and recommenders.

    Returns the number of lines quarantined in ``rejected``, by file and reason.
    """
    with publishing(spark, output) as staging_dir:
        ratings = materialize_parsed_rows(
            parse_valid(read_lines(spark, ratings_path)), *RATING_COLUMNS
        )
        movies = parse_movies(read_lines(spark, catalog_path))
        genres = parse_genres(read_lines(spark, genres_path))
        tables = {
            "ratings": filter_accepted(ratings).select(*RATING_COLUMNS),
            "movies": get_latest_movies(movies),
            "genres": filter_accepted(genres).select("genre", "flag_index").distinct(),
        }
        rejected_lines = (
            rejected(ratings)
            .unionByName(rejected(movies))
            .unionByName(rejected(genres))
        )
        if users_path:
            raters = parse_raters(read_lines(spark, users_path), user_separator)
            tables["raters"] = get_latest_raters(raters)
            rejected_lines = rejected_lines.unionByName(rejected(raters))
        if occupations_path:
            occupation_lines = read_lines(spark, occupations_path).filter(
                is_not_blank(col("line"))
            )
            tables["occupations"] = occupation_lines.select(
                lower(trim("line")).alias("occupation")
            ).distinct()
        for name, table in tables.items():
            table.write.parquet(Dataset(spark, staging_dir).path(name))
        quarantine(rejected_lines, staging_dir)
    quarantined = spark.read.schema(REJECTED_SCHEMA).parquet(f"{output}/rejected")
    return quarantined.groupBy("file_name", "reason").agg(
        F.sum("n_lines").alias("n_lines")
    )
