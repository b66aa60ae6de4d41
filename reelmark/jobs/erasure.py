"""Right-to-erasure job: remove the requested users from every table that holds their data."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from reelmark.errors import DataError
from reelmark.functions.text import parse_integer
from reelmark.session import run_concurrently
from reelmark.sources.dataset import Dataset
from reelmark.storage.files import exists, make_folder, publishing
from reelmark.storage.scratch import materialize, temporary_tables

TYPED_TABLES = ("ratings", "rating_feed", "poll_ratings", "raters")
LINE_TABLES = ("rating_lines", "rater_lines")

RECEIPT_SCHEMA = (
    "table_name STRING, user_id BIGINT, n_removed BIGINT, n_rows_left BIGINT"
)


def erase_users(
    spark: SparkSession,
    data_dir: str,
    users_path: str,
    output: str,
    tables: tuple = TYPED_TABLES + LINE_TABLES,
) -> DataFrame:
    """Copy a dataset's tables, excluding the users listed in the Parquet table at ``users_path``.

    Each table gets a directory under ``output`` with its ``rows`` and a ``receipt``, which records the rows
    removed per requested user and the copy's final row count. Both are published together, and erased rows
    are never written there. The source tables are not modified; replacing them is up to their owner.

    To resume an interrupted run, rerun with the same users: completed tables are skipped. Returns all receipts.
    """
    users = materialize(
        spark.read.parquet(users_path)
        .select(col("user_id").cast("bigint"))
        .dropna()
        .distinct()
    )
    make_folder(spark, output)
    erasure_tasks = (
        partial(
            _erase_users_from_table,
            Dataset(spark, data_dir),
            name,
            users,
            f"{output}/{name}",
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *erasure_tasks))


def extract_line_user_id() -> Column:
    """Parse the first field of ``line`` as a user ID, ignoring leading spaces; null if it is not an integer."""
    return parse_integer(regexp_extract("line", r"\A *+([^\t ,|]*)", 1))


def _erase_users_from_table(
    data: Dataset, name: str, users: DataFrame, folder: str
) -> DataFrame:
    spark = data.spark
    if not exists(spark, folder):
        with publishing(spark, folder) as staging_dir, temporary_tables(spark):
            # Derive the rows and the receipt from one snapshot so they stay consistent under concurrent appends.
            _write_excluding_users(
                materialize(spark.read.parquet(data.path(name))),
                name,
                users,
                staging_dir,
            )
        return spark.read.schema(RECEIPT_SCHEMA).parquet(f"{folder}/receipt")
    receipt = spark.read.schema(RECEIPT_SCHEMA).parquet(f"{folder}/receipt")
    if (
        receipt.select("user_id")
        .union(users)
        .groupBy("user_id")
        .count()
        .filter("count = 1")
        .first()
    ):
        raise DataError(f"{folder} holds an erasure of other users")
    return receipt


def _write_excluding_users(
    df: DataFrame, name: str, users: DataFrame, staging_dir: str
) -> None:
    user_id = col("user_id") if "user_id" in df.columns else extract_line_user_id()
    # Rows without a user ID bypass the join to avoid skew on the null key.
    retained_rows = df.filter(user_id.isNotNull()).join(
        users.toDF("erased_id"), user_id == col("erased_id"), "left_anti"
    )
    retained_rows.unionByName(df.filter(user_id.isNull())).write.parquet(
        f"{staging_dir}/rows"
    )
    n_rows_left = (
        df.sparkSession.read.schema(df.schema).parquet(f"{staging_dir}/rows").count()
    )
    removed_counts = (
        df.select(user_id.alias("user_id"))
        .join(users, "user_id")
        .groupBy("user_id")
        .count()
    )
    users.join(removed_counts, "user_id", "left").select(
        lit(name).alias("table_name"),
        "user_id",
        coalesce("count", lit(0)).alias("n_removed"),
        lit(n_rows_left).cast("bigint").alias("n_rows_left"),
    ).write.parquet(f"{staging_dir}/receipt")
