"""Incremental ingestion from a landing directory, loading each file and each rating exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    posexplode,
)

from reelmark.session import run_concurrently
from reelmark.sources.dataset import RATING_COLUMNS, RATINGS_SCHEMA
from reelmark.sources.lines import (
    filter_accepted,
    list_file_names,
    quarantine,
    read_lines,
    rejected,
    get_root_folder,
    materialize_parsed_rows,
)
from reelmark.sources.rating_lines import parse_valid
from reelmark.storage.commits import KeyedTable, CommitStore
from reelmark.storage.scratch import materialize

LEDGER_SCHEMA = "file_name STRING, n_lines BIGINT, n_rejected BIGINT, n_repeated BIGINT, n_loaded BIGINT, table_rows BIGINT"


def load_new_files(
    spark: SparkSession, landing: str, store_path: str, files_per_commit: int = 1_000
) -> DataFrame:
    """Load files not yet recorded in the ledger, in file name order, and return the ledger.

    File names are relative to the landing directory, which the ledger also records, so files with the same
    name in different directories are all loaded. Each commit atomically adds to the ``ratings``, ``rejected``
    and ``ledger`` tables, so an interrupted run never leaves a file partially loaded. A rating that appears
    in several files is attributed to the first.
    """
    store = CommitStore(spark, store_path)
    root = get_root_folder(spark, landing)
    while True:
        ledger = store.appended("ledger", f"{LEDGER_SCHEMA}, root STRING")
        processed_files = ledger.select(
            concat_ws("/", "root", "file_name").alias("path")
        )
        landing_files = list_file_names(spark, landing).withColumn(
            "path", concat_ws("/", lit(root), "file_name")
        )
        pending_files = landing_files.join(
            processed_files, "path", "left_anti"
        ).orderBy("file_name")
        file_names = [row.file_name for row in pending_files.take(files_per_commit)]
        if file_names:
            with store.commit("files") as commit_dir:
                ledger_rows = _load_files(
                    store,
                    file_names,
                    read_lines(spark, landing).drop("line_id"),
                    commit_dir,
                )
                ledger_rows.withColumn("root", lit(root)).write.parquet(
                    f"{commit_dir}/ledger"
                )
        if len(file_names) < files_per_commit:
            return store.appended("ledger", LEDGER_SCHEMA)


def _load_files(
    store: CommitStore, file_names: list[str], lines: DataFrame, commit_dir: str
) -> DataFrame:
    """Write the new ratings and rejected lines from a batch of files, and return the batch's ledger rows."""
    table = KeyedTable(store, "ratings", RATINGS_SCHEMA, RATING_COLUMNS)
    parsed_rows = materialize_parsed_rows(
        parse_valid(lines.filter(col("file_name").isin(file_names))), *RATING_COLUMNS
    )
    # Aggregate the file index instead of its name so that Spark can use hash aggregation for the large groupBy.
    files = store.spark.range(1).select(
        posexplode(lit(file_names)).alias("file_no", "file_name")
    )
    deduplicated = (
        filter_accepted(parsed_rows)
        .join(broadcast(files), "file_name")
        .groupBy(*RATING_COLUMNS)
        .agg(get(lit(file_names), F.min("file_no")).alias("file_name"))
    )
    new_ratings = materialize(
        deduplicated.join(table.lookup(deduplicated), list(RATING_COLUMNS), "left_anti")
    )
    run_concurrently(
        store.spark,
        lambda: table.upsert(new_ratings, commit_dir),
        lambda: quarantine(rejected(parsed_rows), commit_dir),
    )
    return _build_ledger_rows(
        files, parsed_rows, new_ratings, store.newest("ledger", LEDGER_SCHEMA)
    )


def _build_ledger_rows(
    files: DataFrame, parsed_rows: DataFrame, new_ratings: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build one row per file in a commit, including empty files. The unpartitioned window covers only these rows."""
    line_counts = parsed_rows.groupBy("file_name").agg(
        count("*").alias("n_lines"), count("reason").alias("n_rejected")
    )
    previous_row_count = ledger.selectExpr("coalesce(max(table_rows), 0)").scalar()
    return (
        files.join(line_counts, "file_name", "left")
        .join(
            new_ratings.groupBy("file_name").agg(count("*").alias("n_loaded")),
            "file_name",
            "left",
        )
        .fillna(0)
        .select(
            "file_name",
            "n_lines",
            "n_rejected",
            expr("n_lines - n_rejected - n_loaded AS n_repeated"),
            "n_loaded",
            (
                previous_row_count + F.sum("n_loaded").over(Window.orderBy("file_name"))
            ).alias("table_rows"),
        )
    )
