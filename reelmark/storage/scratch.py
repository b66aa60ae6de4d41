"""Intermediate tables in the cluster's shared scratch folder.

A materialized table survives executor loss, truncates lineage and gives Spark accurate size
statistics, so it is broadcast only when it is actually small.
"""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelmark.session import is_local
from reelmark.storage.files import list_names, resolve_hadoop_path

SCRATCH_SETTING = "spark.checkpoint.dir"

# Options for megabyte-sized rows. Readers buffer a whole row group, whose size Parquet first checks at 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_APP_FOLDER = f"reelmark-{uuid.uuid4().hex}"

# The folder of the innermost active ``temporary_tables`` block.
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's configured folder for intermediate data.

    If none is configured, only a local session may fall back to the system temp folder.
    """
    configured_root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_root:
        return configured_root
    if not is_local(spark):
        raise RuntimeError(
            f"set {SCRATCH_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing :func:`temporary_tables` block or the application exits."""
    folder = f"{get_scratch_root(spark).rstrip('/')}/{_APP_FOLDER}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{_SCOPE_FOLDER.get() or folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created inside the block on exit."""
    scope_folder = scratch_path(spark, "block")
    token = _SCOPE_FOLDER.set(scope_folder)
    try:
        yield
    finally:
        _SCOPE_FOLDER.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scope_folder)
        fs.delete(hadoop_path, True)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed stages, which Spark may otherwise delay for 30 minutes."""
    # Spark keeps a reference to its last query, and therefore its shuffles, until another query runs.
    spark.range(1).collect()
    gc.collect()
    spark._jvm.System.gc()


def write_table(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write the rows to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`write_table`, but also return ``n_rows`` and other metrics from the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    table = write_table(
        rows.observe(observation, count("*").alias("n_rows"), *metric_columns), path
    )
    return table, observation.get


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write the rows to a scratch table and return it, so they are computed only once."""
    return write_table(rows, scratch_path(rows.sparkSession, "table"), **options)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return ``n_rows`` and other metrics from the same pass."""
    return write_with_metrics(rows, scratch_path(rows.sparkSession, "table"), **metrics)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    return IterationCheckpoint().replace_by_result(spark, compute)


def write_partition_folders(
    rows: DataFrame, partition_column: str, file_format: str = "parquet"
) -> dict[int, str]:
    """Write scratch folders partitioned by an integer column in one pass; return paths keyed by ascending value."""
    path = scratch_path(rows.sparkSession, "parts")
    prefix = f"{partition_column}="
    rows.write.partitionBy(partition_column).save(path, file_format)
    names = (
        name for name in list_names(rows.sparkSession, path) if name.startswith(prefix)
    )
    return dict(
        sorted((int(name.removeprefix(prefix)), f"{path}/{name}") for name in names)
    )


class IterationCheckpoint:
    """A checkpoint for state passed between loop iterations. Only the latest version is retained."""

    def __init__(self) -> None:
        self._own_path: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint and delete the previous one."""
        return self.replace_measured(rows)[0]

    def replace_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`replace`, but also return ``n_rows`` and other metrics from the same pass."""
        path = scratch_path(rows.sparkSession, "loop")
        result = write_with_metrics(rows, path, **metrics)
        self._advance(rows.sparkSession, path)
        return result

    def replace_by_result(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like :meth:`replace`, but checkpoint the result of ``compute`` and delete its scratch tables."""
        path = scratch_path(spark, "loop")
        with temporary_tables(spark):
            result = write_table(compute(), path)
        self._advance(spark, path)
        return result

    def _advance(self, spark: SparkSession, new_path: str) -> None:
        if self._own_path:
            fs, previous_path = resolve_hadoop_path(spark, self._own_path)
            fs.delete(previous_path, True)
        self._own_path = new_path
