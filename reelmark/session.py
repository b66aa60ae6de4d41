"""Spark sessions tuned for this library. These settings affect performance, not results."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot movie, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streaming state grows with the input, so keep it on disk and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_JVM_OPTIONS = (
    "-Xms2g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages "
    "-XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m"
)

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    # Parallelize scans and shuffles across cores even when they are only a few megabytes.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Compile generated code once and reuse it across iterations and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid the subprocess that Hadoop spawns for each checksum file and checkpoint rename on a local disk.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def cluster_session(app_name: str = "reelmark") -> SparkSession:
    """Get or create a session for ``spark-submit``, which supplies the master, sizing and scratch directory."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**COMMON_SETTINGS, **CLUSTER_SETTINGS})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    defaults = {
        **COMMON_SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("reelmark")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_or_create_session(command: str) -> SparkSession:
    """Return the active session, or create one: a cluster session under ``spark-submit``, a local one otherwise."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return cluster_session(f"reelmark {command}")
    spark = local_session(os.cpu_count() or 1)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def storage_partitions(spark: SparkSession) -> int:
    """Return the partition count for data stored as one file per partition, capped at the core count in local mode."""
    n_partitions = shuffle_partitions(spark)
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else n_partitions
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
