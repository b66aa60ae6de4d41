"""Backfill a streaming job by replaying archived batches into a landing folder in their original order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelmark.operators.skew import hash_bucket
from reelmark.session import shuffle_partitions, storage_partitions
from reelmark.storage.files import make_folder, move_folder
from reelmark.storage.scratch import scratch_path, write_partition_folders

StartJob = Callable[[str], Sequence[StreamingQuery]]


def get_streaming_session(spark: SparkSession) -> SparkSession:
    """Return ``spark``, or a copy with fewer shuffle partitions if it is local and has more partitions than cores.

    Each state partition writes files in every micro-batch, and Spark never coalesces small ones.
    """
    n_partitions = storage_partitions(spark)
    if n_partitions == shuffle_partitions(spark):
        return spark
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": str(n_partitions)}
    ).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def replay_feed(feed: DataFrame, start_job: StartJob) -> None:
    """Replay an archived feed through ``start_job(landing)``, one ``batch_no`` at a time."""
    batched = feed.withColumn("delivery", col("batch_no"))
    _replay_deliveries(
        feed.sparkSession, write_partition_folders(batched, "delivery"), start_job
    )


def replay_lines(lines: DataFrame, start_job: StartJob, n_batches: int = 3) -> None:
    """Replay archived text through ``start_job(landing)``, hash-partitioned into batches by file name."""
    batched = lines.select(
        "line", hash_bucket(["file_name"], n_batches).alias("delivery")
    )
    _replay_deliveries(
        lines.sparkSession,
        write_partition_folders(batched, "delivery", "text"),
        start_job,
    )


def _replay_deliveries(
    spark: SparkSession, batch_folders: dict[int, str], start_job: StartJob
) -> None:
    landing = scratch_path(spark, "landing")
    make_folder(spark, landing)
    queries = start_job(landing)
    try:
        for batch_no, folder in batch_folders.items():
            move_folder(spark, folder, f"{landing}/delivery-{batch_no}")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
