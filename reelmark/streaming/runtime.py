"""Shared sources and exactly-once sinks for the streaming jobs.

Each job reads from a landing directory, stores its tables and checkpoints under one output directory,
and returns its active queries. With ``once``, the queries stop after processing all available data.
When restarted with the same directories, they resume from their checkpoints.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmark.sources.dataset import FEED_SCHEMA
from reelmark.sources.lines import text_file_columns
from reelmark.storage.commits import CommitStore


def read_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the feed's Parquet files. Each delivery must land atomically, ideally via a directory rename."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(
        landing, recursiveFileLookup=True
    )


def read_landing_lines(
    spark: SparkSession, landing: str, line_end: str = ""
) -> DataFrame:
    """Stream text files as ``file_name`` and ``line``. ``line_end`` defaults to any standard line ending."""
    lines_df = spark.readStream.text(
        landing, lineSep=line_end or None, recursiveFileLookup=True
    )
    return lines_df.select(*text_file_columns(spark, landing))


def commit_each_batch(
    stream_df: DataFrame,
    store: CommitStore,
    write_batch: Callable[[DataFrame, str], object],
    once: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, commit_dir)`` for each micro-batch.

    Spark replays a batch if the query stops between the store commit and the checkpoint. An already
    committed batch is written to the noop sink, so it only updates Spark's streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in store.labels():
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(label) as commit_dir:
            write_batch(batch_df, commit_dir)

    return (
        _build_stream_writer(stream_df, f"{store.path}/checkpoints/commits", once)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def start_side_output(
    stream_df: DataFrame, output: str, name: str, once: bool
) -> StreamingQuery:
    """Start a query that appends rows to the Parquet directory ``output/name`` with exactly-once semantics."""
    return (
        _build_stream_writer(stream_df, f"{output}/checkpoints/{name}", once)
        .format("parquet")
        .start(f"{output}/{name}")
    )


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, once: bool
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True) if once else writer
