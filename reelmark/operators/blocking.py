"""Pack numeric rows into blocks that a task can load as a few arrays."""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from reelmark.functions.packing import decompress_array, narrow_columns, pack_arrays
from reelmark.session import shuffle_partitions

_PACKED_SCHEMA = "block INT, packed ARRAY<BINARY>"

# Number of Arrow batches to buffer before splitting their rows into per-block fragments.
_BATCHES_PER_CHUNK = 100


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle tasks that can run concurrently."""
    return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def choose_block_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the smallest block count that balances load across cores with at most ``max_rows`` per block.

    Parallelism is capped so that each core used gets at least ``min_rows`` rows, where possible.
    """
    parallelism = max(1, min(get_parallelism(spark), n_rows // min_rows))
    return parallelism * max(1, math.ceil(n_rows / max_rows / parallelism))


def group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by ``block``, with one partition per block."""
    return df.repartitionById(n_blocks, "block").groupBy("block")


def create_empty_placeholder(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer cannot prune, since pruning would drop the block partitioning."""
    return spark.range(1, numPartitions=1).mapInArrow(lambda batches: iter(()), schema)


def pack_blocks(
    df: DataFrame,
    n_blocks: int,
    build_index: Callable[[dict[str, np.ndarray]], Sequence[np.ndarray]],
) -> DataFrame:
    """Return one row per ``block`` with the ``packed`` arrays that ``build_index`` derives from the other columns.

    Rows are shuffled as packed fragments, which are about a third of their unpacked size.
    """
    value_cols = [name for name in df.columns if name != "block"]

    def build_packed_row(block: int, arrays: Sequence[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": pa.array([block], pa.int32()), "packed": [pack_arrays(arrays)]}
        )

    def pack_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map(
            narrow_columns, itertools.batched(batches, _BATCHES_PER_CHUNK)
        ):
            order = np.argsort(columns["block"], kind="stable")
            blocks, block_starts = np.unique(columns["block"][order], return_index=True)
            for block, row_indices in zip(
                blocks.tolist(), np.split(order, block_starts[1:])
            ):
                yield build_packed_row(
                    block, [columns[name][row_indices] for name in value_cols]
                )

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        columns = {
            name: np.concatenate(
                [
                    decompress_array(fragment[col_idx])
                    for fragment in fragments["packed"]
                ]
            )
            for col_idx, name in enumerate(value_cols)
        }
        return pa.table(
            build_packed_row(fragments["block"][0].as_py(), build_index(columns))
        )

    return group_by_block(
        df.mapInArrow(pack_fragments, _PACKED_SCHEMA), n_blocks
    ).applyInArrow(merge_fragments, _PACKED_SCHEMA)
