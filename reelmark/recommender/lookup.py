"""Factor vector lookup for large sets of user-movie pairs, without shuffling a vector per pair.

Regular joins shuffle every pair twice, the second time with its movie vector. Here each pair is shuffled once, to
its user's block, and each block receives one copy of every vector it needs. A hot movie thus costs one row per block.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmark.operators.blocking import choose_block_count, group_by_block
from reelmark.operators.ratings import union_entities
from reelmark.operators.skew import hash_bucket
from reelmark.session import run_concurrently

# Target block size range, in pairs plus users. Below the minimum, the overhead of more blocks outweighs the gain.
LARGEST_BLOCK = 2_500_000
SMALLEST_BLOCK = 60_000

# Number of Arrow batches to split by block and serialize at a time.
_BATCHES_AT_ONCE = 50

_VECTORS = pa.schema(
    {"side": pa.string(), "entity_id": pa.int64(), "factors": pa.list_(pa.float32())}
)


def with_vectors(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the user and movie ``factors`` to ``pairs`` as ``_user`` and ``_movie``, or null where missing.

    ``pairs`` and ``users`` are counted first, so both should be materialized. All of a user's pairs go to one block.
    """
    spark = pairs.sparkSession
    n_blocks = choose_block_count(
        spark,
        sum(run_concurrently(spark, pairs.count, users.count)),
        SMALLEST_BLOCK,
        LARGEST_BLOCK,
    )
    block_id = hash_bucket([col("user_id").cast("long")], n_blocks).alias("_block")
    pair_blocks = group_by_block(
        _serialize_by_block(pairs.select(block_id, "*")), n_blocks
    )
    required_movie_ids = pair_blocks.applyInArrow(
        _get_required_movie_ids, "_block INT, movie_id BIGINT"
    )
    vectors = union_entities(
        users.select(block_id, "*"), required_movie_ids.join(movies, "movie_id")
    ).select("_block", *_VECTORS.names)
    schema = pairs.withColumns(
        dict.fromkeys(["_user", "_movie"], lit(None).cast("array<float>"))
    ).schema
    return pair_blocks.cogroup(
        group_by_block(_serialize_by_block(vectors), n_blocks)
    ).applyInArrow(_lookup_vectors, schema)


def _get_required_movie_ids(parcels: pa.Table) -> pa.Table:
    ids = pc.unique(_deserialize_tables(parcels)["movie_id"]).cast(pa.int64()).sort()
    return pa.table(
        {"_block": pa.repeat(parcels["block"][0], len(ids)), "movie_id": ids}
    )


def _lookup_vectors(pair_parcels: pa.Table, vector_parcels: pa.Table) -> pa.Table:
    if not len(pair_parcels):
        return pa.table({})
    pairs = _deserialize_tables(pair_parcels)
    vectors = (
        _deserialize_tables(vector_parcels).cast(_VECTORS)
        if len(vector_parcels)
        else _VECTORS.empty_table()
    )
    for side in ("user", "movie"):
        side_vectors = vectors.filter(pc.equal(vectors["side"], side))
        indices = pc.index_in(
            pairs[f"{side}_id"].cast(pa.int64()),
            side_vectors["entity_id"],
            skip_nulls=True,
        )
        pairs = pairs.append_column(
            f"_{side}", side_vectors["factors"].combine_chunks().take(indices)
        )
    return pairs


def _serialize_by_block(df: DataFrame) -> DataFrame:
    """Split rows by ``_block`` and serialize them as compressed Arrow tables, keyed by ``block``."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.Table.from_batches, itertools.batched(batches, _BATCHES_AT_ONCE)
        ):
            row_block_ids = table["_block"].to_numpy()
            sorted_table = table.drop_columns("_block").take(
                np.argsort(row_block_ids, kind="stable")
            )
            block_ids, sizes = np.unique(row_block_ids, return_counts=True)
            payloads = [
                _serialize_table(sorted_table[end - size : end])
                for size, end in zip(sizes, np.cumsum(sizes))
            ]
            yield pa.record_batch(
                {"block": block_ids, "parcel": pa.array(payloads, pa.binary())}
            )

    return df.mapInArrow(serialize_batches, "block INT, parcel BINARY")


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(parcels: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_py()).read_all() for payload in parcels["parcel"]
    )
