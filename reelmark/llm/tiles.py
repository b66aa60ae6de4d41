"""Shard groups that are too large for one task and build one tile per pair of shards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from reelmark.operators.skew import hash_bucket, explode_buckets
from reelmark.storage.scratch import materialize


def assign_shards(
    df: DataFrame, group_cols: list[str], shard_key: str, rows_per_shard: Column | int
) -> DataFrame:
    """Add ``n_shards`` and ``shard``, splitting each group into shards of up to roughly ``rows_per_shard`` rows.

    The ``shard_key`` column must be unique within each group. The input is scanned twice.
    """
    shard_counts = df.groupBy(*group_cols).agg(
        ceil(count("*") / rows_per_shard).cast("int").alias("n_shards")
    )
    joined = df.join(
        materialize(shard_counts.filter("n_shards > 1")), group_cols, "left"
    ).fillna({"n_shards": 1})
    return joined.withColumn(
        "shard", hash_bucket([lit("shard"), shard_key], col("n_shards"))
    )


def replicate_to_tiles(sharded: DataFrame) -> DataFrame:
    """Replicate each row to every tile (``host``, ``guest`` shard pair) of its group that includes its shard.

    ``host`` is the higher shard index. A single-shard group has one tile, so its rows are not replicated.
    """
    replicated = sharded.withColumn("other", explode_buckets(col("n_shards")))
    tile_cols = {"host": greatest("shard", "other"), "guest": least("shard", "other")}
    return replicated.withColumns(tile_cols).drop("other", "n_shards")
