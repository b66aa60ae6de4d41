"""Mitigate data skew from hot keys, such as popular movies or bot accounts.

Adaptive query execution (AQE) automatically splits a skewed join between two materialized tables. It
cannot do so when one side was just aggregated on the join key, or for windows and explicit
repartitioning. This module handles those cases.
"""

import functools
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelmark.operators.ratings import OTHER_ID_COLUMN
from reelmark.session import run_concurrently, shuffle_partitions, storage_partitions
from reelmark.storage.scratch import materialize

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Minimum row count for a hot key. Smaller keys fit comfortably in one task.
HOT_ROWS = 100_000

# No key outside the largest 10,000 can hold more than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Enough salts to split even a key with a third of all rows into buckets below that fraction.
MAX_SALTS = 4_096

# Approximate row limit for a task that groups and sorts by key (about 300 MB).
TASK_ROWS = 500_000

# Approximate file or shuffle size of TASK_ROWS narrow rows.
_TASK_BYTES = 8 << 20

# Broadcast threshold for numeric tables, in values (about 64 MB).
MAX_BROADCAST_VALUES = 8_000_000

# Approximate per-row overhead of a hash table, in values.
_ROW_OVERHEAD_VALUES = 6

# Expected number of rows sampled from the smallest hot key when estimating key sizes.
_PROBE_ROWS = 200


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` with very high row counts, stored as hashes.

    Hot keys only affect how rows are assigned to tasks. Every row is processed, and results do not
    depend on which keys are detected.
    """

    key: tuple[str, ...]
    hashes: tuple[int, ...]
    n_salts: int

    @classmethod
    def find(cls, df: DataFrame, *key: str) -> "HotKeys":
        """Detect hot keys from a sample in a single pass."""
        fraction = min(1.0, _PROBE_ROWS / HOT_ROWS)
        key_counts = (
            df.select(xxhash64(*key).alias("hash"))
            .sample(fraction, seed=0)
            .groupBy("hash")
            .count()
        )
        hot_keys = key_counts.filter(col("count") >= HOT_ROWS * fraction).orderBy(
            desc("count"), "hash"
        )
        hashes = tuple(row.hash for row in hot_keys.take(MAX_HOT_KEYS))
        log.info("%d hot keys by %s", len(hashes), " and ".join(key))
        return cls(key, hashes, min(shuffle_partitions(df.sparkSession), MAX_SALTS))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return whether the row has a hot key."""
        if not self:
            return lit(False)
        return expr(
            f"xxhash64({', '.join(self.key)}) IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )

    def salt(self, spread_by: str) -> Column:
        """Return a salt derived from the ``spread_by`` column for hot keys, and 0 for all other keys."""
        return when(self.matches(), hash_bucket([spread_by], self.n_salts)).otherwise(0)

    def gather(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Repartition by key, salting hot keys to spread them across partitions."""
        return df.repartition(*self.key, *([self.salt(spread_by)] if self else []))

    def join(self, df: DataFrame, lookup: DataFrame, spread_by: str) -> DataFrame:
        """Join ``df`` to a lookup table with few rows per key.

        Hot keys are salted by ``spread_by``, and their lookup rows are replicated once per
        salt value.
        """
        if not self:
            return df.join(lookup, list(self.key))
        n_copies = when(self.matches(), self.n_salts).otherwise(1)
        salted = df.withColumn("_salt", self.salt(spread_by))
        replicated_lookup = lookup.withColumn("_salt", explode_buckets(n_copies))
        return salted.join(replicated_lookup, [*self.key, "_salt"]).drop("_salt")


def repartition_by_row_count(
    df: DataFrame, key: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with ``n_rows``, an upper bound on the row count.

    Spark would size partitions by compressed bytes, but narrow rows take 30 times that space in a hash table.
    """
    return df.repartition(
        max(storage_partitions(df.sparkSession), math.ceil(n_rows / TASK_ROWS)), *key
    )


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Limit task size like :func:`repartition_by_row_count`, for all the session's scans and shuffles in the block."""
    n_tasks = math.ceil(n_rows / TASK_ROWS)
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            n_tasks, shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
    }
    is_large = n_tasks > min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    original_settings = {
        name: spark.conf.get(name, None) for name in settings if is_large
    }
    try:
        for name in original_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def transform_per_key(
    df: DataFrame,
    key: Sequence[str],
    transform: Transform,
    if_hot: Transform | None = None,
    about_movies: DataFrame | None = None,
) -> DataFrame:
    """Apply a transformation that handles each key independently, with a single shuffle for non-hot keys.

    Non-hot rows are partitioned by key once, and every aggregation and window that includes the key reuses
    that partitioning. Hot rows are not repartitioned and go through ``if_hot``. If it is omitted, they go
    through ``transform``, which must then pre-aggregate them before each shuffle. ``about_movies`` is joined
    first, because joining it later could undo the partitioning.
    """
    hot_keys, n_rows = run_concurrently(
        df.sparkSession, functools.partial(HotKeys.find, df, *key), df.count
    )
    if about_movies is not None:
        df = df.join(about_movies, "movie_id", "left")
    non_hot_result = transform(
        repartition_by_row_count(df.filter(~hot_keys.matches()), key, n_rows)
    )
    return (
        non_hot_result.unionByName((if_hot or transform)(df.filter(hot_keys.matches())))
        if hot_keys
        else non_hot_result
    )


def materialize_by_user(ratings: DataFrame, transform: Transform) -> DataFrame:
    """Transform ratings per user and materialize the result, sorted by user within each partition.

    Later aggregations by user can then do most of their work map-side, before the shuffle.
    """
    return materialize(
        transform_per_key(ratings, ["user_id"], transform).sortWithinPartitions(
            "user_id"
        )
    )


class RatingJoins:
    """Skew-aware joins from ratings to user or movie lookup tables, for iterative algorithms.

    Distinct users and movies are counted once. Small lookup tables are broadcast to avoid shuffling
    the ratings; larger ones use a shuffle join with salted hot keys.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self._n_ids = ratings.select(
            *(count_distinct(key).alias(key) for key in OTHER_ID_COLUMN)
        ).first()
        self._hot_keys = functools.cache(functools.partial(HotKeys.find, ratings))

    def join(
        self, df: DataFrame, lookup: DataFrame, key: str, rows_per_id: int = 1
    ) -> DataFrame:
        """Join on ``user_id`` or ``movie_id`` to a numeric lookup table with at most ``rows_per_id`` rows per id."""
        if can_broadcast(self._n_ids[key] * rows_per_id, len(lookup.columns)):
            return df.join(broadcast(lookup), key)
        return self._hot_keys(key).join(df, lookup, spread_by=OTHER_ID_COLUMN[key])


def can_broadcast(n_rows: int, values_per_row: int) -> bool:
    """Return whether a table of this size is small enough for a broadcast join, which avoids skew."""
    return n_rows * (values_per_row + _ROW_OVERHEAD_VALUES) <= MAX_BROADCAST_VALUES


def add_shuffle_boundary(aggregated: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregation so that AQE can still split hot keys in a subsequent join."""
    return aggregated.hint("rebalance")


def hash_bucket(columns: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Hash the columns to a bucket id in ``[0, n_buckets)`` that is deterministic across retries."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Generate one row for each bucket id that :func:`hash_bucket` can return."""
    return explode(sequence(lit(0), (lit(n_buckets) - 1).cast("int")))
