"""Rank and number rows without shuffling them all to a single partition.

Every sort order passed to these functions should end with a unique column, so that ties are
broken deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelmark.storage.scratch import materialize

Order = Sequence[Column | str]


def to_fixed_point(score_col: str, decimals: int = 9) -> Column:
    """Convert a score to an integer sort key that ignores floating-point noise from summation order."""
    return floor(col(score_col) * 10.0**decimals + 0.5)


def top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order_by: Order
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based rank in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so large groups
    are truncated before they reach the final task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def number_rows(df: DataFrame, order_by: Order, output_col: str = "place") -> DataFrame:
    """Assign consecutive row numbers starting at 1.

    Rows are range-partitioned, sorted and materialized, which fixes their positions within each partition.
    Only the partition sizes, one row per shuffle partition, are summed in a single task.
    """
    positions = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(positions))
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("_size"), F.max("_row").alias("_last")
    )
    offset = F.sum("_size").over(Window.orderBy("_range")) - col("_last")
    offsets = broadcast(partition_stats.select("_range", offset.alias("_shift")))
    return sorted_df.join(offsets, "_range").select(
        *df.columns, expr("_row + _shift").alias(output_col)
    )
