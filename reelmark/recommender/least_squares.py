"""Least-squares solvers for one side's factor vectors while the other side's are held fixed.

A vector's normal equations are sums over its ratings, so any task can compute a partial sum. They are
packed into one row: the rating count, the right-hand side, and the upper triangle of the matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelmark.functions.arrow import matrix_to_list_array, list_array_to_matrix
from reelmark.operators.ratings import OTHER_ID_COLUMN
from reelmark.operators.skew import HotKeys
from reelmark.recommender.model import ALSSettings

# Approximate number of pairs multiplied per chunk, sized so their vectors fit in the CPU cache.
_PAIRS_PER_CHUNK = 8_192


def equation_width(settings: ALSSettings) -> int:
    """Return the length of a packed row of normal equations."""
    return (settings.rank + 1) * (settings.rank + 2) // 2


def build_normal_equations(
    offsets: np.ndarray,
    partners: np.ndarray,
    fixed_factors: np.ndarray,
    n_ratings: np.ndarray,
    rating_sums: np.ndarray,
    settings: ALSSettings,
) -> np.ndarray:
    """Build a packed row of normal equations for each range of pairs between consecutive ``offsets``.

    Pair ``i`` uses the vector ``fixed_factors[partners[i]]``. Rows with the same number of pairs are
    computed together using batched matrix multiplication.
    """
    rank, lengths = settings.rank, np.diff(offsets)
    equations = np.zeros((len(lengths), equation_width(settings)))
    length_order = np.argsort(lengths, kind="stable")
    upper_indices = np.ravel_multi_index(np.triu_indices(rank), (rank, rank))
    unique_lengths, group_starts = np.unique(lengths[length_order], return_index=True)
    for length, group_rows in zip(
        unique_lengths.tolist(), np.split(length_order, group_starts[1:])
    ):
        chunk_size = 1 + _PAIRS_PER_CHUNK // (length + rank)
        for rows in (
            group_rows[start : start + chunk_size]
            for start in range(0, len(group_rows), chunk_size)
        ):
            pair_indices = offsets[rows, None] + np.arange(length)
            counts = n_ratings[pair_indices].astype(np.float64)
            totals = rating_sums[pair_indices].astype(np.float64)
            weights, targets = (
                (totals, counts + totals) if settings.implicit else (counts, totals)
            )
            vectors = fixed_factors.take(partners[pair_indices], axis=0).astype(
                np.float64
            )
            matrices = (vectors * weights[:, :, None]).transpose(0, 2, 1) @ vectors
            equations[rows, 0] = counts.sum(axis=1)
            equations[rows, 1 : 1 + rank] = (targets[:, None] @ vectors)[:, 0]
            equations[rows, 1 + rank :] = matrices.reshape(len(rows), -1).take(
                upper_indices, axis=1
            )
    return equations


def solve_normal_equations(
    equations: np.ndarray, gramian: np.ndarray | float, settings: ALSSettings
) -> np.ndarray:
    """Solve each packed row of normal equations for its factor vector, adding ``gramian`` to every upper triangle."""
    rank = settings.rank
    n_ratings, rhs, upper_triangles = np.split(equations, [1, 1 + rank], axis=1)
    packed_indices = np.empty((rank, rank), dtype=int)
    rows, columns = np.triu_indices(rank)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    matrices = (upper_triangles + gramian).take(packed_indices, axis=1)
    # Floor the penalty relative to the trace; otherwise an extreme rating could round it away, making the matrix singular.
    penalties = np.maximum(
        settings.regularization * n_ratings,
        1e-14 * np.trace(matrices, axis1=1, axis2=2)[:, None],
    )
    matrices[:, range(rank), range(rank)] += penalties
    return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0].astype(np.float32)


def solve_vectors(
    pairs: DataFrame, fixed_factors: DataFrame, hot_keys: HotKeys, settings: ALSSettings
) -> DataFrame:
    """Compute ``n_ratings`` and ``factors`` for each ID on one side in a single step, without block partitioning.

    ``pairs`` has one row per user and movie with ``n_ratings`` and ``rating_sum``. The key of ``hot_keys``,
    ``user_id`` or ``movie_id``, selects the side to solve. ``fixed_factors`` is a materialized table of the
    other side's IDs and ``factors``; pairs with no match in it are dropped.
    """
    (key,), rank = hot_keys.key, settings.rank
    join_key = OTHER_ID_COLUMN[key]
    # Aggregating non-nullable columns takes half as long as aggregating array elements.
    factor_exprs = [
        f"coalesce(double(get(factors, {dim})), 0D) AS x{dim}" for dim in range(rank)
    ]
    products = [f"x{row} * x{column}" for row, column in zip(*np.triu_indices(rank))]
    weight, target, gramian = "n_ratings", "rating_sum", 0.0
    if settings.implicit:
        # Unrated pairs add the same Gramian to every vector's equations (Hu, Koren and Volinsky, 2008).
        weight = "rating_sum"
        target = "n_ratings + rating_sum"
        totals = fixed_factors.selectExpr(*factor_exprs).selectExpr(
            *(f"coalesce(sum({product}), 0)" for product in products)
        )
        gramian = np.array(totals.first())
    terms = [
        "n_ratings",
        *(f"x{dim} * target" for dim in range(rank)),
        *(f"{product} * weight" for product in products),
    ]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = solve_normal_equations(
                list_array_to_matrix(batch["equations"]), gramian, settings
            )
            yield batch.select([key, "n_ratings"]).append_column(
                "factors", matrix_to_list_array(vectors)
            )

    # Co-locate each key's ratings first so its wide row of sums is shuffled only once.
    joined = hot_keys.gather(
        pairs.join(fixed_factors.select(join_key, "factors"), join_key),
        spread_by=join_key,
    )
    value_exprs = (
        f"coalesce(double({weight}), 0D) AS weight",
        f"coalesce(double({target}), 0D) AS target",
    )
    return (
        joined.selectExpr(key, "n_ratings", *value_exprs, *factor_exprs)
        .groupBy(key)
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            expr(f"array(sum({'), sum('.join(terms)})) AS equations"),
        )
        .mapInArrow(
            solve_batches, f"{key} BIGINT, n_ratings BIGINT, factors ARRAY<FLOAT>"
        )
    )
