"""Vector arithmetic on fixed-length array columns.

Sums are unrolled term by term so that Spark can use code generation, whereas ``zip_with`` is interpreted.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    expr,
    lit,
    nullifzero,
    sqrt,
    zip_with,
)


def dot(left: str, right: str, n_dims: int) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(n_dims))
    )


def euclidean_distance(left: str, right: str, n_dims: int) -> Column:
    """Compute the Euclidean distance between two array columns."""
    squared_diffs = [f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(n_dims)]
    return sqrt(expr(" + ".join(["0D", *squared_diffs])))


def norm(vector: str, n_dims: int) -> Column:
    """Compute the L2 norm of an array column."""
    return sqrt(dot(vector, vector, n_dims))


def unit_vector(vector: str, n_dims: int) -> Column:
    """Normalize an array column to unit L2 norm, leaving zero vectors unchanged."""
    divisors = array_repeat(
        coalesce(nullifzero(norm(vector, n_dims)), lit(1.0)), n_dims
    )
    return zip_with(vector, divisors, lambda value, divisor: value / divisor)
