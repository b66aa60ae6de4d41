"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmark.plans import (
    audiences,
    loads,
    models,
    movies,
    neighbors,
    patterns,
    quality,
    releases,
    streams,
    text_jobs,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    text_jobs,
    loads,
    releases,
    movies,
    audiences,
    quality,
    patterns,
    neighbors,
    models,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
