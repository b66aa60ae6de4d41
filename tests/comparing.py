"""Helpers for comparing Spark results with DuckDB results or with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect_duckdb(dataset_dir: str | Path):
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for table in Path(dataset_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def query_duckdb(dataset_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the dataset directory and return all rows."""
    return connect_duckdb(dataset_dir).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, dataset_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected_dtypes = [
        (name, _to_spark_type(duckdb_type))
        for name, duckdb_type, *_ in query_duckdb(dataset_dir, f"DESCRIBE {sql}")
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), query_duckdb(dataset_dir, sql))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats to ten significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TYPES.get(duckdb_type, duckdb_type)


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _is_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
