"""Helpers for writing small test inputs and reading job outputs."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmark.sources import dataset
from reelmark.sources.lines import LINES_SCHEMA

SCHEMAS = {
    "ratings": dataset.RATINGS_SCHEMA,
    "rating_feed": dataset.FEED_SCHEMA,
    "poll_ratings": dataset.RATINGS_SCHEMA,
    "movies": dataset.MOVIES_SCHEMA,
    "raters": dataset.RATERS_SCHEMA,
    "genres": dataset.GENRES_SCHEMA,
    "occupations": dataset.OCCUPATIONS_SCHEMA,
    "target_users": dataset.TARGET_USERS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": "line_id BIGINT, line STRING",
    "rater_lines": "line_id BIGINT, line STRING",
}


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    """Write rows to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_dataset(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> dataset.Dataset:
    """Write a dataset, creating empty tables for any that are not provided."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return dataset.Dataset(spark, str(folder))


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write a UTF-8 text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_text(path: Path) -> list[str]:
    """Read lines from a file, or from a folder's part files in filename order."""
    files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_rows(folder: Path) -> list[tuple]:
    """Read the rows of a Parquet folder as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(folder, partitioning=None).to_pylist()
    ]
