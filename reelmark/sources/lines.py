"""Helpers for reading raw text as one row per line and quarantining rejected lines.

Every parser preserves its input rows and adds the parsed fields and a ``reason`` column, which is null
for accepted lines and otherwise names the validation failure.
"""

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)

from reelmark.errors import RejectedLinesError
from reelmark.storage.files import resolve_hadoop_path, qualify_path
from reelmark.storage.scratch import materialize

LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
REJECTED_SCHEMA = "file_name STRING, line STRING, reason STRING, n_lines BIGINT"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a local or cluster path as ``line_id``, ``file_name`` and ``line``.

    A path ending in ``.parquet`` is an archive with these columns. Any other path is a UTF-8 text file,
    a directory tree or a glob, and ``file_name`` is relative to :func:`get_root_folder`. In both cases
    ``line_id`` increases with line order within each file.
    """
    if _is_archive(path):
        archive = spark.read.schema(LINES_SCHEMA).parquet(path)
        return archive.withColumn(
            "file_name", coalesce("file_name", "_metadata.file_name")
        )
    # Spark may read a file's blocks in any order, so a row ID alone would not preserve line order.
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    raw_lines = spark.read.text(path, recursiveFileLookup=True)
    return raw_lines.select(position.alias("line_id"), *text_file_columns(spark, path))


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct ``file_name`` values of :func:`read_lines`. Text files are listed but not read."""
    if _is_archive(path):
        return read_lines(spark, path).select("file_name").distinct()
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select(text_file_columns(spark, path)[0]).distinct()


def get_root_folder(spark: SparkSession, path: str) -> str:
    """Return the deepest folder containing every file that a path or glob could match."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", path) or "."
    fs, hadoop_path = resolve_hadoop_path(spark, base_path)
    return qualify_path(
        spark, posixpath.join(base_path, "..") if fs.isFile(hadoop_path) else base_path
    ).rstrip("/")


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def text_file_columns(spark: SparkSession, path: str) -> tuple[Column, Column]:
    """Return the ``file_name`` and ``line`` columns for a batch or streaming scan of text files at ``path``."""
    depth = len(re.split("/+", get_root_folder(spark, path)))
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A([^/]*/+){{{depth}}}", ""
    )
    encoded_name = replace(relative_path, lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name"), col("value").alias("line")


def with_fields(lines: DataFrame, **fields: Column) -> DataFrame:
    """Add columns that are evaluated only once per line.

    Spark inlines a regular column's expression into every filter that references it, which would
    repeat the splitting and regex matching. Wrapping the expressions in a generator prevents this.
    """
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return lines.select("*", inline(array(record)))


def field(index: int) -> Column:
    """Return the element of ``fields`` at a zero-based index, or null if out of bounds."""
    return get("fields", index)


def first_rejection_reason(*checks: tuple[str, Column]) -> Column:
    """Return the name of the first failed check, or ``blank`` if the rejected line is blank."""
    failure = coalesce(*(when(has_failed, reason) for reason, has_failed in checks))
    return when(
        failure.isNotNull(),
        when(col("line").rlike(r"\A[ \t]*\z"), "blank").otherwise(failure),
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed.filter("reason IS NULL")


def rejected(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the raw rejected lines with their file name, rejection reason and line count."""
    return parsed.filter("reason IS NOT NULL").selectExpr(
        "file_name", "line", "reason", "1L AS n_lines", *columns
    )


def last_line_per_id(parsed: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``columns`` from the last accepted line per key, with the accepted line count in ``n_lines``."""
    latest = max_by(struct(*columns), "line_id").alias("last")
    deduplicated = (
        filter_accepted(parsed).groupBy(key).agg(latest, count("*").alias("n_lines"))
    )
    return deduplicated.select(key, "last.*", "n_lines")


def materialize_parsed_rows(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize ``columns`` along with the rejected lines, so the text is parsed only once."""
    return materialize(
        parsed.select(*columns, "file_name", _if_rejected("line"), "reason")
    )


def materialize_parsed_totals(
    parsed: DataFrame, key: str, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_ratings`` and other aggregates per ``key``, plus the rejected lines, from a single scan.

    Rejected lines are preserved through the aggregation as separate groups.
    """
    grouped = parsed.groupBy(
        key, _if_rejected("file_name"), _if_rejected("line"), "reason"
    )
    totals = materialize(grouped.agg(count("*").alias("n_ratings"), *aggregates))
    bad_lines = totals.filter("reason IS NOT NULL").selectExpr(
        "file_name", "line", "reason", "n_ratings AS n_lines"
    )
    return filter_accepted(totals).drop("file_name", "line", "reason"), bad_lines


def _if_rejected(column: str) -> Column:
    return expr(f"if(reason IS NULL, NULL, {column}) AS {column}")


def quarantine(bad_lines: DataFrame, output: str, strict: bool = False) -> None:
    """Write rejected lines to ``output/rejected`` or, if ``strict``, raise on the first one."""
    if strict and (bad_line := bad_lines.first()):
        raise RejectedLinesError(
            f"{bad_line.file_name}: {bad_line.reason}: {bad_line.line!r}"
        )
    bad_lines.write.parquet(f"{output}/rejected")
