"""Parsers for CSV and JSON ratings, with one record per line and named fields in any order.

Like the other parsers, these preserve their input rows and add the four rating columns and a ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    trim,
)

from reelmark.functions.text import null_if_empty, parse_integer
from reelmark.sources.dataset import RATING_COLUMNS
from reelmark.sources.lines import first_rejection_reason, with_fields
from reelmark.storage.scratch import materialize
from reelmark.thresholds import MAX_RATING, MIN_RATING

# Matches a quoted or unquoted field and its trailing comma, anchored to the end of the previous match.
_CSV_FIELD = r'\G(?:"(?:[^"]++|"")*+"|[^,"]*+),'


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV lines from text files, using each file's first line as its header.

    Spark's built-in reader would map fields by position across all files, regardless of their headers.
    """
    tokenized = with_fields(
        lines, fields=regexp_extract_all(concat("line", lit(",")), lit(_CSV_FIELD), 0)
    )
    tokenized = tokenized.withColumn("file", col("line_id.file_path"))
    first_block = tokenized.filter("line_id.file_block_start = 0")
    header = transform(
        min_by("fields", "line_id.row"), lambda name: lower(trim(_unquote(name)))
    )
    headers = first_block.groupBy("file").agg(
        header.alias("names"), min_by("line", "line_id.row").alias("header")
    )
    records = tokenized.join(materialize(headers), "file").filter("line <> header")

    raw_fields = {
        name: get("fields", (array_position("names", name) - 1).cast("int"))
        for name in RATING_COLUMNS
    }
    checks = [
        ("malformed", length(array_join("fields", "")) != length("line") + 1),
        ("field_count", size("fields") != size("names")),
    ]
    return _cast_and_validate(
        records, {name: _unquote(text) for name, text in raw_fields.items()}, checks
    )


def parse_json(lines: DataFrame) -> DataFrame:
    """Parse one JSON object per line."""
    schema = ", ".join(f"{name} STRING" for name in (*RATING_COLUMNS, "_unreadable"))
    records = with_fields(
        lines,
        record=from_json("line", schema, {"columnNameOfCorruptRecord": "_unreadable"}),
    )
    is_malformed = expr("record IS NULL OR record._unreadable IS NOT NULL")
    return _cast_and_validate(
        records,
        {name: col(f"record.{name}") for name in RATING_COLUMNS},
        [("malformed", is_malformed)],
    )


def _unquote(field: Column) -> Column:
    return regexp_extract(field, r'(?s)\A"?(.*?)"?,\z', 1)


def _cast_and_validate(
    records: DataFrame, fields: dict[str, Column], checks: list[tuple[str, Column]]
) -> DataFrame:
    extracted = with_fields(
        records,
        **{f"{name}_text": null_if_empty(text) for name, text in fields.items()},
    )
    parsed = with_fields(
        extracted, **{name: parse_integer(col(f"{name}_text")) for name in fields}
    )
    reason = first_rejection_reason(
        *checks,
        (
            "not_integer",
            expr(
                " OR ".join(
                    f"{name} IS NULL AND {name}_text IS NOT NULL" for name in fields
                )
            ),
        ),
        ("missing_value", expr(" OR ".join(f"{name} IS NULL" for name in fields))),
        ("out_of_range", ~col("rating").between(MIN_RATING, MAX_RATING)),
    )
    return parsed.withColumns(
        {"reason": reason, "rating": col("rating").try_cast("int")}
    )
