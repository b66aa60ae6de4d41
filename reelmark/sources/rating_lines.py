"""Parsers for rating lines: user, movie, rating and Unix timestamp in seconds.

The parsers vary in strictness, so jobs that use different ones can report different counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    split,
    when,
)

from reelmark.functions.text import parse_decimal, parse_integer, parse_integer_part
from reelmark.sources.dataset import RATING_COLUMNS
from reelmark.sources.lines import field, first_rejection_reason, with_fields
from reelmark.thresholds import MAX_RATING, MIN_RATING

USER, MOVIE, RATING, TIME = range(4)
N_FIELDS = len(RATING_COLUMNS)


def tab_fields() -> Column:
    """Split the line on tabs, preserving empty fields."""
    return split("line", "\t")


def whitespace_fields() -> Column:
    """Split the line on runs of ASCII whitespace, ignoring leading and trailing whitespace."""
    return regexp_extract_all("line", lit(r"\S+"), 0)


def parse_strict(lines: DataFrame) -> DataFrame:
    """Parse exactly four tab-separated integers into columns, without range validation."""
    columns = {
        name: parse_integer(field(index)) for index, name in enumerate(RATING_COLUMNS)
    }
    return _parse(lines, tab_fields(), size("fields") != N_FIELDS, columns)


def parse_valid(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_strict`, but require an in-range rating and cast it to ``INT``."""
    out_of_range = ~col("rating").between(MIN_RATING, MAX_RATING)
    return parse_strict(lines).withColumns(
        {
            "reason": coalesce("reason", when(out_of_range, "out_of_range")),
            "rating": col("rating").try_cast("int"),
        }
    )


def parse_loose(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines with an integer ``movie_id`` and ``rating``, ignoring other fields."""
    columns = {
        "movie_id": parse_integer(field(MOVIE)),
        "rating": parse_integer(field(RATING)),
    }
    return _parse(lines, tab_fields(), size("fields") <= RATING, columns)


def parse_spaced(lines: DataFrame) -> DataFrame:
    """Parse whitespace-separated lines with an integer ``movie_id`` and a decimal ``rating``."""
    return _parse_whitespace(lines)


def parse_whitespace_valid(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_spaced`, but require a leading integer ``user_id`` and an in-range rating."""
    # Validate the raw digits, because a double could round a slightly out-of-range value into range.
    integer_part = parse_integer_part(field(RATING))
    has_fraction = field(RATING).rlike(r"\.0*[1-9]")
    out_of_range = ~integer_part.between(
        MIN_RATING, MAX_RATING - has_fraction.cast("int")
    )
    parsed = _parse_whitespace(lines, user_id=parse_integer(field(USER)))
    return parsed.withColumn(
        "reason", coalesce("reason", when(out_of_range, "out_of_range"))
    )


def _parse_whitespace(lines: DataFrame, **extra_columns: Column) -> DataFrame:
    columns = {
        "movie_id": parse_integer(field(MOVIE)),
        "rating": parse_decimal(field(RATING)),
        **extra_columns,
    }
    return _parse(
        lines, whitespace_fields(), size("fields") <= RATING, columns, "not_number"
    )


def parse_four_text_fields(lines: DataFrame) -> DataFrame:
    """Parse any four tab-separated fields, adding ``movie_text`` and ``rating_text`` as raw strings."""
    columns = {"movie_text": field(MOVIE), "rating_text": field(RATING)}
    return _parse(lines, tab_fields(), size("fields") != N_FIELDS, columns)


def parse_rating_text(lines: DataFrame) -> DataFrame:
    """Strip trailing tabs and extract the required third field as ``rating_text``."""
    fields = split(rtrim("line", lit("\t")), "\t")
    return _parse(
        lines, fields, size("fields") <= RATING, {"rating_text": field(RATING)}
    )


def _parse(
    lines: DataFrame,
    fields: Column,
    invalid_field_count: Column,
    columns: dict[str, Column],
    null_reason: str = "not_integer",
) -> DataFrame:
    any_null = expr(" OR ".join(f"{name} IS NULL" for name in columns))
    reason = first_rejection_reason(
        ("field_count", invalid_field_count), (null_reason, any_null)
    )
    return with_fields(with_fields(lines, fields=fields), **columns).withColumn(
        "reason", reason
    )
