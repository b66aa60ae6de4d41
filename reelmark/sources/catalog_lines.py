"""Parsers for the movie catalogue and genre list, both pipe-delimited with no quoting.

A catalogue line contains the ID, title, release date, video date and URL, followed by one flag per genre.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, isnull, size, split

from reelmark.functions.text import ascii_only, null_if_empty, parse_integer
from reelmark.sources.lines import (
    field,
    first_rejection_reason,
    last_line_per_id,
    with_fields,
)

TEXT_FIELDS = ("title", "release_date", "video_date", "url")
N_GENRE_FLAGS = 19

_N_LEADING_FIELDS = 1 + len(TEXT_FIELDS)


def parse_titles(lines: DataFrame) -> DataFrame:
    """Parse titles, accepting any line that starts with an integer ``movie_id`` and a ``title``."""
    parsed = with_fields(
        _split_fields(lines), movie_id=parse_integer(field(0)), title=field(1)
    )
    reason = first_rejection_reason(
        ("field_count", isnull("title")), ("not_integer", isnull("movie_id"))
    )
    return parsed.withColumn("reason", reason)


def build_title_lookup(lines: DataFrame) -> DataFrame:
    """Return the title from each movie's last accepted line, along with an ASCII-only version."""
    titles = last_line_per_id(parse_titles(lines), "movie_id", "title")
    return titles.select(
        "movie_id", "title", ascii_only(col("title")).alias("ascii_title"), "n_lines"
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse complete catalogue lines. Empty fields become null and dates remain strings."""
    flags = F.slice("fields", _N_LEADING_FIELDS + 1, N_GENRE_FLAGS)
    text_columns = {
        name: null_if_empty(field(index))
        for index, name in enumerate(TEXT_FIELDS, start=1)
    }
    reason = first_rejection_reason(
        ("field_count", size("fields") != _N_LEADING_FIELDS + N_GENRE_FLAGS),
        ("not_integer", isnull("movie_id")),
        ("bad_flag", size(array_remove(array_remove(flags, "0"), "1")) > 0),
    )
    parsed = with_fields(_split_fields(lines), movie_id=parse_integer(field(0)))
    return parsed.withColumns(
        {**text_columns, "genre_flags": flags.try_cast("array<int>"), "reason": reason}
    )


def get_latest_movies(parsed: DataFrame) -> DataFrame:
    """Return the last accepted record for each movie, matching the ``movies`` table schema."""
    return last_line_per_id(parsed, "movie_id", *TEXT_FIELDS, "genre_flags").drop(
        "n_lines"
    )


def parse_genres(lines: DataFrame) -> DataFrame:
    """Parse lines containing a ``genre`` and its ``flag_index``."""
    parsed = with_fields(
        _split_fields(lines), genre=field(0), flag_index=parse_integer(field(1))
    )
    reason = first_rejection_reason(
        ("field_count", size("fields") != 2), ("not_integer", isnull("flag_index"))
    )
    return parsed.withColumn("reason", reason)


def _split_fields(lines: DataFrame) -> DataFrame:
    return with_fields(lines, fields=split("line", r"\|"))
