"""Writers for UTF-8 text output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from reelmark.functions.text import join_fields
from reelmark.session import shuffle_partitions
from reelmark.storage.files import write_text_file

# Part file numbers are padded to five digits, so names no longer sort correctly beyond this limit.
_MAX_ORDERED_FILES = 100_000


def format_rating_line(
    user_column: str = "user_id", movie_column: str = "movie_id"
) -> Column:
    """Format a rating as a tab-separated line: user, movie, rating and timestamp."""
    return join_fields("\t", user_column, movie_column, "rating", "rated_at").alias(
        "line"
    )


def write_lines(rows: DataFrame, line: Column | str, folder: str) -> int:
    """Write one line per row to a new folder, in arbitrary order, and return the line count."""
    observation = Observation()
    rows.select(line).observe(observation, count("*").alias("n_lines")).write.text(
        folder
    )
    return observation.get["n_lines"]


def write_ordered_lines(
    rows: DataFrame, line: Column | str, sort_columns: Sequence[str], folder: str
) -> None:
    """Write one line per row, globally sorted by ``sort_columns`` when the files are read in name order."""
    if shuffle_partitions(rows.sparkSession) > _MAX_ORDERED_FILES:
        ordered = rows.repartitionByRange(
            _MAX_ORDERED_FILES, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    else:
        ordered = rows.orderBy(*sort_columns)
    ordered.select(line).write.text(folder)


def write_top_report(
    top_rows: DataFrame, line: Column | str, path: str, header: Sequence[str] = ()
) -> None:
    """Collect a small top-N result and write it to a single text file, ordered by ``place``."""
    lines = [text for _, text in sorted(top_rows.select("place", line).collect())]
    write_text_file(
        top_rows.sparkSession, path, "".join(f"{text}\n" for text in [*header, *lines])
    )
