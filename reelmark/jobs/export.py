r"""Export the movie report to files that round-trip losslessly.

Each record occupies exactly one line so that large files stay splittable. JSON uses its native escaping.
In the delimited formats, titles are quoted where needed and use backslash escapes for
line breaks, tabs, NUL and the backslash itself; nulls are written as ``\N``.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, replace, split, transform

from reelmark.operators.ratings import movie_totals
from reelmark.session import run_concurrently
from reelmark.storage.files import publishing
from reelmark.storage.scratch import materialize

REPORT_SCHEMA = "movie_id BIGINT, title STRING, n_ratings BIGINT, avg_rating DOUBLE"
FORMATS = ("tsv", "csv", "json")

_SEPARATORS = {"tsv": "\t", "csv": ","}
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t", "\0": r"\0"}
_DELIMITED_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_movie_report(
    ratings: DataFrame, movies: DataFrame, output: str
) -> DataFrame:
    """Write each catalog movie's title, rating count and mean to one directory per format, then read them all back."""
    spark = ratings.sparkSession
    with publishing(spark, output) as staging_dir:
        movie_stats = movies.join(movie_totals(ratings), "movie_id", "left").fillna(
            {"n_ratings": 0}
        )
        report = materialize(
            movie_stats.select("movie_id", "title", "n_ratings", "avg_rating")
        )
        run_concurrently(
            spark,
            *(
                partial(write_report, report, fmt, f"{staging_dir}/{fmt}")
                for fmt in FORMATS
            ),
        )
    exported_dfs = (
        read_report(spark, fmt, f"{output}/{fmt}").select(
            lit(fmt).alias("file_format"), "*"
        )
        for fmt in FORMATS
    )
    return reduce(DataFrame.unionByName, exported_dfs)


def write_report(report: DataFrame, file_format: str, folder: str) -> None:
    """Write a report with schema :data:`REPORT_SCHEMA` in one of :data:`FORMATS`."""
    if file_format == "json":
        report.write.json(folder, ignoreNullFields=False)
    else:
        escaped = report.withColumn("title", _escape(col("title")))
        escaped.write.csv(folder, sep=_SEPARATORS[file_format], **_DELIMITED_OPTIONS)


def read_report(spark: SparkSession, file_format: str, folder: str) -> DataFrame:
    """Read a report written by :func:`write_report`."""
    reader = spark.read.schema(REPORT_SCHEMA).option("mode", "FAILFAST")
    if file_format == "json":
        return reader.json(folder)
    escaped = reader.csv(folder, sep=_SEPARATORS[file_format], **_DELIMITED_OPTIONS)
    return escaped.withColumn("title", _unescape(col("title")))


def _escape(text: Column) -> Column:
    for char, escaped in {"\\": r"\\", **_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    """Decode escape sequences, splitting on escaped backslashes first so none is read as the start of another escape."""

    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    return array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")
