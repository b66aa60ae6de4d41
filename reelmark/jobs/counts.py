"""Count aggregations over raw rating files.

These jobs group by a field's raw text, so "4", "4.0" and " 4" are three different keys, which makes
them useful for profiling incoming data. Each writes its text output to ``result`` and quarantines
malformed lines in ``rejected``; with ``strict``, a malformed line fails the job instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmark.functions.text import join_fields, json_string, pad_left
from reelmark.operators.ranking import number_rows
from reelmark.session import run_concurrently
from reelmark.sources.lines import quarantine, read_lines, materialize_parsed_totals
from reelmark.sources.rating_lines import parse_four_text_fields, parse_rating_text
from reelmark.storage.files import publishing
from reelmark.storage.text import write_ordered_lines

COUNT_DIGITS = 5


def rating_histogram(
    spark: SparkSession, ratings_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Count lines per rating and write tab-separated ratings and counts, sorted by rating text."""
    with publishing(spark, output) as staging_dir:
        counts, rejected_lines = materialize_parsed_totals(
            parse_rating_text(read_lines(spark, ratings_path)), "rating_text"
        )
        output_line = join_fields("\t", "rating_text", "n_ratings")
        run_concurrently(
            spark,
            lambda: quarantine(rejected_lines, staging_dir, strict),
            lambda: write_ordered_lines(
                counts, output_line, ["rating_text"], f"{staging_dir}/result"
            ),
        )
    return counts


def rating_breakdown(
    spark: SparkSession, ratings_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Count lines that have exactly four fields by rating, and write each rating as a JSON string with its count."""
    with publishing(spark, output) as staging_dir:
        counts, rejected_lines = materialize_parsed_totals(
            parse_four_text_fields(read_lines(spark, ratings_path)), "rating_text"
        )
        breakdown = counts.withColumn(
            "output_line",
            join_fields("\t", json_string(col("rating_text")), "n_ratings"),
        )
        run_concurrently(
            spark,
            lambda: quarantine(rejected_lines, staging_dir, strict),
            lambda: write_ordered_lines(
                breakdown, "output_line", ["rating_text"], f"{staging_dir}/result"
            ),
        )
    return breakdown


def movie_popularity(
    spark: SparkSession, ratings_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Write each movie and its zero-padded rating count as JSON strings, sorted from least to most rated.

    The sort key is the numeric count, not the padded string, so the order stays correct above 99,999 ratings.
    """
    with publishing(spark, output) as staging_dir:
        counts, rejected_lines = materialize_parsed_totals(
            parse_four_text_fields(read_lines(spark, ratings_path)), "movie_text"
        )
        padded_counts = counts.withColumn(
            "padded_count", pad_left(col("n_ratings"), COUNT_DIGITS, "0")
        )
        output_line = join_fields(
            "\t", json_string(col("movie_text")), json_string(col("padded_count"))
        )
        sort_keys = ["n_ratings", "movie_text"]
        ranked, *_ = run_concurrently(
            spark,
            lambda: number_rows(padded_counts, sort_keys),
            lambda: quarantine(rejected_lines, staging_dir, strict),
            lambda: write_ordered_lines(
                padded_counts, output_line, sort_keys, f"{staging_dir}/result"
            ),
        )
    return ranked
