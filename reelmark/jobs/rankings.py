"""Jobs that rank popular movies from raw rating files by lowest mean rating, fewest ratings and most ratings.

Each job quarantines invalid lines in ``rejected``; with ``strict``, any invalid line fails the job.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, concat, desc, lit

from reelmark.analytics.movies import get_lowest_rated_movies
from reelmark.functions.text import join_fields, pad_left, pad_right, plain_digits
from reelmark.operators.catalog import require_titles, title_or_id
from reelmark.operators.ranking import top_n
from reelmark.operators.ratings import filter_count_above
from reelmark.session import run_concurrently
from reelmark.sources.catalog_lines import parse_titles, build_title_lookup
from reelmark.sources.lines import (
    filter_accepted,
    quarantine,
    read_lines,
    rejected,
    materialize_parsed_totals,
)
from reelmark.sources.rating_lines import parse_loose, parse_spaced
from reelmark.storage.files import publishing, write_summary
from reelmark.storage.scratch import materialize
from reelmark.storage.text import write_top_report
from reelmark.thresholds import POPULARITY_THRESHOLD

RATINGS_VIEW = "movie_ratings"

# Fixed-width report layout: column widths, header and separator line.
ID_WIDTH = 10
TITLE_WIDTH = 80
REPORT_HEADER = (f"{'ID':>9} | {'Title':<60} | {'Rating':>24}", "=" * 101)


def worst_movies(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output: str,
    n: int = 10,
    popular_above: int = POPULARITY_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Report the title, rating count and mean of the lowest-rated popular movies from whitespace-delimited files.

    With ``strict``, the job also fails if a reported movie has no title in the catalog.
    """
    with publishing(spark, output) as staging_dir:
        parsed = parse_spaced(read_lines(spark, ratings_path))
        lowest_rated = _get_lowest_rated(
            parsed,
            read_lines(spark, catalog_path),
            n,
            popular_above,
            staging_dir,
            strict,
        )
        if strict:
            require_titles(lowest_rated)
        write_top_report(
            lowest_rated,
            join_fields("\t", title_or_id(), "n_ratings", "avg_rating"),
            f"{staging_dir}/report.txt",
        )
    return lowest_rated


def worst_movies_table(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output: str,
    n: int = 100,
    popular_above: int = POPULARITY_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Write a fixed-width table of the lowest-rated popular movies from tab-delimited files."""
    line = concat(
        pad_left(col("movie_id"), ID_WIDTH),
        lit("  "),
        pad_right(coalesce("title", lit("null")), TITLE_WIDTH),
        lit(" : "),
        plain_digits(col("avg_rating")),
    )
    with publishing(spark, output) as staging_dir:
        parsed = parse_loose(read_lines(spark, ratings_path))
        catalog = read_lines(spark, catalog_path)
        lowest_rated, n_movies = run_concurrently(
            spark,
            lambda: _get_lowest_rated(
                parsed, catalog, n, popular_above, staging_dir, strict
            ),
            build_title_lookup(catalog).count,
        )
        report = lowest_rated.drop("n_ratings").withColumn("report_line", line)
        write_top_report(
            report, "report_line", f"{staging_dir}/report.txt", REPORT_HEADER
        )
        write_summary(spark, staging_dir, n_catalog_movies=n_movies)
    return report


def _get_lowest_rated(
    parsed: DataFrame,
    catalog: DataFrame,
    n: int,
    popular_above: int,
    staging_dir: str,
    strict: bool,
) -> DataFrame:
    totals, rejected_lines = materialize_parsed_totals(
        parsed, "movie_id", avg("rating").alias("avg_rating")
    )
    lowest_rated, _ = run_concurrently(
        parsed.sparkSession,
        lambda: materialize(
            get_lowest_rated_movies(
                totals, build_title_lookup(catalog), n, popular_above
            )
        ),
        lambda: quarantine(
            rejected_lines.unionByName(rejected(parse_titles(catalog))),
            staging_dir,
            strict,
        ),
    )
    return lowest_rated


def movie_reports(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    n_by_count: int = 100,
    n_worst: int = 10,
    popular_above: int = POPULARITY_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Write rating counts and means for all movies and popular ones, plus least-rated, most-rated and worst rankings.

    Also registers the parsed ratings as the temp view ``movie_ratings``.
    """
    with publishing(spark, output) as staging_dir:
        parsed = _register_view(spark, ratings_path)
        totals, rejected_lines = materialize_parsed_totals(
            parsed, "movie_id", avg("rating").alias("avg_rating")
        )
        popular = filter_count_above(totals, popular_above)
        rankings = {
            "least_rated": top_n(popular, n_by_count, ["n_ratings", "movie_id"]),
            "most_rated": top_n(totals, n_by_count, [desc("n_ratings"), "movie_id"]),
            "worst": top_n(popular, n_worst, ["avg_rating", "movie_id"]),
        }
        report_dfs = (
            df.select(lit(name).alias("report"), "place", *totals.columns)
            for name, df in rankings.items()
        )
        reports = reduce(DataFrame.unionByName, report_dfs)
        run_concurrently(
            spark,
            lambda: quarantine(rejected_lines, staging_dir, strict),
            lambda: totals.write.parquet(f"{staging_dir}/movies"),
            lambda: popular.write.parquet(f"{staging_dir}/popular_movies"),
            lambda: reports.write.parquet(f"{staging_dir}/reports"),
        )
        write_summary(spark, staging_dir, columns=popular.columns)
    return spark.read.schema(reports.schema).parquet(f"{output}/reports")


def query_rating_files(
    spark: SparkSession, ratings_path: str, statement: str, **parameters: object
) -> DataFrame:
    """Run SQL against the view ``movie_ratings(movie_id, rating)``, built from the valid lines of rating files.

    Column names are case-insensitive; ``parameters`` are bound to named markers such as ``:name``.
    """
    _register_view(spark, ratings_path)
    return spark.sql(statement, args=parameters)


def _register_view(spark: SparkSession, ratings_path: str) -> DataFrame:
    parsed = parse_loose(read_lines(spark, ratings_path))
    filter_accepted(parsed).select("movie_id", "rating").createOrReplaceTempView(
        RATINGS_VIEW
    )
    return parsed
