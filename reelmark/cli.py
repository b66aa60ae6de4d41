"""Command-line interface: one subcommand per job, with arguments derived from the job's signature.

Parameters without a default become positional arguments, and the rest become options. DataFrame
parameters are read from a single dataset directory, passed as the first argument.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmark.analytics.estimates import store_audiences
from reelmark.errors import DataError
from reelmark.ingest import archive, landing, loads, merges
from reelmark.jobs import (
    counts,
    erasure,
    export,
    integrity,
    models,
    rankings,
    recommend,
    releases,
)
from reelmark.plans.registry import get_named_queries
from reelmark.recommender import evaluation, serving
from reelmark.recommender.model import Model, ALSSettings
from reelmark.session import get_or_create_session
from reelmark.sources.dataset import Dataset
from reelmark.storage.scratch import write_table
from reelmark.streaming import events, totals, users


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame:
    """Run a named query on a dataset and optionally write the result to a new Parquet directory."""
    result = get_named_queries()[name](spark, data_dir)
    return write_table(result, output) if output else result


COMMANDS: dict[str, Callable] = {
    "histogram": counts.rating_histogram,
    "breakdown": counts.rating_breakdown,
    "popularity": counts.movie_popularity,
    "worst-movies": rankings.worst_movies,
    "worst-movies-table": rankings.worst_movies_table,
    "movie-reports": rankings.movie_reports,
    "sql": rankings.query_rating_files,
    "recommend-popular": recommend.recommend_popular_movies,
    "recommend-all": recommend.recommend_all_movies,
    "import": loads.import_dataset,
    "load-ratings": loads.load_ratings,
    "load-records": loads.load_rating_records,
    "load-catalog": loads.load_catalog,
    "load-profiles": loads.load_profiles,
    "load-new-files": landing.load_new_files,
    "merge-ratings": merges.merge_ratings,
    "merge-catalog": merges.merge_catalog,
    "refresh-totals": merges.refresh_movie_totals,
    "archive": archive.archive_ratings,
    "history": archive.write_revision_history,
    "erase": erasure.erase_users,
    "release": releases.build_release,
    "folds": releases.write_folds,
    "holdout": releases.write_holdout_splits,
    "sample": releases.write_user_sample,
    "export": export.export_movie_report,
    "audiences": store_audiences,
    "vote-stuffing": integrity.detect_vote_stuffing,
    "train": models.train_model,
    "ask": models.ask_model,
    "cross-validate": evaluation.cross_validate,
    "evaluate": models.evaluate_rankings,
    "publish": serving.publish_recommendations,
    "refresh-recommender": serving.refresh,
    "stream-histogram": totals.start_histogram,
    "stream-worst-movies": totals.start_worst_movies,
    "stream-daily-genres": totals.start_daily_genres,
    "stream-trending": totals.start_trending,
    "stream-sessions": users.start_sessions,
    "stream-profiles": users.start_profiles,
    "stream-unique": events.start_unique_ratings,
    "stream-milestones": events.start_milestones,
    "stream-monitor": events.start_model_monitor,
    "query": run_query,
}

# Maps job parameter names to dataset table names where they differ.
_TABLE_NAMES = {"feed": "rating_feed"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if the job rejects its input or output directory."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("reelmark").setLevel(logging.INFO)
    job = COMMANDS[args.command]
    spark = get_or_create_session(args.command)
    try:
        result = job(
            **{
                parameter.name: _resolve_argument(parameter, args, spark)
                for parameter in _get_job_parameters(job)
            }
        )
    except (DataError, FileExistsError, AnalysisException) as error:
        print(f"reelmark {args.command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        _preview(result, args.show)
    else:
        _await_streams(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmark", description="Movie-rating analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        if any(
            parameter.annotation is DataFrame for parameter in _get_job_parameters(job)
        ):
            subparser.add_argument(
                "data_dir", help="folder of the data set's Parquet tables"
            )
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        subparser.add_argument(
            "--verbose",
            action="store_true",
            help="log the job's progress and decisions",
        )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.kind is not parameter.VAR_KEYWORD
    ]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation in (SparkSession, DataFrame):
        return
    if parameter.default is parameter.empty:
        choices = get_named_queries() if parameter.name == "name" else None
        parser.add_argument(parameter.name, choices=choices, metavar=parameter.name)
        return
    defaults = (
        asdict(parameter.default)
        if parameter.annotation is ALSSettings
        else {parameter.name: parameter.default}
    )
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                type=type(default[0]),
                nargs="+",
                default=default,
                help=f"default: {default}",
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default!r}"
            )


def _resolve_argument(
    parameter: inspect.Parameter, args: argparse.Namespace, spark: SparkSession
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is DataFrame:
        return getattr(
            Dataset(spark, args.data_dir),
            _TABLE_NAMES.get(parameter.name, parameter.name),
        )
    if parameter.annotation is ALSSettings:
        return ALSSettings(
            **{name: getattr(args, name) for name in asdict(ALSSettings())}
        )
    value = getattr(args, parameter.name)
    return Model.load(spark, value) if parameter.annotation is Model else value


def _preview(df: DataFrame, n_rows: int) -> None:
    if "place" in df.columns[:2]:
        df = df.orderBy(*df.columns[:2])
    elif "place" in df.columns:
        df = df.orderBy("place")
    if n_rows:
        df.show(n_rows, truncate=60)


def _await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Block until all streaming queries terminate, or raise the error of the first one that fails."""
    while not all([query.awaitTermination(1) for query in queries]):
        continue
