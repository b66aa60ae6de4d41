"""Check each named query against its equivalent SQL on realistic, edge-case and empty datasets."""

from functools import partial
from pathlib import Path

import pytest

from reelmark.plans.registry import get_equivalent_sql, get_named_queries
from reelmark.session import run_concurrently
from reelmark.sources.lines import read_lines
from tests.brute_force import group_rows
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.tables import write_text

QUERIES = get_named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]

# The only query without equivalent SQL that returns rows for empty input: one row per trial.
EMPTY_INPUT_ROW_COUNTS = {"als_cross_validation": 15}

# Queries that use a different code path for hot keys or for tables too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "dense_core_ratings",
    "movie_neighbor_recommendations",
    "movie_popularity_job",
    "random_walk_recommendations",
    "rating_bias_baseline",
    "rating_revision_history",
    "ratings_with_prior_averages",
    "shared_title_movies",
    "unseen_popular_recommendations",
    "user_genre_preferences",
    "user_rating_profiles",
]

TEXT_INPUT_QUERIES = [
    "movie_catalog_load",
    "movie_catalog_upsert",
    "movie_popularity_job",
    "movie_rating_reports_job",
    "rater_profile_load",
    "rating_breakdown_json_job",
    "rating_files_incremental_load",
    "rating_histogram_job",
    "ratings_load",
    "recommend_all_movies_job",
    "recommend_popular_movies_job",
    "worst_hundred_report_job",
    "worst_ten_movies_job",
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check_against_sql(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    assert_matches_sql(result_df, folder, get_equivalent_sql(QUERIES[name]))


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_its_sql(spark, sample, awkward, empty, name):
    checks = (
        partial(check_against_sql, spark.newSession(), name, data.folder)
        for data in (sample, awkward, empty)
    )
    run_concurrently(spark, *checks)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_code_path_matches_sql(spark, awkward, as_if_large, name):
    check_against_sql(spark, name, awkward.folder)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_runs_on_empty_tables(spark, empty, name):
    assert len(
        QUERIES[name](spark, empty.folder).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def as_text_files(sample, tmp_path_factory) -> str:
    """Recreate the sample dataset with its archived lines, including malformed ones, as text files."""
    folder = tmp_path_factory.mktemp("text")
    for table in Path(sample.folder).glob("*.parquet"):
        if table.stem.endswith("_lines"):
            lines = sorted(read_lines(sample.spark, str(table)).collect())
            for name, rows in group_rows(lines, position=1).items():
                write_text(folder / table.stem / name, (row.line for row in rows))
        else:
            (folder / table.name).symlink_to(table)
    return str(folder)


@pytest.mark.parametrize("name", TEXT_INPUT_QUERIES)
def test_text_and_parquet_inputs_produce_same_result(
    spark, sample, as_text_files, name
):
    def run_query(folder: str) -> list:
        return QUERIES[name](spark, folder).drop("line_id").collect()

    assert_same_rows(
        *run_concurrently(
            spark, partial(run_query, as_text_files), partial(run_query, sample.folder)
        )
    )
