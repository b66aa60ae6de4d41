"""Tests for loads and merges: stored output, recovery from interruptions, and idempotent reruns.

All names and malformed lines are synthetic.
"""

import gzip
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelmark import Dataset
from reelmark.errors import RejectedLinesError
from reelmark.ingest import archive, landing, loads
from reelmark.plans import loads as queries
from reelmark.sources.dataset import RATINGS_SCHEMA
from reelmark.sources.lines import REJECTED_SCHEMA
from reelmark.storage.commits import CommitStore
from tests.comparing import assert_matches_sql
from tests.stops import stopped
from tests.tables import write_text

ONLY_SECOND_FLAG = "|0|1" + "|0" * 17


@pytest.fixture
def store(spark, tmp_path) -> CommitStore:
    return CommitStore(spark, str(tmp_path / "store"))


def test_repeated_or_failed_ratings_load_leaves_tables_unchanged(
    spark, tmp_path, store
):
    path = write_text(
        tmp_path / "r.txt", ["1\t007\t+4\t9", "1\t007\t+4\t9", "1\t7\t6\t9", " "]
    )
    loads.load_ratings(spark, path, store.path)
    loads.load_ratings(spark, path, store.path)
    with pytest.raises(RejectedLinesError):
        loads.load_ratings(
            spark,
            write_text(tmp_path / "bad.txt", ["2\t2\t2\t2", "x"]),
            store.path,
            strict=True,
        )
    assert store.newest("ratings", RATINGS_SCHEMA).collect() == [(1, 7, 4, 9)] * 2
    expected_rejected = [
        ("r.txt", " ", "blank", 1),
        ("r.txt", "1\t7\t6\t9", "out_of_range", 1),
    ]
    assert (
        sorted(store.newest("rejected", REJECTED_SCHEMA).collect()) == expected_rejected
    )


def test_load_catalog_reports_movie_count_and_rejection_reasons(
    spark, dataset_of, tmp_path, store
):
    lines = [
        f"1| Été |4-feb-1971||{ONLY_SECOND_FLAG}",
        "2|Short",
        f"x||||{ONLY_SECOND_FLAG}",
        "3||||" + "|2" * 19,
    ]
    genres = dataset_of(genres=[("Drama", 1), ("unsorted", 0)]).genres
    movies = loads.load_catalog(
        spark, write_text(tmp_path / "m.txt", lines), genres, store.path
    )
    assert movies.collect() == [(1, " Été ", date(1971, 2, 4), None, None, ["Drama"])]
    reasons = dict(
        store.newest("rejected", REJECTED_SCHEMA).select("line", "reason").collect()
    )
    assert reasons == dict(zip(lines[1:], ["field_count", "not_integer", "bad_flag"]))
    assert json.loads(next(tmp_path.glob("store/*/summary.json")).read_text()) == {
        "n_movies": 1
    }


def test_load_profiles_with_custom_separator(spark, awkward, tmp_path, store):
    path = write_text(tmp_path / "u.txt", ["1|30|f|BAKER|00501", "2|150|M|pilot|", "3"])
    profiles = loads.load_profiles(
        spark, path, awkward.occupations, store.path, separator="|"
    )
    expected = [
        (1, 30, "F", "baker", "00501", True, True),
        (2, None, "M", "pilot", None, False, False),
    ]
    assert sorted(profiles.collect()) == expected
    assert store.newest("rejected", REJECTED_SCHEMA).collect() == [
        ("u.txt", "3", "field_count", 1)
    ]


def test_import_dataset_from_text_files(spark, tmp_path):
    rejection_counts = loads.import_dataset(
        spark,
        write_text(tmp_path / "r.txt", ["1\t2\t3\t4", "x"]),
        write_text(tmp_path / "m.txt", [f"2|Title|||{ONLY_SECOND_FLAG}"]),
        write_text(tmp_path / "g.txt", ["Drama|1", ""]),
        str(tmp_path / "data"),
        users_path=write_text(tmp_path / "u.txt", ["1\t30\tF\tbaker\t00501"]),
        occupations_path=write_text(tmp_path / "o.txt", [" Baker", ""]),
    )
    data = Dataset(spark, str(tmp_path / "data"))
    assert sorted(rejection_counts.collect()) == [
        ("g.txt", "blank", 1),
        ("r.txt", "field_count", 1),
    ]
    assert data.ratings.collect() == [(1, 2, 3, 4)]
    assert data.movies.collect() == [(2, "Title", None, None, None, [0, 1] + [0] * 17)]
    assert data.raters.collect() == [(1, 30, "F", "baker", "00501")]
    assert (data.genres.collect(), data.occupations.collect()) == (
        [("Drama", 1)],
        [("baker",)],
    )


@pytest.mark.parametrize("after_rename", [False, True])
def test_landing_files_load_exactly_once_across_interruptions(
    spark, tmp_path, store, after_rename
):
    folder = tmp_path / "landing"
    write_text(folder / "a.txt", ["1\t1\t1\t1", "1\t1\t1\t1", "x"])
    write_text(folder / "b.txt", ["01\t1\t1\t1", "2\t2\t2\t2"])
    with stopped(skip=1, after_rename=after_rename):
        landing.load_new_files(spark, str(folder), store.path, files_per_commit=1)
    write_text(folder / "a.txt", ["5\t5\t5\t5"])
    write_text(folder / "c.txt", ["2\t2\t2\t2", "3\t3\t3\t3"])
    load_log = landing.load_new_files(spark, str(folder), store.path)
    assert sorted(load_log.collect()) == [
        ("a.txt", 3, 1, 1, 1, 1),
        ("b.txt", 2, 0, 1, 1, 2),
        ("c.txt", 2, 0, 1, 1, 3),
    ]
    assert sorted(store.appended("ratings", RATINGS_SCHEMA).collect()) == [
        (1,) * 4,
        (2,) * 4,
        (3,) * 4,
    ]
    assert store.appended("rejected", REJECTED_SCHEMA).collect() == [
        ("a.txt", "x", "field_count", 1)
    ]


@pytest.mark.parametrize("pattern", ["", "/*", "/day?/part-*"])
def test_same_named_files_in_different_folders_each_load_once(
    spark, tmp_path, store, pattern
):
    folder = tmp_path / "landing zone"
    for day in (1, 2):
        write_text(folder / f"day{day}" / "part-0.txt", [f"{day}\t1\t1\t1"])
    with stopped(skip=1):
        landing.load_new_files(
            spark, f"{folder}{pattern}", store.path, files_per_commit=1
        )
    write_text(folder / "day3" / "part-0.txt", ["3\t1\t1\t1"])
    load_log = landing.load_new_files(spark, f"{folder}{pattern}", store.path)
    assert sorted(load_log.collect()) == [
        (f"day{day}/part-0.txt", 1, 0, 0, 1, day) for day in (1, 2, 3)
    ]

    write_text(folder / "day4" / "part-0.txt", ["4\t1\t1\t1"])
    for day in (3, 4):
        load_log = landing.load_new_files(spark, str(folder / f"day{day}"), store.path)
    assert sorted(row.table_rows for row in load_log.collect()) == [1, 2, 3, 4]


def test_csv_and_json_records_load_by_field_name(spark, tmp_path, store):
    valid_line = f"{2**63 - 1},2,3,4"
    header = "user_id,movie_id,rating,rated_at"
    bad_csv = {
        "1,,3,4": "missing_value",
        "1,2,9,4": "out_of_range",
        "1,2,3.5,4": "not_integer",
        "": "blank",
    }
    bad_csv |= {
        "1,2,3": "field_count",
        '1,2,3,"4': "malformed",
        f"1,2,{2**40},4": "out_of_range",
    }
    bad_json = {
        '{"rating": 1}': "missing_value",
        '{"rating": 1.5}': "not_integer",
        "{": "malformed",
        "7": "malformed",
    }
    write_text(tmp_path / "csv" / "a.csv", [header, valid_line, *bad_csv, valid_line])
    write_text(
        tmp_path / "csv" / "b.csv",
        ['\ufeffRating,note,"rated_at",movie_id,user_id', '5,"a, ""b""",6,"7",8'],
    )
    write_text(
        tmp_path / "r.json",
        [
            '{"rated_at": 1, "x": [], "rating": 2, "movie_id": 3, "user_id": 4}',
            *bad_json,
        ],
    )
    paths = {"csv": str(tmp_path / "csv"), "json": str(tmp_path / "r.json")}

    with pytest.raises(RejectedLinesError):
        loads.load_rating_records(spark, store.path, **paths, strict=True)
    assert not store.commits()
    records = loads.load_rating_records(spark, store.path, **paths).collect()
    expected_ratings = [(4, 3, 2, 1), (8, 7, 5, 6), *[(2**63 - 1, 2, 3, 4)] * 2]
    assert sorted(store.newest("ratings", RATINGS_SCHEMA).collect()) == expected_ratings
    assert (
        dict(
            store.newest("rejected", REJECTED_SCHEMA).select("line", "reason").collect()
        )
        == bad_csv | bad_json
    )
    assert len(records) == 15 and ("csv", 1, None, 3, 4, "missing_value") in records


def test_empty_gzip_file_is_marked_as_loaded(spark, tmp_path, store):
    (tmp_path / "none.txt.gz").write_bytes(gzip.compress(b""))
    load_log = landing.load_new_files(
        spark, str(tmp_path / "*.gz"), store.path, files_per_commit=1
    )
    assert load_log.collect() == [("none.txt.gz", 0, 0, 0, 0, 0)]


def test_archive_resumes_partial_run_and_preserves_other_partitions(awkward, tmp_path):
    def list_partition_files(month: str = "*") -> set:
        return set(tmp_path.glob(f"archive/rated_month={month}/*.parquet"))

    path = str(tmp_path / "archive")
    archive.append_to_archive(
        awkward.ratings.filter("user_id < 50"), path, from_feed=False
    )
    monthly_summary = archive.archive_ratings(
        awkward.ratings, awkward.rating_feed, path
    )
    assert_matches_sql(
        monthly_summary, awkward.folder, queries.RATINGS_MONTHLY_ARCHIVE_SQL
    )

    files_before = list_partition_files()
    new_rating = awkward.spark.sql(
        "SELECT 1L AS user_id, 123L AS movie_id, 3 AS rating, 5L AS rated_at"
    )
    archive.append_to_archive(
        awkward.all_ratings.unionByName(new_rating), path, from_feed=True
    )
    assert (
        files_before < list_partition_files()
        and list_partition_files() - files_before <= list_partition_files("1970-01")
    )
