"""Tests for the output of jobs that read raw text files. Titles and malformed lines are synthetic."""

import json
from functools import partial

import numpy as np
import pytest

from reelmark.errors import MissingTitleError, RejectedLinesError
from reelmark.jobs import counts, rankings, recommend
from reelmark.recommender.model import Model
from tests.brute_force import assert_top_n_by_dot_product, collect_vectors
from tests.stops import stopped
from tests.tables import read_rows, read_text, write_text

# Movies 20 and 30 have the same mean rating; 40 and 50 have too few ratings to be ranked.
RATINGS = {10: [5, 5, 4], 20: [1, 2, 1], 30: [1, 1, 2], 40: [5, 3], 50: [1]}
LINES = [
    f"{user}\t{movie}\t{rating}\t100"
    for movie, values in RATINGS.items()
    for user, rating in enumerate(values)
]
CATALOG = [
    "10|Café Noir (1994)|x",
    "20|Working Title",
    "20|Second Best (1995)",
    "40|Rare (1996)",
    "50|Rarer (1997)",
]


@pytest.fixture
def clean(tmp_path) -> str:
    return write_text(tmp_path / "clean.txt", LINES)


@pytest.fixture
def ratings(tmp_path) -> str:
    write_text(tmp_path / "ratings" / "a.txt", LINES[:5])
    write_text(tmp_path / "ratings" / "b.txt", [*LINES[5:], "broken", "broken"])
    return str(tmp_path / "ratings")


@pytest.fixture
def catalog(tmp_path) -> str:
    return write_text(tmp_path / "catalog.txt", CATALOG)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "results" / "out"


def test_histogram_writes_sorted_counts_and_quarantines_malformed_lines(
    spark, ratings, out
):
    counts.rating_histogram(spark, ratings, str(out))
    assert read_text(out / "result") == ["1\t5", "2\t2", "3\t1", "4\t1", "5\t3"]
    assert read_rows(out / "rejected") == [("b.txt", "broken", "field_count", 2)]
    with pytest.raises(FileExistsError):
        counts.rating_histogram(spark, ratings, str(out))


def test_interrupted_job_leaves_no_output_and_can_be_rerun(spark, clean, out):
    with stopped():
        counts.rating_histogram(spark, clean, str(out))
    assert not out.exists()
    assert counts.rating_histogram(spark, clean, str(out), strict=True).count() == 5


def test_breakdown_writes_json_keys(spark, ratings, out):
    counts.rating_breakdown(spark, ratings, str(out))
    assert read_text(out / "result") == [
        '"1"\t5',
        '"2"\t2',
        '"3"\t1',
        '"4"\t1',
        '"5"\t3',
    ]


def test_popularity_is_sorted_numerically_across_part_files(
    spark, as_if_large, tmp_path, out
):
    lines = [*LINES, *["1\t7\t3\t1"] * 100_000, *["1\t8\t3\t1"] * 99_999]
    counts.movie_popularity(spark, write_text(tmp_path / "many.txt", lines), str(out))
    expected = {
        50: "00001",
        40: "00002",
        10: "00003",
        20: "00003",
        30: "00003",
        8: "99999",
        7: "100000",
    }
    assert read_text(out / "result") == [
        f'"{movie}"\t"{count}"' for movie, count in expected.items()
    ]
    assert len(list((out / "result").glob("part-*"))) > 1


def test_worst_movies_report_breaks_ties_by_id(spark, ratings, catalog, out):
    rankings.worst_movies(spark, ratings, catalog, str(out), popular_above=2)
    expected = [
        f"Second Best (1995)\t3\t{4 / 3}",
        f"movie 30\t3\t{4 / 3}",
        f"Café Noir (1994)\t3\t{14 / 3}",
    ]
    assert read_text(out / "report.txt") == expected


def test_worst_movies_table_has_fixed_width_columns(spark, ratings, catalog, out):
    rankings.worst_movies_table(spark, ratings, catalog, str(out), n=2, popular_above=2)
    header, separator, *lines = read_text(out / "report.txt")
    assert (header.split(), set(separator)) == (
        ["ID", "|", "Title", "|", "Rating"],
        {"="},
    )
    assert lines == [
        f"{20:>10}  {'Second Best (1995)':<80} : {4 / 3}",
        f"{30:>10}  {'null':<80} : {4 / 3}",
    ]
    assert json.loads((out / "summary.json").read_text()) == {"n_catalog_movies": 4}


def test_movie_reports_write_aggregates_and_register_view(spark, ratings, out):
    rankings.movie_reports(spark, ratings, str(out), popular_above=2)
    expected = [
        (movie, len(values), sum(values) / len(values))
        for movie, values in RATINGS.items()
    ]
    assert sorted(read_rows(out / "movies")) == expected
    assert sorted(read_rows(out / "popular_movies")) == expected[:3]
    assert json.loads((out / "summary.json").read_text()) == {
        "columns": ["movie_id", "n_ratings", "avg_rating"]
    }
    assert (
        spark.sql("SELECT sum(RATING) FROM movie_ratings WHERE Movie_ID = 10").first()[
            0
        ]
        == 14
    )


@pytest.mark.parametrize(
    "job, takes_catalog",
    [
        (counts.rating_histogram, False),
        (counts.rating_breakdown, False),
        (counts.movie_popularity, False),
        (rankings.movie_reports, False),
        (rankings.worst_movies, True),
        (rankings.worst_movies_table, True),
        (recommend.recommend_popular_movies, True),
        (recommend.recommend_all_movies, True),
    ],
)
def test_strict_mode_fails_on_malformed_line_and_leaves_no_output(
    spark, ratings, catalog, out, job, takes_catalog
):
    run_job = (
        partial(job, spark, ratings, catalog)
        if takes_catalog
        else partial(job, spark, ratings)
    )
    with pytest.raises(RejectedLinesError, match="b.txt: field_count: 'broken'"):
        run_job(str(out), strict=True)
    assert not list(out.parent.iterdir())


def test_strict_mode_fails_when_reported_movie_has_no_title(spark, clean, catalog, out):
    with pytest.raises(MissingTitleError, match="movie 30"):
        rankings.worst_movies(
            spark, clean, catalog, str(out), popular_above=2, strict=True
        )
    with pytest.raises(MissingTitleError, match="movie 30"):
        recommend.recommend_popular_movies(
            spark, clean, catalog, str(out), candidate_above=2, strict=True
        )
    assert not out.exists()


def test_popular_recommendations_rank_only_candidates(spark, ratings, catalog, out):
    ranked_df = recommend.recommend_popular_movies(
        spark, ratings, catalog, str(out), n=2, candidate_above=2
    )
    rows = ranked_df.orderBy("place").collect()
    model = Model.load(spark, str(out / "model"))
    actual = [(0, row.place, row.movie_id, row.prediction) for row in rows]
    assert_top_n_by_dot_product(
        actual,
        {0: collect_vectors(model.users)[0]},
        collect_vectors(model.movies, rated_above=2),
        n=3,
    )
    assert {row.movie_id: row.own_rating for row in rows} == {10: 5, 20: 1, 30: 1}
    assert [row.recommended for row in rows] == [True, True, False]
    titles = [line.split("\t")[0] for line in read_text(out / "report.txt")]
    assert titles == ["Caf Noir (1994)", rows[1].title or "movie 30"]
    assert sorted(read_text(out / "history"))[::2] == [
        "10\tCaf Noir (1994)\t5.0",
        "30\t\t1.0",
        "50\tRarer (1997)\t1.0",
    ]


@pytest.fixture
def shifted(tmp_path) -> str:
    """Write a ratings file in which one line has no rating, so its timestamp is parsed as the rating."""
    valid_lines = [
        f"{user} {movie} {1 + (user + movie // 10) % 5}"
        for user in range(1, 60)
        for movie in RATINGS
    ]
    return write_text(
        tmp_path / "shifted.txt",
        ["0 10 5", "0 20 1", "99\t10\t\t1672531200", *valid_lines],
    )


def test_rejects_line_with_timestamp_parsed_as_rating(spark, shifted, catalog, out):
    ranked_df = recommend.recommend_popular_movies(
        spark, shifted, catalog, str(out), candidate_above=2
    )
    rated_rows = sorted(
        ranked_df.filter("own_rating IS NOT NULL")
        .select("own_rating", "n_ratings", "prediction")
        .collect()
    )
    assert rated_rows == [
        (1, 60, pytest.approx(1, abs=1)),
        (5, 60, pytest.approx(5, abs=1)),
    ]
    assert read_rows(out / "rejected") == [
        ("shifted.txt", "99\t10\t\t1672531200", "out_of_range", 1)
    ]


def test_recommend_all_movies_writes_arrays_and_text_reports(
    spark, ratings, catalog, out
):
    top_n_df = recommend.recommend_all_movies(
        spark, ratings, catalog, str(out), user=1, n=4, n_short=2, candidate_above=2
    )
    rows = top_n_df.orderBy("place").collect()
    model = Model.load(spark, str(out / "model"))
    actual = [(1, row.place, row.movie_id, row.prediction) for row in rows]
    assert_top_n_by_dot_product(
        actual, {1: collect_vectors(model.users)[1]}, collect_vectors(model.movies), n=4
    )
    assert [
        np.dot(row.user_factors, row.movie_factors) for row in rows
    ] == pytest.approx([row[3] for row in actual])
    for length in (4, 2):
        entries = [
            {"movie_id": row.movie_id, "prediction": row.prediction}
            for row in rows[:length]
        ]
        assert read_rows(out / f"top_{length}") == [(1, length, entries)]
        titles = [line.split(" : ")[0] for line in read_text(out / f"top_{length}.txt")]
        assert titles == [row.title or "movie 30" for row in rows[:length]]
    assert sorted(row[:2] for row in read_rows(out / "candidate_scores")) == [
        (1, 10),
        (1, 20),
        (1, 30),
    ]


def test_user_without_ratings_gets_no_recommendations(spark, clean, catalog, out):
    assert (
        recommend.recommend_all_movies(
            spark, clean, catalog, str(out), user=2**40
        ).collect()
        == []
    )
