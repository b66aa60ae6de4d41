"""Tests for the command-line interface."""

import pytest

from reelmark.cli import COMMANDS, main
from reelmark.plans.registry import get_named_queries
from reelmark.recommender.model import Model, ALSSettings
from reelmark.streaming import totals
from tests.brute_force import assert_top_n_by_dot_product, collect_vectors
from tests.tables import read_rows, read_text, write_text


@pytest.mark.parametrize("command", COMMANDS)
def test_missing_arguments_print_usage(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command])
    assert exc_info.value.code == 2 and capsys.readouterr().err.startswith(
        f"usage: reelmark {command}"
    )


def test_queries_command_lists_named_queries(capsys):
    assert main(["queries"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_named_queries())


def test_job_reports_strict_mode_and_existing_output_errors(spark, tmp_path, capsys):
    ratings_path = write_text(tmp_path / "r.txt", ["1\t2\t3\t4", "damaged on purpose"])
    output_path = str(tmp_path / "out")
    assert main(["histogram", ratings_path, output_path, "--strict"]) == 1
    assert main(["histogram", ratings_path, output_path]) == 0
    assert main(["histogram", ratings_path, output_path]) == 1
    assert read_text(tmp_path / "out" / "result") == ["3\t1"]
    strict_error, exists_error = capsys.readouterr().err.splitlines()
    assert "field_count" in strict_error and "exists already" in exists_error


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    assert main(["histogram", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert "does not exist" in message and not list(tmp_path.iterdir())


def test_query_command_writes_output(awkward, tmp_path):
    assert (
        main(
            [
                "query",
                "worst_rated_popular_movies",
                awkward.folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert sorted(row[0] for row in read_rows(tmp_path / "out")) == list(range(1, 11))


def test_publish_loads_trained_model_from_path(spark, awkward, tmp_path, capsys):
    model_path = str(tmp_path / "model")
    assert (
        main(
            [
                "train",
                awkward.folder,
                model_path,
                "--rank",
                "2",
                "--iterations",
                "1",
                "--implicit",
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert Model.load(spark, model_path).settings == ALSSettings(
        rank=2, iterations=1, implicit=True
    )
    assert (
        main(
            ["publish", awkward.folder, model_path, str(tmp_path / "lists"), "--n", "1"]
        )
        == 0
    )
    assert "prediction" in capsys.readouterr().out


def test_saved_model_serves_requests_without_ratings(
    model, model_path, tmp_path, capsys
):
    catalog_path = write_text(tmp_path / "catalog.txt", ["7|Seventh (1997)"])
    requests_path = write_text(
        tmp_path / "requests.txt", ["1", "1", "424242", "", "2\t7", "2 7", "2 424242"]
    )
    assert (
        main(
            [
                "ask",
                model_path,
                requests_path,
                str(tmp_path / "out"),
                "--catalog-path",
                catalog_path,
                "--n",
                "3",
            ]
        )
        == 0
    )
    user_vectors = collect_vectors(model.users)
    movie_vectors = collect_vectors(model.movies)
    ((_, *pair, _, title, prediction, _, _),) = read_rows(
        tmp_path / "out" / "pair_scores"
    )
    assert (pair, title, prediction) == (
        [2, 7],
        "Seventh (1997)",
        pytest.approx(user_vectors[2] @ movie_vectors[7]),
    )
    recommendations = [
        (row[1], row[3], row[2], row[5])
        for row in read_rows(tmp_path / "out" / "lists")
    ]
    assert_top_n_by_dot_product(
        recommendations, {1: user_vectors[1]}, movie_vectors, n=3
    )

    assert (
        main(
            [
                "ask",
                model_path,
                write_text(tmp_path / "bad.txt", ["1 x"]),
                str(tmp_path / "none"),
            ]
        )
        == 1
    )
    assert "not a request" in capsys.readouterr().err


def test_stream_once_processes_available_files_and_exits(spark, tmp_path):
    write_text(tmp_path / "landing" / "r.txt", ["1\t2\t3\t4"])
    assert (
        main(
            [
                "stream-histogram",
                str(tmp_path / "landing"),
                str(tmp_path / "out"),
                "--once",
            ]
        )
        == 0
    )
    assert totals.read_histogram(spark, str(tmp_path / "out")).collect() == [
        (3, 1, 1.0)
    ]
