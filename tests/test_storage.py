"""Tests for output publishing, commit stores and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmark.session import run_concurrently
from reelmark.storage import scratch
from reelmark.storage.commits import KeyedTable, CommitStore
from reelmark.storage.files import publishing, read_text_file, write_text_file
from tests.stops import stopped
from tests.tables import create_dataframe


def test_output_is_published_atomically(spark, tmp_path):
    with publishing(spark, str(tmp_path / "out")) as staging_dir:
        write_text_file(spark, f"{staging_dir}/note.txt", "dôné")
        assert not (tmp_path / "out").exists()
    assert read_text_file(spark, str(tmp_path / "out" / "note.txt")) == "dôné"


def test_failed_job_cleans_up_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        write_text_file(spark, f"{staging_dir}/note.txt", "half")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_existing_output_directory_is_rejected_and_unmodified(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path)):
        pytest.fail("the job must not start")
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_keyed_table_applies_upserts_across_snapshots_and_ignores_interrupted_commits(
    spark, tmp_path
):
    store = CommitStore(spark, str(tmp_path / "store"))
    table = KeyedTable(store, "values", "id INT, value INT", ("id",), snapshot_every=2)
    assert table.read().collect() == []

    def upsert(label: str, changes: dict) -> None:
        with store.commit(label) as commit:
            table.upsert(create_dataframe(spark, table.schema, changes.items()), commit)

    expected = {}
    for batch_no, changes in enumerate(
        [{1: 0, 2: 0}, {2: 1, 3: 1}, {1: None}, {3: 3}, {}, {2: 5}]
    ):
        upsert(f"batch-{batch_no}", changes)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())

    with stopped():
        upsert("lost", {1: 99})
    assert store.labels() == {f"batch-{batch_no}" for batch_no in range(6)}
    assert sorted(
        table.lookup(spark.sql("VALUES (1), (2), (2), (9) AS wanted(id)")).collect()
    ) == [(1, None), (2, 5)]


def test_repeated_upserts_have_bounded_read_amplification_and_clean_up_scratch_tables(
    spark, tmp_path
):
    store = CommitStore(spark, str(tmp_path / "store"))
    table = KeyedTable(store, "totals", "id BIGINT, n BIGINT", ("id",))
    scratch_dir = Path(scratch.scratch_path(spark, "unused")).parent
    initial_paths = set(scratch_dir.iterdir())
    input_dir_counts = []
    for batch_no in range(40):
        with store.commit(f"batch-{batch_no}") as commit:
            updated_totals = table.added(
                scratch.materialize(spark.sql(f"SELECT {batch_no % 4}L AS id, 1L AS n"))
            )
            input_dir_counts.append(
                len(
                    {
                        file.rsplit("/", 1)[0]
                        for file in updated_totals.inputFiles()
                        if "/store/" in file
                    }
                )
            )
            table.upsert(updated_totals, commit)
    assert sorted(table.read().collect()) == [(key, 10) for key in range(4)]
    assert (
        max(input_dir_counts) == table.snapshot_every
        and set(scratch_dir.iterdir()) == initial_paths
    )


def test_materialize_result_deletes_intermediate_tables(spark):
    intermediates = []

    def compute():
        intermediates.extend(
            run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        )
        return intermediates[0].filter("id > 0")

    result = scratch.materialize_result(spark, compute)
    assert (
        result.count() == 2
        and not Path(urlparse(intermediates[0].inputFiles()[0]).path).exists()
    )


def test_iteration_checkpoint_keeps_only_latest_table(spark):
    checkpoint = scratch.IterationCheckpoint()
    first = checkpoint.replace(spark.range(3))
    first_file = Path(urlparse(first.inputFiles()[0]).path)
    second, metrics = checkpoint.replace_measured(first.filter("id > 0"))
    assert (second.count(), metrics["n_rows"], first_file.exists()) == (2, 2, False)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_directory():
    assert (
        scratch.get_scratch_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_cluster_session({}))
