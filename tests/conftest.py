"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from reelmark import Dataset, local_session
from reelmark.operators import skew
from reelmark.operators.ratings import valid_ratings
from reelmark.recommender.model import Model
from reelmark.recommender.training import train
from tests import awkward_data
from tests.tables import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data sets sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample(spark) -> Dataset:
    """Return the smallest realistic dataset."""
    return Dataset(spark, get_sample_data_path("sf0.001"))


@pytest.fixture(scope="session")
def larger_sample(spark) -> Dataset:
    """Return a dataset with enough users and movies for approximate and exact results to differ."""
    return Dataset(spark, get_sample_data_path("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    """Create a small edge-case dataset with ties, nulls, extreme IDs and malformed lines."""
    return write_dataset(
        spark, tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """Create a dataset with empty tables."""
    return write_dataset(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model_path(awkward, tmp_path_factory) -> str:
    """Train a model on the edge-case dataset and return its path."""
    path = str(tmp_path_factory.mktemp("trained") / "model")
    train(valid_ratings(awkward.ratings), path)
    return path


@pytest.fixture(scope="session")
def model(spark, model_path) -> Model:
    return Model.load(spark, model_path)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by lowering the hot-key threshold and disabling broadcast joins."""
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 12)
    monkeypatch.setattr(skew, "MAX_BROADCAST_VALUES", -1)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture
def dataset_of(spark, tmp_path_factory):
    """Return a factory that builds a dataset from row lists keyed by table name."""
    return lambda **tables: write_dataset(
        spark, tmp_path_factory.mktemp("data"), **tables
    )
