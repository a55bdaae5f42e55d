"""Shared fixtures for the Spark session, source tables and trained model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from parcelstar.ml.features import TrainingData
from parcelstar.ml.models import ModelStore
from parcelstar.ml.training import train_and_publish
from parcelstar.session import build_session
from parcelstar.warehouse.marts import open_marts
from tests.marketplace import generate_edge_case_tables
from tests.support import sample_dir, write_tables


class TrainingResult(NamedTuple):
    store: ModelStore
    report: DataFrame


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    """Write a small marketplace dataset full of data quality issues and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of a sample dataset with enough orders to train models."""
    return sample_dir("sf0.01")


@pytest.fixture(params=["odd_dir", "sample"])
def any_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def training_data(spark, sample) -> TrainingData:
    return TrainingData.from_marts(open_marts(spark, sample))


@pytest.fixture(scope="session")
def trained(spark, training_data, tmp_path_factory) -> TrainingResult:
    """Run training once with the default settings."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("trained")))
    return TrainingResult(store, train_and_publish(training_data, store))


@pytest.fixture
def lost_caches(spark, monkeypatch) -> None:
    """Simulate executor loss by making `persist` a no-op, forcing recomputation on every use."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
