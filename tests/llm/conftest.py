"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from parcelstar.llm import bloom
from tests.llm.corpora import documents, odd_rows
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing to mimic terabyte-scale plans."""
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        yield


@pytest.fixture(params=["roomy", "overfull"])
def any_filter_size(request, monkeypatch):
    """Also run a test with saturated Bloom filters, to mimic high false positive rates at scale."""
    if request.param == "overfull":
        monkeypatch.setattr(bloom, "MAX_TABLE_WORDS", 2)
        monkeypatch.setattr(bloom, "PROBES", 1)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, odd_rows())


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
