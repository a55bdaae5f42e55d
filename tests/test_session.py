"""Tests for the shared directory, Spark session configuration and concurrent jobs."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from parcelstar.session import (
    apply_scale_settings,
    map_concurrently,
    new_scratch_path,
    object_store_settings,
    get_shared_dir,
)
from tests.support import settings


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_scratch_path(spark, "report") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_scale_settings_preserve_user_overrides(spark):
    config_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {config_key: "9"}):
        apply_scale_settings(spark)
        assert spark.conf.get(config_key) == "9"


def test_object_store_settings_use_only_supplied_connection_details():
    # The endpoint and credentials are dummy values.
    assert object_store_settings(
        "http://store.test", "name", "word", use_tls=False
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.test",
        "spark.hadoop.fs.s3a.access.key": "name",
        "spark.hadoop.fs.s3a.secret.key": "word",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
