"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Plan fragments repeat across jobs and micro-batches, so a larger codegen cache pays off.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SCALE_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Without this, a cached result keeps every shuffle partition and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Tables are partitioned by month, and listing a few dozen directories doesn't need a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Streaming state covers every order seen so far, so it must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session, with `settings` overriding the defaults."""
    builder = SparkSession.builder.appName("parcelstar")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_scale_settings(spark)
    return spark


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply `SCALE_SETTINGS` without overriding values already set on the session."""
    for name, value in SCALE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def object_store_settings(
    endpoint: str,
    access_key: str,
    secret_key: str,
    *,
    region: str | None = None,
    path_style: bool = True,
    use_tls: bool = True,
) -> dict[str, str]:
    """Return `build_session` settings for accessing `s3a://` paths in an S3-compatible store."""
    options = {
        "endpoint": endpoint,
        "endpoint.region": region,
        "access.key": access_key,
        "secret.key": secret_key,
        "path.style.access": str(path_style).lower(),
        "connection.ssl.enabled": str(use_tls).lower(),
    }
    return {
        f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items() if value
    }


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="parcelstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path to write to, then register it for deletion on application exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    yield scratch_dir
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` as Parquet to a new scratch directory and read them back.

    The data survives executor loss, so upstream shuffle files are cleaned up immediately, and Spark
    plans downstream joins using its actual size. The directory is created for this call only and
    is deleted on application exit.
    """
    spark = rows.sparkSession
    with (
        scratch_folder(spark, purpose) as scratch_dir,
        unless_set(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        rows.write.parquet(scratch_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set the Spark config `name` to `value`, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block.

    Lost cache blocks are recomputed. The cache is populated eagerly so that Spark knows its size
    and can use a broadcast join if it is small enough.
    """
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 10,
) -> list[Result]:
    """Apply `func` to each item in a thread pool so that small Spark jobs run concurrently.

    Results are returned in input order. Exceptions propagate once the running jobs have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
