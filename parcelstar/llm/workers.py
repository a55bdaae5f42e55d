"""Run this package's Python code on the executors, in batches of a few megabytes of text."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from parcelstar.executors import ship_library
from parcelstar.functions.columns import as_column

# Intermediate arrays take tens of bytes per byte of text, so this determines worker memory usage.
SLICE_BYTES = 2 * 2**20

Source = TypeVar("Source", bound=Hashable)
Built = TypeVar("Built")

_worker_cache: dict[Hashable, dict[Callable, object]] = {}


def kept_while_used(build: Callable[[Source], Built]) -> Callable[[Source], Built]:
    """Cache `build(source)` on a worker until it runs a task that does not use that source.

    Spark reuses its Python workers for the whole application, so a cache without eviction would
    increase the memory usage of every later job.
    """

    @wraps(build)
    def get_or_build(source: Source) -> Built:
        _evict_other_sources(source)
        source_cache = _worker_cache.setdefault(source, {})
        if build not in source_cache:
            source_cache[build] = build(source)
        return source_cache[build]

    return get_or_build


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def map_texts(
    func: Callable[..., pa.Array | list],
    result_type: str,
    *texts: Column | str,
    uses: Hashable = None,
) -> Column:
    """Apply `func` as an Arrow UDF, passing it one list of UTF-8 texts per input column.

    Each call receives about `SLICE_BYTES` of text, or one longer text. The UDF is marked
    nondeterministic only to stop Spark from duplicating the expensive call into a filter. `uses`
    identifies the source whose `kept_while_used` cache entries `func` needs.
    """
    _prepare_session(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _evict_other_sources(uses)
        for batch in batches:
            columns = batch.flatten()
            sizes = sum(
                pc.binary_length(column).to_numpy().astype(np.int64)
                for column in columns
            )
            starts = np.flatnonzero(
                np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
            )
            for start, end in pairwise([*starts, len(sizes)]):
                values = func(*(column[start:end].to_pylist() for column in columns))
                is_arrow = isinstance(values, pa.Array)
                yield (
                    values.cast(arrow_type)
                    if is_arrow
                    else pa.array(values, arrow_type)
                )
        pa.default_memory_pool().release_unused()

    return arrow_udf(run, data_type).asNondeterministic()(struct(*map(utf8, texts)))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields one sequence per column of `schema_ddl`."""
    _prepare_session(df.sparkSession)
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _evict_other_sources(None)
        for values in func(batches):
            yield pa.record_batch(list(values), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _evict_other_sources(source: Hashable) -> None:
    if unused_sources := _worker_cache.keys() - {source}:
        for unused_source in unused_sources:
            _worker_cache.pop(unused_source, None)
        gc.collect()  # Caches of bound methods create reference cycles.


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured."""
    ship_library(spark.sparkContext)
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(batch_bytes_key, None) is None:
        spark.conf.set(batch_bytes_key, 2 * SLICE_BYTES)
