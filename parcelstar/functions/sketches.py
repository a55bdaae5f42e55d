"""Sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2**14 registers take at most 16 kB and give a standard error of about 0.8%.
SKETCH_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch doesn't support doubles and ignores empty strings.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), SKETCH_BITS)
