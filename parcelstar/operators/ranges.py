"""Range partitioning: split a sort key into balanced ranges to parallelize ordered operations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

ROWS_PER_RANGE = 1_000_000
MIN_RANGES = 63
MAX_RANGES = 16_383
SAMPLES_PER_RANGE = 8


def struct_array(json_strings: Iterable[str], struct_type: DataType) -> Column:
    """Build a constant array of structs from collected `to_json` strings."""
    return from_json(lit(f"[{','.join(json_strings)}]"), ArrayType(struct_type))


@dataclass(frozen=True)
class RangeBoundaries:
    """Ascending boundaries over a struct sort key. Boundary `n` is the exclusive end of range `n`.

    Unlike with `repartitionByRange`, the boundaries are literals in the query plan, so a row maps
    to the same range in every pass and on every task retry. The sample used to choose them affects
    only load balancing, never the results.
    """

    boundaries: Column
    boundary_count: int

    @classmethod
    def sampled(cls, df: DataFrame, key: Column, row_count: int) -> RangeBoundaries:
        """Sample range boundaries for a DataFrame of about `row_count` rows.

        The fields of `key` must be numeric, string or boolean.
        """
        num_ranges = min(max(row_count // ROWS_PER_RANGE, MIN_RANGES), MAX_RANGES)
        fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1))
        keys_df = df.select(key.alias("key"))
        sorted_keys = transform(
            sort_array(collect_list("key")), lambda key: to_json(key)
        )
        sample = keys_df.sample(fraction, seed=0).agg(sorted_keys).collect()[0][0]
        boundary_keys = sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        return cls(
            struct_array(boundary_keys, keys_df.schema["key"].dataType),
            len(boundary_keys),
        )

    def boundary(self, index: Column) -> Column:
        """Return the boundary at `index`, or null if the index is out of bounds."""
        return get(self.boundaries, index)

    def holds(self, index: int, key: Column) -> Column:
        """Check whether `key` is in range `index`. This is cheaper than computing `number_of`."""
        start = self.boundary(lit(index - 1))
        end = self.boundary(lit(index))
        return (start.isNull() | (start <= key)) & (end.isNull() | (key < end))

    def number_of(self, key: Column) -> Column:
        """Find the index of the range containing `key` using binary search."""
        strides = [2**bit for bit in reversed(range(self.boundary_count.bit_length()))]

        def advance_index(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(self.boundary(next_index - 1) <= key, next_index).otherwise(
                index
            )

        return aggregate(lit(strides).cast("array<int>"), lit(0), advance_index)
