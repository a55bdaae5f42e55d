"""Split a corpus into shards of equal byte size, clustering documents by metadata."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, TimestampType

from parcelstar.llm.kd_tree import COORDINATE_BITS, TIE_BITS, KdTree
from parcelstar.llm.keys import digest, unique_column_name, with_group_totals
from parcelstar.llm.workers import utf8
from parcelstar.operators.ranges import RangeBoundaries
from parcelstar.session import materialize_to_parquet

# Duplicate texts share a shard unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.02
# Number of low bits of the tiebreaker used to distinguish duplicate rows.
COPY_BITS = 12


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *extra_cols: Column,
    shards: int | None = None,
    target_bytes: int = 2**30,
) -> DataFrame:
    """Assign each row to a shard.

    Returns `doc_id`, `size`, `extra_cols`, `shard` and `slot` (the row's position within its shard,
    ordered by id). A row's size is the UTF-8 byte length of its text plus 1.

    Shards are the leaves of a k-d tree over `dimensions`, split until they reach `target_bytes` or,
    if `shards` is given, until there are that many. Each split is off by at most half a document or
    half a small group of duplicates, so small inputs may leave some shards empty.

    Numeric and timestamp dimensions are min-max scaled, other types are hashed, and nulls sort
    first. Duplicate texts (treating null as empty) go to the shard of the first one in that order.
    Large groups of duplicate texts or rows are spread across shards instead.
    """
    if not dimensions:
        raise ValueError("Sharding needs at least one dimension")
    sizes_df = docs.select(
        "doc_id",
        (octet_length(utf8("text")).cast("long") + 1).alias("size"),
        xxhash64(utf8("text")).alias("group"),
        monotonically_increasing_id().alias("row"),
        array(*(_as_number(docs, name) for name in dimensions)).alias("values"),
        struct("doc_id", *extra_cols).alias("carried"),
    )
    sizes_df = materialize_to_parquet(sizes_df, "sizes")
    values = [col("values")[axis] for axis in range(len(dimensions))]
    row_count, total_bytes, min_values, max_values = sizes_df.agg(
        count("*"),
        zeroifnull(F.sum("size")),
        *(
            array(*(zeroifnull(agg_fn(value)) for value in values))
            for agg_fn in (F.min, F.max)
        ),
    ).first()
    shards = max(ceil(total_bytes / target_bytes), 1) if shards is None else shards

    points_df = _build_points(
        sizes_df, min_values, max_values, MAX_GROUP_SHARE * total_bytes / max(shards, 1)
    )
    points_df = materialize_to_parquet(points_df, "points")
    assigned_df = KdTree.fit(points_df, len(dimensions), shards).place(points_df)
    extra_names = points_df.schema["carried"].dataType.names[1:]
    return _with_slots(assigned_df, row_count).select(
        "doc_id",
        "size",
        *(col("carried")[name].alias(name) for name in extra_names),
        col("node").alias("shard"),
        "slot",
    )


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], target_bytes: int = 2**30
) -> None:
    """Write one Parquet file per shard from `assign_shards`, sorted by slot.

    The output is partitioned as `<path>/shard=<number>`. If `docs` already has a `shard` column,
    the partition column name is prefixed with "x" until it is unique.
    """
    digest_col = unique_column_name(docs, "content")
    keyed_df = docs.withColumn(digest_col, digest(to_json(struct("*"))))
    shard_col = "shard"
    slot_col = unique_column_name(keyed_df, "slot")
    while shard_col in map(str.lower, docs.columns):
        shard_col = f"x{shard_col}"
    shards_df = assign_shards(
        keyed_df, dimensions, col(digest_col), target_bytes=target_bytes
    )
    shards_df = shards_df.select(
        digest_col, col("shard").alias(shard_col), col("slot").alias(slot_col)
    )
    joined_df = shards_df.join(keyed_df.dropDuplicates([digest_col]), digest_col)
    sorted_df = joined_df.repartition(shard_col).sortWithinPartitions(
        shard_col, slot_col
    )
    sorted_df.drop(digest_col, slot_col).write.parquet(path, partitionBy=shard_col)


def _as_number(docs: DataFrame, col_name: str) -> Column:
    value = col(col_name)
    if isinstance(docs.schema[col_name].dataType, (NumericType, TimestampType)):
        return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    return when(value.isNotNull(), F.hash(value).cast("double"))


def _build_points(
    df: DataFrame,
    min_values: list[float],
    max_values: list[float],
    max_group_bytes: float,
) -> DataFrame:
    group_totals_df = with_group_totals(
        df, "group", ["row"], group_size=(F.sum, "size"), group_values=(F.min, "values")
    )
    is_small_group = col("group_size") <= max_group_bytes
    values = when(is_small_group, col("group_values")).otherwise(col("values"))
    scale = 2**COORDINATE_BITS - 2
    coordinates = [
        zeroifnull(1 + floor((values[axis] - low) / (high - low or 1) * scale))
        for axis, (low, high) in enumerate(zip(min_values, max_values))
    ]
    row_hash = shiftleft(xxhash64("doc_id", "group"), COPY_BITS).bitwiseOR(
        pmod(xxhash64("row"), lit(2**COPY_BITS))
    )
    tiebreaker = pmod(
        when(is_small_group, col("group")).otherwise(row_hash), lit(2**TIE_BITS)
    )
    return group_totals_df.select(
        "doc_id",
        "size",
        "group",
        "row",
        "carried",
        array(*coordinates).alias("coordinates"),
        tiebreaker.alias("tie"),
    )


def _with_slots(df: DataFrame, row_count: int) -> DataFrame:
    """Add `slot`, a zero-based row number per node, computed by range as nodes can be too large."""
    sort_key = struct("node", "doc_id", "group", "row")
    ranged_df = df.withColumn(
        "range", RangeBoundaries.sampled(df, sort_key, row_count).number_of(sort_key)
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("node").orderBy("range")
    ) - col("count")
    counts_df = ranged_df.groupBy("node", "range").count()
    offsets_df = counts_df.select("node", "range", range_offset.alias("offset"))
    row_number = F.row_number().over(
        Window.partitionBy("node", "range").orderBy(sort_key)
    )
    # Safe to broadcast: nodes and ranges are both capped and split the same sort order, so there
    # are few (node, range) pairs.
    joined_df = ranged_df.join(broadcast(offsets_df), ["node", "range"])
    return joined_df.withColumn("slot", col("offset") + row_number - 1)
