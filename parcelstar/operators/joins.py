"""Helpers for joining a large, possibly skewed table to one that is usually small.

A join side is broadcast only after its size has been measured; large sides use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)

from parcelstar.session import materialize_to_parquet

# Size limit for broadcasting join keys, including a fixed per-key overhead.
MAX_BROADCAST_BYTES = 64 * 2**20
KEY_OVERHEAD_BYTES = 32

# A shuffle partition is skewed if it exceeds both this multiple of the mean and the row minimum.
CROWDING_FACTOR = 1.5
MIN_CROWDED_ROWS = 10_000


def materialize_for_join(summary_df: DataFrame) -> DataFrame:
    """Write an aggregate to the shared directory so Spark can plan a join using its actual size.

    Below the session's broadcast threshold, the other side is not shuffled at all. Above it, both
    sides come directly from a shuffle, which lets Spark split skewed partitions. Joining the
    unmaterialized aggregate would shuffle the other side either way and leave hot keys unsplit.
    """
    return materialize_to_parquet(summary_df, "summary")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left, inner, semi or anti join using null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `lookup_df` on the string column `key`.

    If the lookup keys are small enough to broadcast, unmatched rows are dropped as they are read.
    Otherwise both sides are shuffled.
    """
    keys_df = lookup_df.select(key)
    size_bytes = zeroifnull(F.sum(octet_length(key) + KEY_OVERHEAD_BYTES))
    can_broadcast = keys_df.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES
    return rows.join(broadcast(keys_df) if can_broadcast else keys_df, key, "semi")


def in_skewed_partition(rows: DataFrame, key: str) -> Column:
    """Return a predicate for whether `key` hashes to a skewed shuffle partition of `rows`.

    This scans the key column and collects one count per partition. Null keys are not counted.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash(key), lit(num_partitions))
    counts = dict(rows.filter(isnotnull(key)).groupBy(partition_id).count().collect())
    skew_threshold = max(
        CROWDING_FACTOR * sum(counts.values()) / num_partitions, MIN_CROWDED_ROWS
    )
    skewed_partitions = sorted(
        index for index, count in counts.items() if count > skew_threshold
    )
    return partition_id.isin(skewed_partitions) if skewed_partitions else lit(False)
