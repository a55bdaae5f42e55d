"""A k-d tree over weighted points, split at exact weighted medians computed in Spark.

Each point has a weight (`size`), integer `coordinates` and a tiebreaker (`tie`) that orders points
with equal coordinates, so even a heavily skewed value can be split. A node's ID is the index of its
first leaf. All nodes in a level are split together in a few histogram aggregation passes. The
points are never shuffled, and each pass collects only one row per node to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    inline,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from parcelstar.operators.relational import create_small_dataframe

COORDINATE_BITS = 22
TIE_BITS = 40
HISTOGRAM_BITS = 10
MAX_LEAVES = 2**20


class Split(NamedTuple):
    """A split that moves points from `node` to `upper` if their `axis` position exceeds `median`."""

    node: int
    axis: int
    median: int
    upper: int


class _MedianSearch(NamedTuple):
    """Search state for a node whose median is at cumulative weight `wanted` in [`low`, `high`]."""

    node: int
    axis: int
    wanted: float
    low: int = 0
    high: int = 2 ** (COORDINATE_BITS + TIE_BITS) - 1


@dataclass
class KdTree:
    """A k-d tree stored as a list of splits per level, starting at the root."""

    levels: list[list[Split]] = field(default_factory=list)

    @classmethod
    def fit(cls, points: DataFrame, axes: int, leaves: int) -> KdTree:
        """Build a tree with equal-weight leaves by splitting each node along its widest axis.

        Ties go to the first axis. A node with an odd leaf count divides its weight in proportion to
        the number of leaves on each side.
        """
        if not 1 <= leaves <= MAX_LEAVES:
            raise ValueError(
                f"A tree has from 1 to {MAX_LEAVES:,} leaves, not {leaves:,}"
            )
        coordinates = [col("coordinates")[axis] for axis in range(axes)]
        widths = array(*(F.max(value) - F.min(value) for value in coordinates))
        tree, leaf_counts = cls(), {0: leaves}
        while any(count > 1 for count in leaf_counts.values()):
            assigned_points = tree.place(points)
            node_stats = (
                assigned_points.groupBy("node").agg(F.sum("size"), widths).collect()
            )
            searches = [
                _MedianSearch(
                    node, extents.index(max(extents)), weight * (count // 2) / count
                )
                for node, weight, extents in node_stats
                if (count := leaf_counts.get(node, 1)) > 1
            ]
            splits = [
                Split(node, axis, median, node + leaf_counts[node] // 2)
                for node, axis, median in _weighted_medians(assigned_points, searches)
            ]
            tree.levels.append(sorted(splits))
            lower_counts = {split.node: split.upper - split.node for split in splits}
            upper_counts = {
                split.upper: leaf_counts[split.node] - lower_counts[split.node]
                for split in splits
            }
            leaf_counts = lower_counts | upper_counts
        return tree

    def place(self, points: DataFrame) -> DataFrame:
        """Add a `node` column with each point's node at the deepest level of the tree."""
        assigned_points = points.withColumn("node", lit(0))
        schema = "node int, axis int, median long, upper int"
        for splits in self.levels:
            splits_df = broadcast(
                create_small_dataframe(points.sparkSession, splits, schema)
            )
            node = when(_axis_position() > col("median"), col("upper")).otherwise(
                col("node")
            )
            assigned_points = assigned_points.join(splits_df, "node", "left").select(
                *points.columns, node.alias("node")
            )
        return assigned_points


def _axis_position() -> Column:
    return shiftleft(get("coordinates", "axis"), TIE_BITS) + col("tie")


def _weighted_medians(
    assigned_points: DataFrame, searches: list[_MedianSearch]
) -> list[tuple[int, int, int]]:
    """Return (node, axis, median) tuples, narrowing each range to one histogram bin per pass."""
    medians = []
    while searches:
        next_searches = []
        for node, axis, target_weight, low, high, weight in _median_bins(
            assigned_points, searches
        ).collect():
            if low < high:
                next_searches.append(
                    _MedianSearch(node, axis, target_weight, low, high)
                )
            else:
                # Assign the median point to the side where most of its weight falls.
                medians.append(
                    (node, axis, low if target_weight >= weight / 2 else low - 1)
                )
        searches = next_searches
    return medians


def _median_bins(
    assigned_points: DataFrame, searches: list[_MedianSearch]
) -> DataFrame:
    rows = [
        (*s, max((s.high - s.low).bit_length() - HISTOGRAM_BITS, 0)) for s in searches
    ]
    schema = "node int, axis int, wanted double, low long, high long, shift int"
    ranges = broadcast(
        create_small_dataframe(assigned_points.sparkSession, rows, schema)
    )
    bin_index = call_function("shiftright", _axis_position() - col("low"), col("shift"))
    bins = (
        assigned_points.join(ranges, "node")
        .filter(_axis_position().between(col("low"), col("high")))
        .groupBy("node", "axis", "wanted", bin_index.alias("number"))
        .agg(
            F.min(_axis_position()).alias("low"),
            F.max(_axis_position()).alias("high"),
            F.sum("size").alias("weight"),
        )
    )

    def advance_bin(current_bin: Column, next_bin: Column) -> Column:
        adjusted_bin = next_bin.withField(
            "wanted", current_bin["wanted"] - current_bin["weight"]
        )
        return when(
            current_bin["wanted"] > current_bin["weight"], adjusted_bin
        ).otherwise(current_bin)

    histogram = sort_array(collect_list(struct("wanted", "low", "high", "weight")))
    histograms = bins.groupBy("node", "axis").agg(histogram.alias("bins"))
    median_bin = aggregate(
        F.slice("bins", 2, size("bins")), col("bins")[0], advance_bin
    )
    return histograms.select("node", "axis", inline(array(median_bin)))
