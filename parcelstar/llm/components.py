"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from parcelstar.llm.keys import with_group_totals
from parcelstar.session import materialize_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots have no row of their own. The edge count never grows, even long chains converge in a few
    iterations, and the edges of high-degree nodes are distributed across all tasks.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    while True:
        edges = materialize_to_parquet(
            edges.filter(col("node") != col("root")).distinct(), "links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(src: str, dst: str):
        return struct(col(src).alias("node"), col(dst).alias("neighbour"))

    return edges.select(
        inline(array(make_edge("node", "root"), make_edge("root", "node")))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_totals(
        _symmetrize_edges(edges), "node", ["neighbour"], least=(F.min, "neighbour")
    )
    return with_min.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("node"), least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_totals(edges, "node", ["root"], least=(F.min, "root"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min.select(src.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        count("*").alias("links"), F.min("neighbour").alias("least")
    )
    return (
        node_stats.filter((col("least") < col("node")) & (col("links") > 1)).count()
        == 0
    )
