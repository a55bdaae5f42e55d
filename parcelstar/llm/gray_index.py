"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

When sorted by Gray rank, adjacent fingerprints share most of their leading bits (Tang et al.,
2015). Each node covers a contiguous range and stores a `mask` of the bits common to its members and
the `pattern` of those bits. A parent stores the bits common to its children. Comparing two nodes'
patterns within both masks gives a lower bound on their Hamming distance. The bound tightens at each
level down, and a node pair is pruned with its subtrees as soon as it exceeds the threshold.

To prune early, the bits are split into d + 1 blocks for a maximum distance of d, and one tree is
built per block over the fingerprints rotated to start at that block. For any d differing bits, some
rotation has fewer than j of them in its first j blocks for every j, so each tree can enforce that
tighter limit without missing a match.

Spark sorts the fingerprints and descends the trees with joins to find candidate pairs of pages,
which are nodes whose size is bounded regardless of fingerprint density. Tasks then continue the
search locally within each pair of pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, groupby, islice
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    floor,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from parcelstar.functions.columns import nested_literal
from parcelstar.llm.workers import map_partitions
from parcelstar.session import materialize_to_parquet

PAGE_SIZE = 32_768
FAN_OUT = 32
# Maximum number of node pairs a task keeps in memory per tree level.
PAIRS_PER_BATCH = 2**16

Level = tuple[np.ndarray, np.ndarray]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`one`, `other`) for a `fingerprint` column of distinct longs.

    The edges have the same connected components as the graph of all pairs within `max_distance`
    bits. Each pair of pages emits only a spanning forest, so dense clusters do not emit every pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    pages = materialize_to_parquet(
        _build_pages(fingerprints, max_distance, page_size), "gray-pages"
    )
    max_partition_id, max_page_index = pages.agg(F.max("part"), F.max("place")).first()
    pages_per_partition = (max_page_index or 0) + 1
    pages = pages.withColumn("number", col("part") * pages_per_partition + col("place"))
    pairs = _find_candidate_node_pairs(
        pages, ((max_partition_id or 0) + 1) * pages_per_partition, max_distance
    )
    search = partial(_search_pages, max_distance=max_distance)
    return map_partitions(
        _join_node_pairs(pairs, pages, "codes"), search, "one long, other long"
    )


def _block_starts(max_distance: int) -> list[int]:
    return [64 * block // (max_distance + 1) for block in range(max_distance + 1)]


def _leading_masks(max_distance: int) -> np.ndarray:
    """Return prefix masks, where `[tree, k]` selects the leading bits in which at most k may differ."""
    starts = _block_starts(max_distance)
    widths = [sorted((end - start) % 64 or 64 for end in starts) for start in starts]
    return np.array(
        [[-1 << (64 - width) for width in tree_widths] for tree_widths in widths],
        np.int64,
    )


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    rotations = [
        shiftleft("fingerprint", start).bitwiseOR(
            shiftrightunsigned("fingerprint", -start % 64)
        )
        for start in _block_starts(max_distance)
    ]
    codes = fingerprints.select(posexplode(array(*rotations)).alias("tree", "code"))
    ranked_df = codes.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        ranked_df = ranked_df.withColumn("rank", prefix_xor)
    # Sorting signed ranks starts midway through the Gray order, which is safe because it is cyclic.
    sorted_df = ranked_df.repartitionByRange("tree", "rank").sortWithinPartitions(
        "tree", "rank"
    )
    return map_partitions(
        sorted_df.select("tree", "code"),
        partial(_split_into_pages, page_size=page_size),
        "tree int, part long, place long, mask long, pattern long, codes binary",
    )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    page_counter = count()
    rows = (
        row for batch in batches for row in zip(*(c.to_numpy().tolist() for c in batch))
    )
    for tree, tree_rows in groupby(rows, itemgetter(0)):
        while page := [code for _, code in islice(tree_rows, page_size)]:
            codes = np.array(page, "<i8")
            mask = ~np.bitwise_or.reduce(codes ^ codes[0])
            yield [tree], [partition_id], [next(page_counter)], [mask], [
                codes[0] & mask
            ], [codes.tobytes()]


def _find_candidate_node_pairs(
    nodes: DataFrame, node_id_limit: int, max_distance: int
) -> DataFrame:
    """Return the unpruned pairs (`tree`, `left`, `right`) of nodes numbered below `node_id_limit`."""
    zero_bits = col("mask").bitwiseXOR(col("pattern"))
    parents = (
        nodes.select(
            "tree", "mask", "pattern", struct("number", "mask", "pattern").alias("node")
        )
        .groupBy("tree", floor(col("node.number") / FAN_OUT).alias("number"))
        .agg(
            bit_and("pattern").bitwiseOR(bit_and(zero_bits)).alias("mask"),
            bit_and("pattern").alias("pattern"),
            collect_list("node").alias("children"),
        )
    )
    if node_id_limit <= FAN_OUT:
        sides = (col("children").alias(side) for side in ("left", "right"))
        parent_pairs = parents.select("tree", *sides)
    else:
        parent_id_pairs = _find_candidate_node_pairs(
            parents, -(-node_id_limit // FAN_OUT), max_distance
        )
        parent_pairs = _join_node_pairs(parent_id_pairs, parents, "children")
    child = col("child")
    candidates = F.filter(
        "others", lambda other: _is_candidate_pair(child, other, max_distance)
    )
    children = parent_pairs.select("tree", explode("left"), "right").toDF(
        "tree", "child", "others"
    )
    return children.select(
        "tree",
        child["number"].alias("left"),
        explode(candidates["number"]).alias("right"),
    )


def _is_candidate_pair(left: Column, right: Column, max_distance: int) -> Column:
    shared_mask = left["mask"].bitwiseAND(right["mask"])
    diff_bits = left["pattern"].bitwiseXOR(right["pattern"]).bitwiseAND(shared_mask)
    prefix_masks = nested_literal(
        _leading_masks(max_distance).tolist(), "array<array<long>>"
    )[col("tree")]
    conditions = (
        bit_count(diff_bits.bitwiseAND(prefix_masks[limit])) <= limit
        for limit in range(max_distance + 1)
    )
    return reduce(and_, conditions, left["number"] <= right["number"])


def _join_node_pairs(pairs: DataFrame, nodes: DataFrame, value_col: str) -> DataFrame:
    """Replace the node IDs in `left` and `right` with each node's `value_col`."""
    for side in ("left", "right"):
        lookup_df = nodes.select("tree", col("number").alias(side), value_col)
        pairs = (
            pairs.join(lookup_df, ["tree", side])
            .withColumn(side, col(value_col))
            .drop(value_col)
        )
    return pairs


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple]:
    starts = _block_starts(max_distance)
    prefix_masks = _leading_masks(max_distance)
    for batch in batches:
        for tree, *pages in zip(
            batch["tree"].to_pylist(), batch["left"], batch["right"]
        ):
            left, right = (np.frombuffer(page.as_py(), "<i8") for page in pages)
            codes = np.concatenate([left, right]).view(np.uint64)
            unrotated = codes >> starts[tree] | codes << (-starts[tree] % 64)
            fingerprints, inverse = np.unique(
                unrotated.view(np.int64), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for left_idx, right_idx in _find_matching_pairs(
                left, right, prefix_masks[tree]
            ):
                roots = _union_sets(
                    roots, inverse[left_idx], inverse[len(left) + right_idx]
                )
            is_non_root = roots != np.arange(len(fingerprints))
            yield fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def _build_tree_levels(codes: np.ndarray, height: int) -> list[Level]:
    """Return the masks and patterns for each level of a binary tree over a page, leaves first."""
    levels = [(np.full(len(codes), -1), codes)]
    for _ in range(height):
        masks, patterns = levels[-1]
        left_idx = np.arange(0, len(masks), 2)
        right_idx = np.minimum(left_idx + 1, len(masks) - 1)
        parent_masks = (
            masks[left_idx]
            & masks[right_idx]
            & ~(patterns[left_idx] ^ patterns[right_idx])
        )
        levels.append((parent_masks, patterns[left_idx] & parent_masks))
    return levels


def _find_matching_pairs(
    left: np.ndarray, right: np.ndarray, prefix_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the matching codes in two pages."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    is_same_page = left[0] == right[0]
    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        is_valid = (left_idx < len(left_masks)) & (right_idx < len(right_masks))
        if is_same_page:
            is_valid &= left_idx <= right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        diff_bits = left_patterns[left_idx] ^ right_patterns[right_idx]
        diff_bits &= left_masks[left_idx] & right_masks[right_idx]
        distances = np.bitwise_count(
            (diff_bits & prefix_masks[:, None]).view(np.uint64)
        )
        within_limits = (
            distances <= np.arange(len(prefix_masks), dtype=np.uint8)[:, None]
        ).all(axis=0)
        left_idx = left_idx[within_limits]
        right_idx = right_idx[within_limits]
        if level == 0:
            yield left_idx, right_idx
            continue
        for start in range(0, len(left_idx), PAIRS_PER_BATCH // 4):
            batch = slice(start, start + PAIRS_PER_BATCH // 4)
            left_children = (2 * left_idx[batch, None] + [0, 0, 1, 1]).ravel()
            right_children = (2 * right_idx[batch, None] + [0, 1, 0, 1]).ravel()
            stack.append((level - 1, left_children, right_children))


def _union_sets(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Merge each pair's sets using union-find and return the smallest member of each element's set."""
    while (is_disjoint := roots[left_idx] != roots[right_idx]).any():
        left_idx = roots[left_idx[is_disjoint]]
        right_idx = roots[right_idx[is_disjoint]]
        np.minimum.at(
            roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
