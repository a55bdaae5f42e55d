"""Represent a tree ensemble as a sum over leaves, each with feature bounds and a value in days."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel

# Maximum number of (row, leaf) pairs compared in one batch.
MAX_PAIRS_PER_BATCH = 2**21

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class LeafIndex:
    """Lookup from feature bins to the leaves whose bounds contain them.

    `thresholds` splits each feature into bins, and each leaf spans a range of them.
    `holds[feature][bin, leaf]` has that feature's bit set if the leaf's range contains the bin.
    """

    days: np.ndarray
    thresholds: list[np.ndarray]
    holds: list[np.ndarray]

    @classmethod
    def of(cls, model: GBTRegressionModel | RandomForestRegressionModel) -> LeafIndex:
        nodes = iter(_NODE_PATTERN.findall(model.toDebugString))
        weights = np.array(model.treeWeights)
        if isinstance(model, RandomForestRegressionModel):
            weights /= len(weights)
        root_bounds = [(-inf, inf)] * model.numFeatures
        leaves = [
            (w * days, bounds)
            for w in weights
            for days, bounds in _iter_leaf_bounds(nodes, root_bounds)
        ]
        days, leaf_bounds = map(np.array, zip(*leaves))

        thresholds, masks = [], []
        for feature, (lows, highs) in enumerate(leaf_bounds.transpose(1, 2, 0)):
            thresholds.append(np.unique(highs[highs < inf]))
            bin_ends = np.append(thresholds[-1], inf)[:, None]
            masks.append(
                ((lows < bin_ends) & (bin_ends <= highs)).astype(np.uint8) << feature
            )
        return cls(days, thresholds, masks)

    def matches(self, bins: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and, per row and leaf, the bitmask of in-bounds features."""
        batch_size = max(MAX_PAIRS_PER_BATCH // len(self.days), 1)
        for start in range(0, len(bins[0]), batch_size):
            row_slice = slice(start, start + batch_size)
            yield row_slice, sum(
                masks[bin_ids[row_slice]] for masks, bin_ids in zip(self.holds, bins)
            )


def _iter_leaf_bounds(
    nodes: Iterator[tuple[str, str, str]], bounds: list
) -> Iterator[tuple[float, list]]:
    """Yield the value and bounds of each leaf in the next subtree of a pre-order traversal."""
    feature, threshold, days = next(nodes)
    if days:
        yield float(days), bounds
        return
    (low, high), split_value = bounds[int(feature)], float(threshold)
    for child_interval in (
        (low, min(high, split_value)),
        (max(low, split_value), high),
    ):
        yield from _iter_leaf_bounds(
            nodes,
            [
                child_interval if i == int(feature) else interval
                for i, interval in enumerate(bounds)
            ],
        )
