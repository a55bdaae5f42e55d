"""Ordered threshold rules, learned by sequential covering with pruning (based on Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import sqrt
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit

from parcelstar.functions.columns import first_match

# Minimum z-score for the margin of bad rows over good rows among those a rule covers.
SIGNIFICANCE = 1.5


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects matching rows."""

    conditions: tuple[Condition, ...]

    def covers(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    cases = [(rule.covers(features), str(rule)) for rule in rules]
    return first_match(cases) if cases else lit(None).cast("string")


def learn_rules(features: pd.DataFrame, is_bad: pd.Series) -> list[Rule]:
    """Learn rules that reject bad rows, fitting each on the rows not covered by earlier rules.

    Each rule is grown on two thirds of those rows and pruned on the rest. Learning stops at the
    first rule that fails on the pruning set or isn't statistically significant. Input rows must
    be in random order.
    """
    rules = []
    while is_bad.any():
        prune_mask = is_bad.groupby(is_bad).cumcount() % 3 == 2
        conditions = _grow_rule(features[~prune_mask], is_bad[~prune_mask])
        if not conditions:
            break
        # Prune the rule to its best-scoring prefix, preferring the shortest on ties.
        prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
        margins = [
            _bad_row_margin(is_bad[prune_mask & rule.covers(features)])
            for rule in prefixes
        ]
        rule = prefixes[margins.index(max(margins))]
        covered = rule.covers(features)
        if max(margins) < 0 or _bad_row_margin(is_bad[covered]) < SIGNIFICANCE * sqrt(
            covered.sum()
        ):
            break
        rules.append(rule)
        features, is_bad = features[~covered], is_bad[~covered]
    return rules


def _bad_row_margin(is_bad: pd.Series) -> int:
    """Return the number of bad rows minus the number of good rows."""
    return 2 * int(is_bad.sum()) - len(is_bad)


def _grow_rule(features: pd.DataFrame, is_bad: pd.Series) -> list[Condition]:
    """Greedily add the highest-gain condition until only bad rows remain or there is no gain."""
    conditions = []
    while not is_bad.all():
        candidates = [
            _best_threshold(name, above, values.to_numpy(), is_bad.to_numpy())
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 1e-9:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, is_bad = features[covered], is_bad[covered]
    return conditions


def _best_threshold(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the midpoint between adjacent values that maximizes FOIL information gain."""
    order = np.argsort(-values if above else values)
    values = values[order]
    split_indices = np.flatnonzero(np.diff(values))
    if not len(split_indices):
        return 0.0, None
    bad_counts = is_bad[order].cumsum()[split_indices]
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) / (split_indices + 1) / is_bad.mean()
    )
    best_idx = split_indices[gains.argmax()]
    return float(gains.max()), Condition(
        name, above, float(values[best_idx : best_idx + 2].mean())
    )
