"""Linear-time suffix array construction by grouping suffixes on Lyndon prefixes (Baier, 2016)."""

from __future__ import annotations

from collections import Counter
from itertools import chain, pairwise

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of an integer sequence, in lexicographic order.

    Uses neither recursion nor symbol renaming: a descending pass refines the groups, then an
    ascending pass over the completed part of the array sorts the suffixes within each group.
    """
    groups, previous_smaller = _lyndon_groups(symbols)
    return np.array(_order_within_groups(groups, previous_smaller), np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and its previous smaller suffix (-1 if there is none).

    A group's id is its first slot in the suffix array. Its members end up sharing a Lyndon prefix,
    which extends up to the next smaller suffix. Suffixes are initially grouped by first symbol, and
    groups are processed in descending order. When a group is reached, its prefix is complete and
    extends the prefix of each member's previous smaller suffix, which therefore moves to the top of
    its own group.
    """
    length = len(symbols)
    symbol_order = np.argsort(symbols, kind="stable")
    first_slots = np.searchsorted(symbols[symbol_order], symbols)
    groups = first_slots.tolist()
    starts = symbol_order.tolist()
    # Member lists are sorted ascending and keep stale entries for suffixes that changed groups.
    members: list[list[int] | None] = [None] * length
    sizes = [0] * length
    for slot, end in pairwise([*np.unique(first_slots).tolist(), length]):
        members[slot], sizes[slot] = starts[slot:end], end - slot
    # Doubly linked list of unprocessed suffixes (those in lower groups). When a suffix is
    # unlinked, its left neighbour is its previous smaller suffix.
    left = list(range(-1, length))
    right = list(range(1, length + 2))

    for slot in reversed(range(length)):
        if members[slot] is None:
            continue
        extended = []
        for suffix in members[slot]:
            if groups[suffix] == slot:
                prev_suffix = left[suffix]
                next_suffix = right[suffix]
                right[prev_suffix], left[next_suffix] = next_suffix, prev_suffix
                if prev_suffix >= 0:
                    extended.append(prev_suffix)
        members[slot] = None
        for subgroup in (
            [extended]
            if len(extended) == 1
            else _split_by_extension_count(extended, groups)
        ):
            old_group = groups[subgroup[0]]
            sizes[old_group] -= len(subgroup)
            new_group = old_group + sizes[old_group]
            members[new_group], sizes[new_group] = subgroup, len(subgroup)
            for suffix in subgroup:
                groups[suffix] = new_group
    return groups, left


def _split_by_extension_count(
    extended: list[int], groups: list[int]
) -> list[list[int]]:
    """Partition suffixes by group and extension count, highest count first."""
    subgroups: dict[tuple[int, int], list[int]] = {}
    for suffix, count in Counter(extended).items():
        subgroups.setdefault((-count, groups[suffix]), []).append(suffix)
    return [subgroups[key] for key in sorted(subgroups)]


def _order_within_groups(groups: list[int], previous_smaller: list[int]) -> list[int]:
    """Sort each group's members by the suffix that follows their common prefix.

    Suffixes are visited in ascending order, starting from the empty suffix. Each one induces the
    positions of the suffixes whose prefix ends just before it: its left neighbour and that
    neighbour's chain of previous smaller suffixes.
    """
    length = len(groups)
    order = [0] * length
    free_slots = list(range(length))
    is_placed = [False] * length + [True]
    for next_suffix in chain([length], order):
        suffix = next_suffix - 1
        while not is_placed[suffix]:
            is_placed[suffix] = True
            group = groups[suffix]
            order[free_slots[group]] = suffix
            free_slots[group] += 1
            suffix = previous_smaller[suffix]
    return order
