"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on hashed tokens."""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15


class Tile(NamedTuple):
    """A contiguous token match between an item and a document."""

    item_start: int
    doc_start: int
    length: int


class RollingHashes:
    """Karp-Rabin rolling hashes (modulo 2**64) for windows of any length in a token sequence."""

    def __init__(self, tokens: np.ndarray):
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _powers(_HASH_BASE, len(tokens)), out=self._sums[1:])
        self._undo = _powers(pow(_HASH_BASE, -1, 2**64), len(tokens))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every window of `length` tokens, indexed by start offset."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._undo[: len(sums)]


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least `min_match` tokens.

    Tiles never overlap and may appear in any order. Ties on length are broken by the earliest
    position in the item, then the earliest position in the document.
    """
    item_seq = _MarkedSequence(item)
    doc_seq = _MarkedSequence(doc)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            doc_seq.unmarked(length)[1], item_seq.unmarked(length)[1]
        ).any()

    tiles, length = [], min(len(item), len(doc))
    while length >= min_match and not has_no_match(min_match):
        if has_no_match(length):
            length = min_match + bisect_left(
                range(min_match + 1, length), True, key=has_no_match
            )
        tiles += _mark_matches(item_seq, doc_seq, length)
        length -= 1
    return tiles


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHashes(tokens)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows that contain no marked tokens."""
        marked_counts = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._hashes.windows(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Checking the endpoints is enough because no existing tile is shorter than the window.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_matches(
    item: _MarkedSequence, doc: _MarkedSequence, length: int
) -> list[Tile]:
    item_starts, item_hashes = item.unmarked(length)
    doc_starts, doc_hashes = doc.unmarked(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    starts_by_hash: dict[int, deque[int]] = {}
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        starts_by_hash.setdefault(window_hash, deque()).append(start)

    tiles = []
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        if not (candidates := starts_by_hash.get(window_hash)) or not item.is_free(
            start, length
        ):
            continue
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        window = item.tokens[start : start + length]
        for doc_start in candidates:
            if (
                doc.is_free(doc_start, length)
                and (doc.tokens[doc_start : doc_start + length] == window).all()
            ):
                item.marked[start : start + length] = doc.marked[
                    doc_start : doc_start + length
                ] = True
                tiles.append(Tile(start, doc_start, length))
                break
    return tiles


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
