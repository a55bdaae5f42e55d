"""Segment text into vocabulary pieces with a streaming Viterbi search.

Characters are read into a window one at a time. Each position stores a back pointer to the start of
the last piece in its best segmentation, at most the maximum piece length away. A position is a
survivor while a piece could still start there and extend past the end of the window. Once all
survivor paths converge, later input cannot change the pieces before that point, so they are
committed and removed from the window. Memory use is therefore little more than one piece,
regardless of text length.

A unigram model scores a segmentation by summing its piece scores. BPE scores are merge priorities,
so their sum is meaningless. However, the BPE segmentation is the only one in which BPE would leave
every adjacent pair of pieces unchanged (Berglund and van der Merwe, 2023). The same search finds it
when transitions are restricted to such pairs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from math import inf

# Maximum entries per LRU cache. Windows and piece pairs recur often, so their results are cached.
MAX_CACHE_SIZE = 200_000
UNKNOWN_PENALTY = 10.0


class StreamingViterbi:
    """A streaming encoder for a vocabulary of piece ids and scores.

    If `merges` is true, the scores are BPE merge priorities. Out-of-vocabulary characters fall back
    to the `byte_ids` of their UTF-8 bytes.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
        merges: bool,
    ):
        self._ids = ids
        self._scores = scores
        self._byte_ids = byte_ids
        self._merges = merges
        self._longest = max(map(len, ids), default=1)
        self._beginnings = {
            piece[:end] for piece in ids for end in range(len(piece))
        } | {""}
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._step = lru_cache(MAX_CACHE_SIZE)(self._commit_settled)
        self._finish = lru_cache(MAX_CACHE_SIZE)(self._commit_all)
        self._may_follow = lru_cache(MAX_CACHE_SIZE)(self._stay_apart)

    def encode(self, characters: Iterable[str]) -> Iterator[bytes]:
        """Yield packed 32-bit token ids as soon as further input can no longer change them."""
        characters = iter(characters)
        window = ""
        step = self._step
        max_cached_len = 2 * self._longest
        for character in characters:
            if len(window) < max_cached_len:
                ids, window = step(window + character)
            else:
                # Paths may not converge within a long run of one character. Doubling the window
                # between checks keeps the running time linear in that case.
                window += character + "".join(islice(characters, len(window)))
                ids, window = self._commit_settled(window)
            if ids:
                yield ids
        yield (
            self._finish(window)
            if len(window) <= max_cached_len
            else self._commit_all(window)
        )

    def _commit_settled(self, window: str) -> tuple[bytes, str]:
        """Return the ids up to where all survivor paths converge, and the remaining window."""
        back_pointers = self._back_pointers(window)
        candidates = range(max(len(window) - self._longest, 0), len(window) + 1)
        survivors = {
            start for start in candidates if window[start:] in self._beginnings
        }
        while len(survivors) > 1:
            last = max(survivors)
            survivors.remove(last)
            survivors.add(back_pointers[last])
        boundary = survivors.pop()
        return self._ids_up_to(boundary, window, back_pointers), window[boundary:]

    def _commit_all(self, window: str) -> bytes:
        return self._ids_up_to(len(window), window, self._back_pointers(window))

    def _back_pointers(self, window: str) -> list[int]:
        """Return the start of the last piece in the best segmentation ending at each position.

        Ties go to the longer piece.
        """
        back_pointers, scores = [0], [0.0]
        for end in range(1, len(window) + 1):
            best_score, best_start = -inf, end - 1
            for start in range(max(end - self._longest, 0), end):
                piece = window[start:end]
                if piece in self._scores or start == end - 1:
                    score = scores[start] + self._gain(
                        window[back_pointers[start] : start], piece
                    )
                    if score > best_score:
                        best_score, best_start = score, start
            back_pointers.append(best_start)
            scores.append(best_score)
        return back_pointers

    def _gain(self, previous: str, piece: str) -> float:
        if self._merges:
            return 0.0 if self._may_follow(previous, piece) else -inf
        return self._scores.get(piece, self._unknown_score)

    def _stay_apart(self, previous: str, piece: str) -> bool:
        """Return whether running BPE on the concatenated pieces reproduces exactly those pieces."""
        parts = list(previous + piece)
        while len(parts) > 1:
            priorities = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            index = priorities.index(max_priority)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([previous, piece] if previous else [piece])

    def _ids_up_to(self, end: int, window: str, back_pointers: list[int]) -> bytes:
        reversed_ids = []
        while end:
            piece, end = window[back_pointers[end] : end], back_pointers[end]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids += (
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
        return struct.pack(f"={len(reversed_ids)}i", *reversed(reversed_ids))
