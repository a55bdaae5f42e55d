"""Partition a text's fixed-length byte windows by minimizer and find duplicate windows.

A window's seed is its minimizer (the substring with the smallest hash), and its anchor is the
position where the seed starts. Identical windows have the same seed at the same offset. Consecutive
windows with the same anchor form a chunk, so every window belongs to exactly one chunk, and
identical windows belong to chunks with the same seed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import xxhash

from parcelstar.llm.suffix_array import suffix_array

WINDOWS_PER_BATCH = 2**16
SYMBOL_BYTES = 32


def seed_bytes(length: int) -> int:
    """Return the seed length: the largest power of two up to a third of the window length."""
    return 1 << max(length // 3, 1).bit_length() - 1


def split_into_chunks(text: bytes, length: int) -> list[tuple[int, int, int, int, int]]:
    """Split a text into chunks, returned as (seed hash, start, size, anchor offset, reach).

    Periodic text produces runs of identical chunks. Each run is returned once, with `reach` as the
    distance from the start of its first chunk to the start of its last.
    """
    chunks = []
    previous = None
    seed_size = seed_bytes(length)
    for start, last, anchor in _anchored_runs(text, length):
        chunk = text[start : last + length]
        if chunk == previous:
            chunks[-1] = (*chunks[-1][:4], start - chunks[-1][1])
        else:
            seed_hash = xxhash.xxh3_64_intdigest(text[anchor : anchor + seed_size]) >> 1
            chunks.append((seed_hash, start, len(chunk), anchor - start, 0))
        previous = chunk
    return chunks


def find_repeated_runs(
    chunks: Sequence[bytes], anchors: np.ndarray, chunk_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index, start and end of each run of windows that occur at least twice.

    Occurrences are weighted by `chunk_counts`, the number of copies of each chunk.

    Chunks are concatenated on a fixed-width grid with their anchors on cell boundaries, so
    identical windows have the same alignment. Each cell is one symbol, and the suffix array of the
    symbols sorts the suffixes that start on cell boundaries. Two windows that start the same number
    of bytes before a boundary are identical if those leading bytes match and their suffixes fall in
    the same LCP interval covering the rest of the window.
    """
    width = min(SYMBOL_BYTES, length)
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    cells, starts = _align_to_grid(chunks, sizes, anchors, width)
    window_counts = np.zeros(cells.size + 1, np.int8)
    window_counts[starts] = np.minimum(chunk_counts, 2)
    window_counts[starts + sizes - length + 1] -= np.minimum(chunk_counts, 2)
    window_counts = window_counts.cumsum(dtype=np.int8)

    symbols = _rank_rows(cells)[1]
    suffixes = suffix_array(symbols)
    forward_lcp = _compute_lcp_array(cells, symbols, suffixes, length)
    reversed_cells, reversed_ranks = _rank_rows(cells[:, ::-1])
    backward_lcp = np.concatenate(
        [[0], _common_prefix_lengths(reversed_cells[1:], reversed_cells[:-1])]
    )

    is_repeated = np.zeros(cells.size + 1, bool)
    for prefix_len in range(width):
        window_starts = suffixes * width - prefix_len
        valid = np.flatnonzero(
            (window_starts >= 0) & (window_counts[window_starts] > 0)
        )
        interval_ids = np.cumsum(forward_lcp < length - prefix_len)[valid]
        prefix_ids = np.cumsum(backward_lcp < prefix_len)[
            reversed_ranks[suffixes[valid] - 1]
        ]
        group_ids = np.unique(interval_ids << 32 | prefix_ids, return_inverse=True)[1]
        occurrences = np.bincount(group_ids, window_counts[window_starts[valid]])
        is_repeated[window_starts[valid]] = occurrences[group_ids] > 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    chunk_ids = np.searchsorted(starts, run_starts, side="right") - 1
    return (
        chunk_ids,
        run_starts - starts[chunk_ids],
        run_ends - 1 + length - starts[chunk_ids],
    )


def _anchored_runs(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Yield (first window, last window, anchor) for each run of windows that share an anchor."""
    for offset in range(0, len(text) - length + 1, WINDOWS_PER_BATCH):
        anchors = offset + _compute_anchors(
            text[offset : offset + WINDOWS_PER_BATCH + length - 1], length
        )
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        bounds = pairwise([*run_starts, len(anchors)])
        for (start, end), anchor in zip(bounds, anchors[run_starts].tolist()):
            yield offset + start, offset + end - 1, anchor


def _compute_anchors(text: bytes, length: int) -> np.ndarray:
    """Return each window's anchor, computing both the hashes and sliding minima by doubling."""
    hashes = np.frombuffer(text, np.uint8) + np.uint32(0x7F4A7C15)
    hashed_bytes = 1
    while hashed_bytes < seed_bytes(length):
        mixed = hashes[:-hashed_bytes] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ mixed >> 15) + hashes[hashed_bytes:]
        hashed_bytes *= 2
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    seeds_compared = 1
    seeds_per_window = length - hashed_bytes + 1
    while step := min(seeds_compared, seeds_per_window - seeds_compared):
        minima = np.minimum(minima[:-step], minima[step:])
        seeds_compared += step
    return minima & 2**31 - 1


def _align_to_grid(
    chunks: Sequence[bytes], sizes: np.ndarray, anchors: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack zero-padded chunks into rows of `width` bytes and return the rows and chunk offsets."""
    left_padding = -anchors % width
    padded_sizes = ((left_padding + sizes) // width + 1) * width
    starts = padded_sizes.cumsum() - padded_sizes + left_padding
    buffer = bytearray(int(padded_sizes.sum()))
    for start, chunk in zip(starts.tolist(), chunks):
        buffer[start : start + len(chunk)] = chunk
    return np.frombuffer(buffer, np.uint8).reshape(-1, width), starts


def _rank_rows(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the zero-based dense rank of each input row."""
    width = cells.shape[1]
    strings = np.ascontiguousarray(cells).view(f"S{width}").ravel()
    distinct, ranks = np.unique(strings, return_inverse=True)
    return distinct.view(np.uint8).reshape(-1, width), ranks


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of rows. The rows in a pair must differ."""
    return (left != right).argmax(axis=1)


def _compute_lcp_array(
    cells: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each suffix and its predecessor.

    Comparison stops once enough cells have matched to cover `length` bytes.
    """
    lcp = np.zeros(len(suffixes), np.int64)
    ranks = np.arange(1, len(suffixes))
    for offset in range(-(-length // cells.shape[1])):
        ranks = ranks[
            np.maximum(suffixes[ranks], suffixes[ranks - 1]) + offset < len(symbols)
        ]
        left = suffixes[ranks] + offset
        right = suffixes[ranks - 1] + offset
        mismatch = symbols[left] != symbols[right]
        lcp[ranks[mismatch]] += _common_prefix_lengths(
            cells[left[mismatch]], cells[right[mismatch]]
        )
        ranks = ranks[~mismatch]
        lcp[ranks] += cells.shape[1]
    return lcp
