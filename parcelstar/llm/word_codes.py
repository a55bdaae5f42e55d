"""Encode texts as one fixed-width code per word, so word sequences can be searched as bytes.

Texts are tokenized on runs of ASCII whitespace. Each code is the word's 32-bit hash: equal words
always match, and two different words collide with a probability of about one in four billion.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

CODE_BYTES = 4


def encode_word_codes(text: bytes) -> bytes:
    """Return the concatenated hash codes of the words in a text."""
    return b"".join(map(xxhash.xxh32_digest, text.split()))


def to_byte_spans(
    text: bytes, word_spans: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert half-open spans of word indices to half-open spans of byte offsets in `text`."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != ord(" ")) & (
        (byte_values < ord("\t")) | (byte_values > ord("\r"))
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    return [(int(starts[start]), int(ends[stop - 1])) for start, stop in word_spans]
