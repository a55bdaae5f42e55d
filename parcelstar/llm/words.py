"""Tokenize batches of texts into arrays, ignoring case, punctuation and Unicode form."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, so that each distinct word is processed only once.

    Text `t` consists of `codes[text_bounds[t]:text_bounds[t + 1]]`. The word with code `c`
    consists of the code points `letters[letter_bounds[c]:letter_bounds[c + 1]]`.
    """

    codes: np.ndarray
    text_bounds: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], with_numbers: bool) -> EncodedWords:
        """Tokenize into runs of letters, marks and optionally digits; each ideograph is a word."""
        normalized = [_normalize_text(text) for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *normalized]).encode("utf-32-le"), "<u4"
        )
        kinds = _character_kinds(with_numbers)[code_points]
        is_start = kinds > 0
        is_start[1:] &= (kinds[1:] != 1) | (kinds[:-1] != 1)
        letters = code_points[kinds > 0]
        bounds = np.append(np.flatnonzero(is_start[kinds > 0]), len(letters))
        buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(letters)]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        words = words.dictionary_encode()
        _, offsets, data_buffer = words.dictionary.buffers()
        letter_bounds = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1) // 4
        text_starts = np.cumsum([0, *(len(text) + 1 for text in normalized)])
        return cls(
            codes=words.indices.to_numpy(),
            text_bounds=np.searchsorted(np.flatnonzero(is_start), text_starts),
            letters=np.frombuffer(data_buffer or b"", "<u4", letter_bounds[-1]),
            letter_bounds=letter_bounds,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        starts = self.letter_bounds[:-1]
        positions = np.arange(len(self.letters)) - np.repeat(
            starts, np.diff(self.letter_bounds)
        )
        return np.add.reduceat(splitmix64_hash(positions << 21 | self.letters), starts)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _normalize_text(text: bytes) -> str:
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()


@cache
def _character_kinds(with_numbers: bool) -> np.ndarray:
    """Build a code point lookup table: 0 = separator, 1 = word character, 2 = standalone word."""
    word_categories = ("L", "M", "N") if with_numbers else ("L", "M")
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter(
        (category[0] in word_categories for category in categories), np.uint8
    )
    # Kana and the ideographs of Chinese and Japanese, which are written without spaces.
    for first, last in ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF)):
        kinds[first : last + 1] *= 2
    return kinds
