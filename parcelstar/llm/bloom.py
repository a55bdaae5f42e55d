"""Blocked Bloom filters that prune most non-matching rows before a join's shuffle.

A hash's high bits select a 64-bit word, and its low bits select a few bits within that word. There
are no false negatives. Filter size is capped, so it is safe to broadcast: more keys only raise the
false positive rate, which doesn't change the result of the downstream join.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from parcelstar.llm.keys import unique_column_name
from parcelstar.session import materialize_to_parquet

PROBES = 4
KEYS_PER_WORD = 4
KEYS_PER_TASK = 2**20
# Caps the broadcast join table at about 50 MB.
MAX_TABLE_WORDS = 2**20
# Caps the array at 32 MB.
MAX_ARRAY_WORDS = 2**22


class KeyBloomFilter:
    """A Bloom filter built from a column of `keys`, used to split rows at scan time.

    The false positive rate is under 1% for up to 4 million keys, and one in six for 16 million.
    """

    def __init__(self, keys: DataFrame, key: str):
        num_keys = keys.count()
        self._key = key
        self._size = min(1 << (num_keys // KEYS_PER_WORD).bit_length(), MAX_TABLE_WORDS)
        words = _words(keys, xxhash64(key), self._size).coalesce(
            num_keys // KEYS_PER_TASK + 1
        )
        self._words = materialize_to_parquet(words, "filter")

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives.

        The key column must have the same name as the one the filter was built from.
        """
        return self._side(rows, passes=True)

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter, the complement of `passing`."""
        return self._side(rows, passes=False)

    def _side(self, rows: DataFrame, passes: bool) -> DataFrame:
        index_col = unique_column_name(rows, "index")
        word_col = unique_column_name(rows, "word")
        key_hash = xxhash64(self._key)
        words = broadcast(self._words.toDF(index_col, word_col))
        joined = rows.join(
            words, col(index_col) == _word_index(key_hash, self._size), "left"
        )
        may_match = (
            col(word_col)
            .bitwiseAND(_bit_mask(key_hash))
            .eqNullSafe(_bit_mask(key_hash))
        )
        return joined.filter(may_match == passes).drop(index_col, word_col)


class HashBloomFilter:
    """A Bloom filter built from a column of 64-bit hashes, applied to arrays in Python workers."""

    def __init__(self, hashes: DataFrame, name: str):
        size = min(4 << hashes.count().bit_length(), MAX_ARRAY_WORDS)
        nonzero_words = _words(hashes, col(name), size).toArrow()
        self._words = np.zeros(size, np.int64)
        self._words[nonzero_words["index"].to_numpy()] = nonzero_words[
            "word"
        ].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self._words[hashes >> 32 & len(self._words) - 1]
        indices = np.flatnonzero(words)
        for probe in range(PROBES):
            shifts = hashes[indices] >> 6 * probe & 63
            indices = indices[words[indices] >> shifts & 1 == 1]
        return indices


def _words(rows: DataFrame, key_hash: Column, size: int) -> DataFrame:
    """Build the filter's sparse bitset, with one (`index`, `word`) row per nonzero word."""
    by_word = rows.groupBy(_word_index(key_hash, size).alias("index"))
    return by_word.agg(bit_or(_bit_mask(key_hash)).alias("word"))


def _word_index(key_hash: Column, size: int) -> Column:
    return shiftright(key_hash, 32).bitwiseAND(size - 1)


def _bit_mask(key_hash: Column) -> Column:
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(PROBES)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
