"""Near-duplicate detection with SimHash: similar texts have fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from parcelstar.llm.components import find_connected_components
from parcelstar.llm.gray_index import find_hamming_edges
from parcelstar.llm.keys import (
    document_key,
    skew_safe_join,
    unique_column_name,
    with_group_totals,
)
from parcelstar.llm.workers import map_texts
from parcelstar.session import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Nulls and texts with no words have fingerprint 0.
    """
    return map_texts(
        lambda texts: [_simhash(value, shingle_words) for value in texts], "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are connected components, with edges between fingerprints within Hamming distance
    `max_distance`. Texts with no words are matched like any others, duplicate rows share a group,
    and a group with only null ids has a null `component_id`. Fingerprints are deduplicated before
    indexing, and the text is never shuffled.
    """
    groups_df = _with_groups(docs, shingle_words, max_distance)
    labeled_df = with_group_totals(
        groups_df, "group", ["key"], component_id=(F.min, "key.doc_id")
    )
    return labeled_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`: the one with the minimum id.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    sort_key = struct(isnull("key.doc_id"), "key")
    groups = _with_groups(docs, shingle_words, max_distance).groupBy("group")
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    canonical_df = materialize_to_parquet(
        groups.agg(F.min(sort_key)["key"].alias(key_col)).select(key_col), "kept"
    )
    # Spark applies the row_number limit both before and after the shuffle. The join can reuse that
    # shuffle, but only if the key types match exactly, including field nullability.
    keyed_df = docs.withColumn(
        key_col, document_key().cast(canonical_df.schema[key_col].dataType)
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    deduped_df = keyed_df.withColumn(row_number_col, row_number).filter(
        col(row_number_col) == 1
    )
    return deduped_df.join(canonical_df, key_col, "semi").drop(key_col, row_number_col)


def _with_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `group` (its component's minimum fingerprint)."""
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_df = materialize_to_parquet(
        docs.select(document_key().alias("key"), simhash), "fingerprints"
    )
    edges_df = find_hamming_edges(
        hashed_df.select("fingerprint").distinct(), max_distance
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    return skew_safe_join(hashed_df, components_df, "fingerprint", ["key"]).select(
        "key", "fingerprint", coalesce("root", "fingerprint").alias("group")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
