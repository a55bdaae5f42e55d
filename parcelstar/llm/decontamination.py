"""Benchmark contamination detection that is robust to reordering of an item's parts.

Text is tokenized into words and numbers, ignoring case and punctuation. A seed is an n-gram of
`min_match` tokens, and Spark joins documents to benchmark items on their seeds. Greedy string
tiling runs only on candidate pairs whose shared seeds could reach the coverage threshold, and the
tiles' coverage of the item determines whether it has leaked. The corpus is scanned once, and
documents with no matching seeds are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelstar.llm.bloom import HashBloomFilter
from parcelstar.llm.keys import (
    document_key,
    skew_safe_join,
    unique_column_name,
    with_group_totals,
)
from parcelstar.llm.tiling import RollingHashes, Tile, find_greedy_tiles
from parcelstar.llm.words import EncodedWords, splitmix64_hash
from parcelstar.llm.workers import map_texts
from parcelstar.session import materialize_to_parquet

TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"

# Seeds that occur more than this many times in the benchmark are treated as template text.
TEMPLATE_COUNT = 8


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Tiles of at least `min_match` tokens must cover `min_coverage` of the item. Because a few common
    words can match by chance, they must also cover `min_tokens` tokens, or the whole item if it is
    shorter. Empty items and items with fewer than `min_match` tokens never match.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 8

    def needed(self, n_tokens: Column) -> Column:
        coverage_tokens = ceil(F.round(n_tokens * self.min_coverage, 6))
        return greatest(coverage_tokens, least(n_tokens, lit(self.min_tokens)))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`, the `benchmark` items (`item_id`, `text`) found in it.

    Each leak has `coverage`, `item_id` and `tiles`, and leaks are sorted by coverage and then ID,
    both descending. The array is empty for clean, empty or null text, and for every row if the
    benchmark is empty. Benchmark items are deduplicated; duplicate documents are each reported.
    """
    index = _BenchmarkIndex(benchmark, tiling)
    seeds = index.seeds_in("text").alias("seeds")
    seeded_df = docs.select(document_key().alias("owner"), "text", seeds)
    is_candidate = size("seeds") > 0
    seeded_df = materialize_to_parquet(
        seeded_df.withColumn("text", when(is_candidate, col("text"))), "seeded"
    )
    candidates = seeded_df.filter(is_candidate)

    sorted_leaks = sort_array(
        collect_set(struct("coverage", "item_id", "tiles")), asc=False
    )
    leaks = index.leaks(candidates).groupBy("owner").agg(sorted_leaks.alias("leaks"))
    checked_df = candidates.select("owner").join(
        materialize_to_parquet(leaks, "leaks"), "owner", "left"
    )
    result_df = checked_df.unionByName(
        seeded_df.filter(~is_candidate).select("owner"), allowMissingColumns=True
    )
    empty_leaks = array().cast(leaks.schema["leaks"].dataType)
    return result_df.select(
        "owner.doc_id", coalesce("leaks", empty_leaks).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no leaks."""
    index = _BenchmarkIndex(benchmark, tiling)
    key_col = unique_column_name(docs, "owner")
    seeds_col = unique_column_name(docs, "seeds")
    seeded_df = docs.withColumns(
        {key_col: document_key(), seeds_col: index.seeds_in("text")}
    )
    seeded_df = materialize_to_parquet(seeded_df, "seeded")
    candidates = seeded_df.filter(size(seeds_col) > 0)
    leaks = index.leaks(
        candidates.select(key_col, "text", seeds_col).toDF("owner", "text", "seeds")
    )
    contaminated_keys = materialize_to_parquet(
        leaks.select(col("owner").alias(key_col)).distinct(), "leaking"
    )
    clean_candidates = candidates.join(contaminated_keys, key_col, "anti")
    return (
        seeded_df.filter(size(seeds_col) == 0)
        .unionByName(clean_candidates)
        .drop(key_col, seeds_col)
    )


class _BenchmarkIndex:
    """Deduplicated benchmark items with a seed lookup table and Bloom filter prefiltering."""

    def __init__(self, benchmark: DataFrame, tiling: TilingConfig):
        self._tiling = tiling
        self._items = _items(benchmark, tiling)
        self._probes = _probes(self._items, tiling)

    def seeds_in(self, text_col: str) -> Column:
        """Return the text's distinct seeds that pass the Bloom filter, including false positives."""
        broadcast_filter = self._probes.sparkSession.sparkContext.broadcast(
            HashBloomFilter(self._probes, "seed")
        )
        seed_size = self._tiling.min_match
        seeds = map_texts(
            lambda texts: _hash_seeds(texts, seed_size, broadcast_filter.value),
            "array<long>",
            text_col,
        )
        return array_distinct(seeds)

    def leaks(self, candidates: DataFrame) -> DataFrame:
        """Map (`owner`, `text`, `seeds`) to one (`owner`, `item_id`, `coverage`, `tiles`) per leak."""
        doc_seeds = candidates.select("owner", explode("seeds").alias("seed"))
        pairs = (
            skew_safe_join(doc_seeds, self._probes, "seed", ["owner"], "inner")
            .groupBy("owner", "item", "needed")
            .agg(F.sum("reach").alias("reach"))
            .filter(col("reach") >= col("needed"))
            .select("owner", "item")
        )
        pairs = materialize_to_parquet(pairs, "pairs")
        pairs = skew_safe_join(
            pairs, self._items.drop("seeds"), "item", ["owner"], "inner"
        )
        min_match = self._tiling.min_match
        tiles = map_texts(
            lambda *batches: _tile_pairs(*batches, min_match),
            TILES_TYPE,
            "item_text",
            "text",
        )
        covered_tokens = aggregate(
            "tiles.length", lit(0), lambda total, length: total + length
        )
        coverage = (covered_tokens / col("n_tokens")).alias("coverage")
        return (
            candidates.join(pairs, "owner")
            .withColumn("tiles", tiles)
            .filter(covered_tokens >= self._tiling.needed(col("n_tokens")))
            .select("owner", "item.item_id", coverage, "tiles")
        )


def _items(benchmark: DataFrame, tiling: TilingConfig) -> DataFrame:
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    distinct_items = benchmark.select(
        item_key.alias("item"), col("text").alias("item_text")
    ).distinct()
    seeds = map_texts(
        lambda texts: _hash_seeds(texts, tiling.min_match), "array<long>", "item_text"
    )
    items = distinct_items.withColumn("seeds", seeds)
    n_tokens = size("seeds") + tiling.min_match - 1
    return materialize_to_parquet(items.withColumn("n_tokens", n_tokens), "items")


def _probes(items: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Build the seed lookup table, with one row per `seed` and `item`.

    Every token in a tile belongs to a shared seed, so the total `reach` of the shared seeds is an
    upper bound on coverage and must be at least `needed` for a leak. Template seeds would cause a
    large join fan-out, so they are excluded and assumed to match, except for items where they alone
    would meet the threshold.
    """
    seeds = items.select("item", "n_tokens", posexplode("seeds").alias("start", "seed"))
    seed_counts = with_group_totals(
        seeds, "seed", ["item", "start"], count=(F.sum, lit(1))
    )
    is_template = col("count") > TEMPLATE_COUNT
    seeds_by_item = seed_counts.groupBy(
        "item", tiling.needed(col("n_tokens")).alias("needed")
    ).agg(
        _count_seed_tokens(when(is_template, col("start")), tiling).alias("template"),
        collect_list(struct("seed", is_template.alias("is_template"))).alias("seeds"),
    )
    assumed_covered = when(col("template") < col("needed"), col("template")).otherwise(
        0
    )
    probes = (
        seeds_by_item.select(
            "item", "needed", assumed_covered.alias("granted"), inline("seeds")
        )
        .filter(~col("is_template") | (col("granted") == 0))
        .groupBy("seed", "item", (col("needed") - col("granted")).alias("needed"))
        .agg((count("*") * tiling.min_match).alias("reach"))
    )
    return materialize_to_parquet(probes, "probes")


def _count_seed_tokens(start: Column, tiling: TilingConfig) -> Column:
    """Return an aggregate that counts the token positions covered by seeds at these start offsets."""
    positions = transform(
        collect_list(start), lambda pos: sequence(pos, pos + tiling.min_match - 1)
    )
    return size(array_distinct(flatten(positions)))


def _hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and each text's offsets into them."""
    words = EncodedWords.of(texts, with_numbers=True)
    return words.hashes()[words.codes], words.text_bounds


def _hash_seeds(
    texts: Sequence[bytes], seed_size: int, bloom_filter: HashBloomFilter | None = None
) -> pa.ListArray:
    """Return each text's seed hashes in order, keeping only those that pass `bloom_filter` if given."""
    tokens, bounds = _hash_tokens(texts)
    seeds = splitmix64_hash(RollingHashes(tokens).windows(seed_size)).view(np.int64)
    starts = (
        np.arange(len(seeds)) if bloom_filter is None else bloom_filter.passing(seeds)
    )
    starts = starts[
        starts + seed_size <= bounds[np.searchsorted(bounds, starts, side="right")]
    ]
    seed_offsets = pa.array(np.searchsorted(starts, bounds), pa.int32())
    return pa.ListArray.from_arrays(seed_offsets, seeds[starts])


def _tile_pairs(
    items: Sequence[bytes], docs: Sequence[bytes], min_match: int
) -> list[list[Tile]]:
    tokens, bounds = _hash_tokens([*items, *docs])
    sequences = [tokens[start:end] for start, end in pairwise(bounds)]
    return [
        find_greedy_tiles(item, doc, min_match)
        for item, doc in zip(sequences, sequences[len(items) :])
    ]
