"""Bloom filter tests: no false negatives, few false positives, correct results when saturated."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from parcelstar.llm.bloom import HashBloomFilter, KeyBloomFilter
from tests.llm.corpora import to_multiset, odd_rows, collect_retained_docs


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    bloom_filter = KeyBloomFilter(df.filter("id < 8000"), "id")
    matched_ids = {row.id for row in bloom_filter.passing(df).collect()}
    assert matched_ids >= set(range(8_000)) and len(matched_ids) < 8_000 + 420
    assert {row.id for row in bloom_filter.failing(df).collect()} == set(
        range(50_000)
    ) - matched_ids


@pytest.mark.usefixtures("any_filter_size")
def test_key_filter_splits_edge_case_rows_without_loss_or_overlap(odd_docs, no_docs):
    bloom_filter = KeyBloomFilter(
        odd_docs.filter("doc_id IS NULL OR doc_id < 5"), "doc_id"
    )
    unmatched_docs = collect_retained_docs(bloom_filter.failing(odd_docs), odd_docs)
    assert to_multiset(
        collect_retained_docs(bloom_filter.passing(odd_docs), odd_docs) + unmatched_docs
    ) == to_multiset(odd_rows())
    assert all(row.doc_id >= 5 for row in unmatched_docs)
    assert KeyBloomFilter(no_docs, "doc_id").passing(odd_docs).isEmpty()


def test_hash_filter_returns_indices_of_matching_hashes(spark):
    df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = HashBloomFilter(df.filter("id < 1000"), "hash")
    matched_indices = bloom_filter.passing(df.toArrow()["hash"].to_numpy())
    assert (matched_indices[:1_000] == np.arange(1_000)).all() and len(
        matched_indices
    ) < 1_010
