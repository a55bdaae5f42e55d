"""Test SimHash groups, the Hamming index and connected components against all-pairs comparison."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from parcelstar.llm import gray_index, queries
from parcelstar.llm.components import find_connected_components
from parcelstar.llm.keys import skew_safe_join, with_group_totals
from parcelstar.llm.simhash import drop_near_duplicates, near_duplicate_groups
from parcelstar.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    Doc,
    to_multiset,
    odd_rows,
    sample_rows,
    collect_retained_docs,
)
from tests.support import settings


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(members) for node, members in components.items()}


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return least_reachable(fingerprints, edges)


def reference_report(rows: list[Doc]) -> list[tuple]:
    fingerprints = [reference_simhash(row.text) for row in rows]
    groups = reference_groups(set(fingerprints), 3)
    ids_by_group = {}
    for row, fingerprint in zip(rows, fingerprints):
        ids_by_group.setdefault(groups[fingerprint], set()).add(row.doc_id)
    min_ids = {
        group: min(members - {None}, default=None)
        for group, members in ids_by_group.items()
    }
    return [
        (row.doc_id, fingerprint, min_ids[groups[fingerprint]])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_sample_corpus_groups_match_reference(spark, sample):
    expected = [
        (n, f"{fingerprint:016x}", min_id)
        for n, fingerprint, min_id in reference_report(sample_rows(sample))
    ]
    assert to_multiset(queries.simhash_groups(spark, sample)) == to_multiset(expected)


def test_edge_case_rows_match_reference(odd_docs):
    report = near_duplicate_groups(odd_docs).collect()
    actual = [
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in report
    ]
    assert to_multiset(actual) == to_multiset(reference_report(odd_rows()))
    assert {(22, 0, 20), (23, 0, 20)} <= set(actual)


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(odd_docs, capsys):
    result = drop_near_duplicates(odd_docs)
    result.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )

    retained = collect_retained_docs(result, odd_docs)
    report = reference_report(odd_rows())
    groups = reference_groups({fingerprint for _, fingerprint, _ in report}, 3)
    representatives = {
        (groups[fingerprint], min_id) for _, fingerprint, min_id in report
    }
    assert to_multiset(
        (groups[reference_simhash(row.text)], row.doc_id) for row in retained
    ) == to_multiset(representatives)
    assert set(retained) <= set(odd_rows())


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("distance", "page_size"), [(0, 64), (3, 7), (3, 5_000), (6, 100)]
)
def test_hamming_index_components_match_brute_force(spark, distance, page_size):
    rng, fingerprints = Random(distance), {0, 2**64 - 1, 2**63}
    for _ in range(400):
        fingerprint = rng.getrandbits(64)
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 4), 4)) for _ in range(400)
    }
    signed = {
        fingerprint - (fingerprint >> 63 << 64)
        for fingerprint in fingerprints | dense_cluster
    }

    fingerprints_df = create_small_dataframe(spark, zip(signed), "fingerprint long")
    edges = gray_index.find_hamming_edges(
        fingerprints_df, distance, page_size
    ).collect()
    assert least_reachable(signed, edges) == reference_groups(signed, distance)
    assert page_size < 5_000 or len(edges) < 4 * len(signed)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(100, 140), 40)
    edges = [
        *pairwise(chain),
        *((50, spoke) for spoke in range(90)),
        (-7, -7),
        (200, 201),
    ]
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        create_small_dataframe(spark, edges * 2, "one long, other long")
    )
    assert to_multiset(actual) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_is_spread_across_partitions_without_aqe(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, no_aqe_conf):
        totals_df = with_group_totals(df, "key", ["id"], count=(F.sum, lit(1)))
        for joined_df in (
            totals_df,
            skew_safe_join(df, df.groupBy("key").count(), "key", ["id"]),
        ):
            actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
            assert actual["count"].value_counts().to_dict() == {
                1: 20_000,
                10_000: 10_000,
            }
            assert actual.task.value_counts(normalize=True).max() < 0.1
