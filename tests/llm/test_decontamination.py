"""Test decontamination against brute-force tiling of all document-item pairs. Items are synthetic."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from parcelstar.llm import queries
from parcelstar.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_contamination,
)
from parcelstar.llm.tiling import find_greedy_tiles
from parcelstar.llm.words import splitmix64_hash
from parcelstar.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    Doc,
    to_multiset,
    documents,
    odd_rows,
    generate_text,
    sample_rows,
    collect_retained_docs,
)
from tests.support import source

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiles(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, "end of item"], [*doc, "end of document"], []

    def match_length(item_start: int, doc_start: int) -> int:
        return next(
            n for n in range(len(item)) if item[item_start + n] != doc[doc_start + n]
        )

    while True:
        matches = (
            (i, d, match_length(i, d))
            for i in range(len(item))
            for d in range(len(doc))
        )
        item_start, doc_start, length = max(matches, key=lambda tile: tile[2])
        if length < min_match:
            return tiles
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length] = ["used in item"] * length
        doc[doc_start : doc_start + length] = ["used in document"] * length


def test_greedy_tiles_match_brute_force():
    rng = Random(0)
    for _ in range(300):
        item, doc = (rng.choices(range(1, 4), k=rng.randrange(n)) for n in (25, 40))
        min_match = rng.randint(1, 4)
        hashed = (splitmix64_hash(np.array(tokens, int)) for tokens in (item, doc))
        assert find_greedy_tiles(*hashed, min_match) == reference_tiles(
            item, doc, min_match
        )


@pytest.mark.usefixtures("as_if_large")
def test_seed_join_finds_all_leaks_with_shared_templates(spark):
    rng = Random(1)
    config = TilingConfig(min_match=3, min_coverage=0.6, min_tokens=0)

    def random_words(count: int) -> list[str]:
        return rng.choices("abcde", k=count)

    template = "which of these is right".split()
    items = [template * (n % 2) + random_words(rng.randrange(1, 12)) for n in range(30)]
    texts = [
        random_words(20) + template * (n % 3 == 0) + random_words(25) for n in range(50)
    ]
    expected = set()
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        covered = sum(length for _, _, length in reference_tiles(item, text, 3))
        if 10 * covered >= 6 * len(item):
            expected.add((doc_id, item_id, covered / len(item)))

    docs = documents(spark, [Doc(n, " ".join(text)) for n, text in enumerate(texts)])
    benchmark = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    report = find_contamination(docs, benchmark, config).collect()
    assert {
        (n, leak.item_id, leak.coverage) for n, leaks in report for leak in leaks
    } == expected
    assert len(expected) > 50


def test_sample_corpus_contamination_matches_substring_search(spark, sample):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(text) for text in source("benchmark", sample).text]
    texts = {row.doc_id: normalize(row.text) for row in sample_rows(sample)}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    report = queries.benchmark_leaks(spark, sample)
    assert to_multiset(report.select("doc_id", "contaminated")) == to_multiset(expected)


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    words = re.findall(r"\w+", generate_text("item", 40, "cc"))
    item = " ".join(words)
    parts = [" ".join(words[n : n + 8]) for n in range(0, 40, 8)]
    contaminated = {
        Doc(100, f"{generate_text(100, 30_000)} {item}"): 1.0,
        Doc(101, " and then ".join(reversed(parts))): 1.0,
        Doc(102, "!! ".join(words).upper()): 1.0,
        Doc(None, f"{parts[4]} or {parts[0]} or {parts[2]}"): 0.6,
        Doc(3, " ".join(words[:20])): 0.5,
    }
    clean = [*odd_rows(), Doc(110, " ".join(words[:19])), Doc(111, f"{parts[0]} " * 9)]
    docs = documents(spark, [*clean, *contaminated, *contaminated])
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "tick tock"),
        (None, generate_text("new", 30)),
    ]
    benchmark = create_small_dataframe(spark, items, ITEMS_SCHEMA)

    report = find_contamination(docs, benchmark).collect()
    expected = [(row.doc_id, coverage) for row, coverage in contaminated.items()] * 2
    expected += [(row.doc_id,) for row in clean]
    assert to_multiset(
        (n, *(leak.coverage for leak in leaks)) for n, leaks in report
    ) == to_multiset(expected)
    assert to_multiset(
        collect_retained_docs(drop_contaminated(docs, benchmark), docs)
    ) == to_multiset(clean)


def test_empty_benchmark_or_corpus(spark, odd_docs, no_docs):
    report = find_contamination(
        odd_docs, create_small_dataframe(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert [row.leaks for row in report] == [[]] * len(odd_rows())
    assert find_contamination(
        no_docs, create_small_dataframe(spark, [(1, generate_text(1, 9))], ITEMS_SCHEMA)
    ).isEmpty()
