"""Test text counts against a pure-Python reference, and learned rules against held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from parcelstar.llm import queries
from parcelstar.llm.corpus import read_table
from parcelstar.llm.decision_list import first_matching_rule, learn_rules
from parcelstar.llm.quality import (
    evaluate_quality,
    filter_by_quality_rules,
    learn_quality_rules,
    text_counts,
)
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

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LABELS_SCHEMA = "doc_id long, quality int"
REPORT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def plain_counts(row: Doc) -> tuple:
    text = row.text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        row.doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_sample_corpus_counts_match_reference(spark, sample):
    report = queries.quality_verdicts(spark, sample).collect()
    assert to_multiset(row[:7] for row in report) == to_multiset(
        map(plain_counts, sample_rows(sample))
    )
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in report)


def test_rules_learned_from_few_labels_generalize_to_held_out_data(spark, sample):
    counts = text_counts(read_table(spark, sample, "documents"))
    labels = read_table(spark, sample, "labels")
    rules = learn_quality_rules(counts, labels.where("doc_id % 2 = 0"), max_rows=150)
    held_out = evaluate_quality(counts, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    evaluated = held_out.where(~col("base_failed")).toPandas()
    assert evaluated.kept[evaluated.quality == 1].mean() >= 0.99
    assert evaluated.kept[evaluated.quality == 0].mean() <= 0.1


def test_recovers_conjunctions_from_noisy_labels_and_applies_rules_in_order(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6_000, 4)), columns=list("abcd"))
    labels = (features.a > 0.7) & (features.b <= 0.5) | (features.c > 0.9)
    rules = learn_rules(features[:4_000], labels[:4_000] ^ (rng.random(4_000) < 0.03))
    assert {frozenset(c.statistic for c in rule.conditions) for rule in rules} == {
        frozenset("ab"),
        frozenset("c"),
    }

    held_out = spark.createDataFrame(features[4_000:].assign(truth=labels))
    evaluated = held_out.withColumn(
        "rule", first_matching_rule(rules, held_out)
    ).toPandas()
    assert (evaluated.rule.notna() == evaluated.truth).mean() > 0.99
    assert set(evaluated.rule[rules[0].covers(evaluated)]) == {str(rules[0])}


def test_learns_no_rules_from_noise_constant_features_or_single_class():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((2_000, 3)), columns=list("abc"))
    assert learn_rules(features, pd.Series(rng.random(2_000) < 0.1)) == []
    assert learn_rules(features * 0, features.a > 0.5) == []
    assert (
        learn_rules(features, features.a >= 0)
        == learn_rules(features, features.a < 0)
        == []
    )


def test_edge_case_rows_and_labels(spark):
    # Generate low-quality documents by uppercasing normal text.
    low_quality_rows = [
        Doc(100 + n, generate_text(100 + n, 70 + 25 * n).upper()) for n in range(6)
    ]
    rows = [
        *odd_rows(),
        *low_quality_rows,
        Doc(200, "same\n \nsame\n \nsame \r\nsame\n<|>"),
    ]
    labels = [(n, 1) for n in range(18)] * 2 + [
        (row.doc_id, 0) for row in low_quality_rows[1:]
    ]
    labels += [(None, 0), (5, None), (6, 0), (999, 0)]

    docs = documents(spark, rows)
    rules = learn_quality_rules(
        text_counts(docs), create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    evaluated = evaluate_quality(text_counts(docs), rules)
    assert to_multiset(evaluated.select(REPORT_COLUMNS)) == to_multiset(
        map(plain_counts, rows)
    )
    expected = [row for row in odd_rows() if not plain_counts(row)[-1]]
    assert to_multiset(
        collect_retained_docs(filter_by_quality_rules(docs, rules), docs)
    ) == to_multiset(expected)


def test_empty_input(spark, no_docs):
    assert (
        learn_quality_rules(
            text_counts(no_docs), create_small_dataframe(spark, [], LABELS_SCHEMA)
        )
        == []
    )
    assert evaluate_quality(text_counts(no_docs), []).collect() == []
