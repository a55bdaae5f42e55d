"""Test language identification on held-out text, and forward-backward against brute force."""

from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from parcelstar.llm import queries
from parcelstar.llm.chains import expected_transitions, forward_backward
from parcelstar.llm.language import (
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from parcelstar.llm.language_model import LanguageCRF
from tests.llm.corpora import (
    SYLLABLES,
    Doc,
    to_multiset,
    documents,
    odd_rows,
    generate_text,
    collect_retained_docs,
)
from tests.support import source


def has_letter(row: Doc) -> bool:
    return any(map(str.isalpha, row.text or ""))


@pytest.fixture(scope="module")
def model(odd_docs) -> LanguageCRF:
    return train_language_model(odd_docs)


def test_forward_backward_sums_over_all_label_sequences():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 1, 8, 8, 13, 15])
    scores = 2 * rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((15, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    posteriors = forward_backward(scores, bounds, transitions)
    non_start_positions = np.setdiff1d(np.arange(15), bounds)
    assert posteriors.marginals == pytest.approx(marginals, abs=1e-5)
    assert expected_transitions(
        posteriors, non_start_positions, transitions
    ) == pytest.approx(transition_counts, abs=1e-4)


def test_sample_corpus_held_out_accuracy(spark, sample):
    report = (
        queries.document_languages(spark, sample)
        .toPandas()
        .merge(source("documents", sample))
    )
    assert list(report.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in report.doc_id
    ]
    assert len(report) == 1_000 and report.score.between(0, 1).all()
    assert (report.lang_pred == report.lang)[report.held_out].mean() >= 0.99


def test_detects_language_switches_at_exact_word_offsets(spark, model):
    spans = [("aa", 0, 30), ("cc", 30, 6), ("bb", 36, 14), ("aa", 50, 50)]
    text = " ".join(
        generate_text(f"new {start}", count, lang) for lang, start, count in spans
    )
    (prediction,) = identify_languages(
        documents(spark, [Doc(1, text, "bb")]), model
    ).collect()
    assert list(map(tuple, prediction.spans)) == spans
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(0.8, abs=0.01),
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_identifies_languages_of_edge_case_rows(odd_docs, model):
    for row, prediction in zip(
        odd_rows(), identify_languages(odd_docs, model).collect(), strict=True
    ):
        assert prediction.doc_id == row.doc_id
        if not has_letter(row):
            assert prediction[1:] == ("und", 0.0, [])
        else:
            assert prediction.lang_pred in SYLLABLES and 1 / 3 <= prediction.score <= 1
            assert prediction.lang_pred == row.lang or row.doc_id not in range(18)


def test_filter_drops_texts_without_letters_or_dominant_language(spark, model):
    mixed = Doc(50, " ".join(generate_text(50, 40, lang) for lang in SYLLABLES))
    rows = [*odd_rows()[:25], mixed]
    docs = documents(spark, rows)
    assert to_multiset(
        collect_retained_docs(filter_identified_documents(docs, model), docs)
    ) == to_multiset(filter(has_letter, rows[:-1]))
    single_language_df = filter_identified_documents(docs, model, languages=["bb"])
    assert to_multiset(collect_retained_docs(single_language_df, docs)) == to_multiset(
        row for row in rows if row.lang == "bb"
    )


def test_model_is_independent_of_partitioning(odd_docs, model):
    assert (
        train_language_model(odd_docs.repartition(5)).weights == model.weights
    ).all()


def test_single_language_or_empty_training_data(odd_docs, no_docs):
    single_language_model = train_language_model(odd_docs.where("lang = 'cc'"))
    predictions = identify_languages(odd_docs, single_language_model).select(
        "lang_pred", "score"
    )
    assert set(to_multiset(predictions)) == {("cc", 1.0), ("und", 0.0)}

    empty_model = train_language_model(no_docs)
    assert {
        row.lang_pred for row in identify_languages(odd_docs, empty_model).collect()
    } == {"und"}
    assert filter_identified_documents(odd_docs, empty_model).count() == sum(
        map(has_letter, odd_rows())
    )
    assert identify_languages(no_docs, single_language_model).collect() == []
