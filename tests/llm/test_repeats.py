"""Test repeated passage detection and suffix arrays against brute-force references."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from parcelstar.llm import queries, repeats
from parcelstar.llm.repeats import find_repeats, remove_repeats
from parcelstar.llm.suffix_array import suffix_array
from parcelstar.llm.windows import split_into_chunks
from tests.llm.corpora import (
    Doc,
    to_multiset,
    documents,
    odd_rows,
    generate_text,
    sample_rows,
    collect_retained_docs,
)


def reference_repeats(rows: list[Doc], length: int) -> list[tuple]:
    texts = [(row.text or "").encode() for row in rows]
    windows = [
        [hash(t[n : n + length]) for n in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    report = []
    for row, text, doc_windows in zip(rows, texts, windows):
        removed = np.zeros(len(text), bool)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            removed[start : start + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        retained = np.frombuffer(text, np.uint8)[~removed].tobytes()
        report.append(
            (row.doc_id, len(text), tuple(map(tuple, spans.tolist())), retained)
        )
    return report


def reference_passages(rows: list[Doc], length: int) -> list[tuple]:
    texts = [tuple((row.text or "").encode().split()) for row in rows]
    windows = [[t[n : n + length] for n in range(len(t) - length + 1)] for t in texts]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    report = []
    for words, doc_windows in zip(texts, windows):
        covered = np.zeros(len(words), bool)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            covered[start : start + length] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        report.append(tuple(map(tuple, spans.tolist())))
    return report


def found(report) -> Counter:
    rows = report.collect()
    return to_multiset(
        (n, size, tuple(map(tuple, spans)), bytes(retained))
        for n, size, spans, retained in rows
    )


def test_suffix_array_matches_naive_sort():
    rng, fibonacci = Random(0), [[1], [1, 0]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    short_sequences = (
        list(symbols) for size in range(9) for symbols in product(range(3), repeat=size)
    )
    long_sequences = (rng.choices(range(-bound, bound), k=700) for bound in (1, 2, 400))
    for symbols in (*short_sequences, *long_sequences, fibonacci[-1], [5] * 500):
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        assert suffix_array(np.array(symbols, int)).tolist() == expected


def test_long_periodic_text_produces_few_chunks():
    assert len(split_into_chunks(b"abc" * 100_000, 400)) < 20


@pytest.mark.usefixtures("any_filter_size")
def test_sample_corpus_repeats_match_reference(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_repeats(sample_rows(sample), 400)
    ]
    word_counts = [
        sum(end - start for start, end in passages)
        for passages in reference_passages(sample_rows(sample), 50)
    ]
    expected = [
        (*row, n_passage_words) for row, n_passage_words in zip(expected, word_counts)
    ]
    assert to_multiset(queries.repeated_passages(spark, sample)) == to_multiset(
        expected
    )


def test_word_passage_below_byte_threshold_is_counted_but_not_removed(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(51))
    rows = [
        Doc(1, f"one {passage} 1"),
        Doc(2, f"two {passage} 2"),
        Doc(3, generate_text(3, 80)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.repeated_passages(spark, str(tmp_path))
    counts = report.select("doc_id", "n_removed", "n_passage_words")
    assert to_multiset(counts) == to_multiset([(1, 0, 51), (2, 0, 51), (3, 0, 0)])


def test_retained_bytes_are_extracted_without_scalar_python_udf(spark, capsys):
    shared = generate_text("shared", 100)
    other = generate_text("other", 100)
    # Each pair of non-ASCII characters shares one of its two UTF-8 bytes.
    rows = [
        Doc(1, f"one é{shared}ä and {other}"),
        Doc(2, f"{other}, ©{shared}ö"),
        Doc(3, shared),
    ]
    rows += [Doc(4, None), Doc(5, ""), Doc(6, generate_text(6, 100))]
    report = find_repeats(documents(spark, rows))
    assert found(report) == to_multiset(reference_repeats(rows, 400))
    report.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_edge_case_rows_and_repeats_at_length_threshold(spark):
    def embed_in_doc(doc_id: int, passage: str) -> Doc:
        return Doc(
            doc_id,
            str(doc_id % 10).join(
                [generate_text(doc_id, 30), passage, generate_text(-doc_id, 30)]
            ),
        )

    at_threshold = generate_text("x", 200)[:400]
    below_threshold = generate_text("y", 200)[:399]
    split_passage = generate_text("z", 200)[:400]
    rows = [
        *odd_rows(),
        *(
            embed_in_doc(100 + n, passage)
            for n, passage in enumerate([at_threshold] * 2 + [below_threshold] * 2)
        ),
        Doc(110, split_passage[:200]),
        Doc(111, split_passage[200:]),
        Doc(112, split_passage),
        Doc(113, odd_rows()[30].text[65_000:66_500]),
    ]
    report = found(find_repeats(documents(spark, rows)))
    assert report == to_multiset(reference_repeats(rows, 400))
    removed = {doc_id: size - len(retained) for doc_id, size, _, retained in report}
    assert [removed[n] for n in (100, 101, 102, 103, 112, 113)] == [
        400,
        400,
        0,
        0,
        0,
        1_500,
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("length", "max_bucket_bytes"), [(14, 10**6), (60, 200)])
def test_finds_dense_repeats_with_and_without_bucket_splitting(
    spark, length, max_bucket_bytes
):
    rng = Random(length)

    def random_text(size: int) -> str:
        return "".join(rng.choices("a\0", k=size))

    shared = random_text(length - 4)
    rows = [
        Doc(n, random_text(rng.randrange(70)) + shared + random_text(40))
        for n in range(120)
    ]
    report = find_repeats(documents(spark, rows), length, max_bucket_bytes)
    assert found(report) == to_multiset(reference_repeats(rows, length))


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    shared = generate_text("shared", 100)
    # Each pair of non-ASCII characters shares one of its two UTF-8 bytes.
    rows_with_repeats = [
        Doc(1, f"one é{shared}ä end"),
        Doc(2, f"two ©{shared}ö END"),
        Doc(3, f" {shared}\n"),
    ]
    unchanged_rows = [
        Doc(4, None),
        Doc(5, ""),
        Doc(None, generate_text(6, 200)),
        Doc(7, "x"),
        Doc(7, "x"),
    ]
    docs = documents(
        spark,
        [*rows_with_repeats, *unchanged_rows, *[Doc(8, generate_text(8, 100))] * 2],
    )
    retained = collect_retained_docs(remove_repeats(docs), docs)
    assert to_multiset(retained) == to_multiset(
        [Doc(1, "one  end"), Doc(2, "two  END"), *unchanged_rows]
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_word_passages_and_byte_spans_with_bucket_splitting(spark):
    rng = Random(7)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "é"]) + rng.choice("   \n") for _ in range(n_words)
        )

    shared = random_text(13)
    rows = [
        Doc(n, random_text(rng.randrange(20)) + shared + random_text(12))
        for n in range(100, 220)
    ]
    rows += [row for row in odd_rows() if row.doc_id != 30]
    report = find_repeats(documents(spark, rows), 36, 200, min_words=15).collect()
    assert to_multiset(
        (
            n,
            size,
            tuple(map(tuple, spans)),
            bytes(retained),
            tuple(map(tuple, passages)),
        )
        for n, size, spans, retained, passages in report
    ) == to_multiset(
        (*row, doc_passages)
        for row, doc_passages in zip(
            reference_repeats(rows, 36), reference_passages(rows, 15)
        )
    )


@pytest.mark.usefixtures("any_filter_size")
def test_large_duplicate_group_produces_about_one_span_per_chunk(spark, monkeypatch):
    text = generate_text("copied", 150)
    rows = [Doc(n, text) for n in range(1_000)]
    rows += [Doc(-n, f"{text[: 90 * n]}#{text[90 * n :]}") for n in range(1, 6)]
    rows += [
        Doc(2_000 + n, f"{n} {'abc' * 300} {generate_text(n, 80)}") for n in range(3)
    ]
    n_chunks = sum(len(split_into_chunks(row.text.encode(), 400)) for row in rows)
    original_merge, span_counts = repeats._merged, []

    def merge_spy(spans):
        span_counts.append(spans.count())
        return original_merge(spans)

    monkeypatch.setattr(repeats, "_merged", merge_spy)
    assert found(find_repeats(documents(spark, rows))) == to_multiset(
        reference_repeats(rows, 400)
    )
    assert span_counts[0] < 1.1 * n_chunks


def test_empty_input(no_docs):
    assert find_repeats(no_docs).collect() == []
