"""Test the corpus pipeline end to end, from documents to token IDs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from parcelstar.llm.corpus import SENTENCEPIECE_MODEL
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.sources.tables import Table
from tests.llm.corpora import (
    Doc,
    to_multiset,
    documents,
    odd_rows,
    generate_text,
    collect_retained_docs,
    tokenizer_path,
)

BENCHMARK_ITEM = generate_text("a made-up exam question", 30)


def write_corpus(docs: DataFrame, data_dir: Path) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = create_small_dataframe(
        docs.sparkSession, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_each_stage_and_reuses_output_on_rerun(spark, tmp_path):
    passage = generate_text("passage", 80)
    unique_texts = [generate_text(f"own {n}", 150) for n in range(3)]
    injected_rows = [Doc(40 + n, f"{unique_texts[n]}{n}{passage}") for n in range(2)]
    injected_rows.append(Doc(42, f"{unique_texts[2]} {BENCHMARK_ITEM}"))
    docs = documents(spark, [*odd_rows(), *injected_rows])
    data_dir = write_corpus(docs, tmp_path)
    output_dir = str(tmp_path / "stages")
    encoded = corpus_pipeline.run_pipeline(spark, data_dir, output_dir).collect()

    tables = [Table.at(spark, output_dir, name) for name, _ in corpus_pipeline.STAGES]
    stage_outputs = [
        to_multiset(collect_retained_docs(table.read(), docs)) for table in tables[:-1]
    ]
    stage_inputs = [to_multiset([*odd_rows(), *injected_rows]), *stage_outputs]
    affected_ids = [
        {row[0] for row in before - after}
        for before, after in zip(stage_inputs, stage_outputs)
    ]
    assert {20, 21, 22, 23, 24} <= affected_ids[0] <= set(range(20, 28))
    assert {3, 28, None} <= affected_ids[1] <= {3, 28, 29, None}
    assert {31, 32, 40, 41} <= affected_ids[2] <= {15, 29, 31, 32, 40, 41}
    assert affected_ids[3] == {42}
    assert (
        Doc(40, f"{unique_texts[0]}0") in stage_outputs[3]
        and odd_rows()[30] in stage_outputs[3]
    )

    library = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))
    assert to_multiset(
        (r.doc_id, library.decode(r.ids)) for r in encoded
    ) == to_multiset(r[:2] for r in stage_outputs[3])
    assert corpus_pipeline.run_pipeline(spark, data_dir, output_dir).count() == len(
        encoded
    )
    assert [table.version for table in tables] == [1] * 5


def test_removes_repeated_fifty_word_passages_regardless_of_byte_length(spark):
    at_threshold, below_threshold = (
        " ".join(f"{c}{n}" for n in range(k)) for c, k in [("é", 50), ("b", 49)]
    )
    rewrapped = at_threshold.replace(" ", "\r\n", 7)
    long_word = generate_text("word", 100).replace(" ", "-")
    assert len(rewrapped.encode()) < 400 < len(long_word)
    unchanged_rows = [
        Doc(4, f"four {below_threshold} 4"),
        Doc(5, f"five {below_threshold} 5"),
        Doc(6, None),
    ]
    rows_with_repeats = [
        Doc(1, f"one {at_threshold} 1{long_word}"),
        Doc(2, f"two\t{rewrapped}\n2{long_word}"),
        Doc(3, f"{at_threshold}\n"),
    ]
    docs = documents(spark, [*rows_with_repeats, *unchanged_rows])
    retained = collect_retained_docs(
        corpus_pipeline.deduplicate_passages(spark, docs, ""), docs
    )
    assert to_multiset(retained) == to_multiset(
        [Doc(1, "one  1"), Doc(2, "two\t\n2"), *unchanged_rows]
    )


def test_empty_input(spark, no_docs, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, write_corpus(no_docs, tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        0,
    )
