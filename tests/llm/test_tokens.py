"""Tests for token files and cached token counts, using the tokenizer libraries as a reference."""

from __future__ import annotations

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelstar.llm import queries, tokenizer
from parcelstar.llm.corpus import BYTE_TOKENIZER, SENTENCEPIECE_MODEL
from parcelstar.llm.token_counts import TokenCountCache
from parcelstar.llm.token_files import ParquetLayout, TokenFiles
from parcelstar.llm.tokenizer import TokenizerFile
from tests.llm.corpora import (
    Doc,
    to_multiset,
    documents,
    odd_rows,
    sample_rows,
    tokenizer_path,
)

SPACES = "   \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000"
FRAGMENTS = [*SPACES, *"aaBB7.,!@[\n'é漢👍", "'s", "<|endoftext|>", " the"]


def reference_token_ids(
    texts: list[str | None], name: str = BYTE_TOKENIZER
) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def reference_counts(rows: list[Doc], name: str = BYTE_TOKENIZER) -> list[tuple]:
    encoded = reference_token_ids([row.text for row in rows], name)
    return [
        (r.doc_id, len((r.text or "").encode()), len(ids))
        for r, ids in zip(rows, encoded)
    ]


@pytest.fixture(scope="module")
def byte_tokenizer(spark) -> TokenizerFile:
    return TokenizerFile.load(spark, BYTE_TOKENIZER)


@pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, "word_bpe_49k.json", SENTENCEPIECE_MODEL]
)
def test_word_cache_does_not_change_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 500)
    rng = Random(0)
    tokenizer_file = TokenizerFile.load(spark, tokenizer_path(name))
    for size in (0, 1, 4_000, 4_000):
        texts = ["".join(rng.choices(FRAGMENTS, k=i % 12)) for i in range(size + 1)]
        assert tokenizer_file.encode(
            list(map(str.encode, texts))
        ).to_pylist() == reference_token_ids(texts, name)


def test_sample_corpus_token_files_and_counts_match_reference(spark, sample, tmp_path):
    rows = sorted(sample_rows(sample))
    sequences = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids([row.text for row in rows])
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (r.doc_id, offset, len(ids), zlib.crc32(ids))
        for r, offset, ids in zip(rows, offsets, sequences)
    ]
    assert to_multiset(
        queries.token_id_files(spark, sample, str(tmp_path / "ids"))
    ) == to_multiset(expected)
    for path in tmp_path.glob("ids/*.parquet"):
        assert (
            "RLE_DICTIONARY" in pq.read_metadata(path).row_group(0).column(4).encodings
        )

    sizes = [
        (r.doc_id, len(r.text.encode()), len(ids) - 1)
        for r, ids in zip(rows, sequences)
    ]
    assert to_multiset(queries.token_counts(spark, sample)) == to_multiset(
        (*s, s[2] > 1_024) for s in sizes
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_case_rows_round_trip_sorted_with_configured_parquet_layout(
    spark, odd_docs, byte_tokenizer, tmp_path, encoding, stored_as
):
    layout = ParquetLayout(encoding, file_rows=9, row_group_bytes=2_000, page_rows=2)
    token_files = TokenFiles(spark, str(tmp_path / "ids"))
    token_files.write(odd_docs, byte_tokenizer, 50_256, ["lang"], layout)

    paths = sorted(tmp_path.glob("ids/*.parquet"))
    stored_rows = [row for path in paths for row in pq.read_table(path).to_pylist()]
    encoded = reference_token_ids([row.text for row in odd_rows()])
    expected = [
        (row.doc_id, row.lang, *ids, 50_256) for row, ids in zip(odd_rows(), encoded)
    ]
    assert to_multiset(
        (row["doc_id"], row["lang"], *row["ids"]) for row in stored_rows
    ) == to_multiset(expected)
    doc_ids = [row["doc_id"] for row in stored_rows]
    sizes = [len(row["ids"]) for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert to_multiset(token_files.index()) == to_multiset(
        zip(doc_ids, accumulate(sizes, initial=0), sizes)
    )

    footers = [pq.read_metadata(path) for path in paths]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(paths) > 3
    encodings = {name for group in row_groups for name in group.column(3).encodings}
    assert stored_as in encodings and ("RLE_DICTIONARY" in encodings) == (
        encoding == "dictionary"
    )
    assert all(
        g.column(0).has_column_index and g.column(3).has_offset_index
        for g in row_groups
    )


def test_reads_use_column_pruning_and_predicate_pushdown(
    spark, odd_docs, byte_tokenizer, tmp_path, capsys
):
    token_files = TokenFiles(spark, str(tmp_path / "ids")).write(
        odd_docs, byte_tokenizer, 0
    )
    token_files.index().explain("formatted")
    assert "ids:array" not in capsys.readouterr().out
    token_files.read().filter("doc_id = 25").explain("formatted")
    assert "EqualTo(doc_id,25)" in capsys.readouterr().out


@pytest.mark.usefixtures("any_filter_size")
def test_cache_encodes_each_distinct_text_once_per_tokenizer(
    spark, odd_docs, byte_tokenizer, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path))
    initial_rows = odd_rows()[:25]
    distinct_count = len({row.text or "" for row in odd_rows()})
    initial_counts_df = cache.count(documents(spark, initial_rows), byte_tokenizer)
    assert to_multiset(initial_counts_df) == to_multiset(reference_counts(initial_rows))
    assert to_multiset(cache.count(odd_docs, byte_tokenizer)) == to_multiset(
        reference_counts(odd_rows())
    )
    assert cache.read().count() == distinct_count

    paths_before = set(tmp_path.rglob("*"))
    assert to_multiset(cache.count(odd_docs, byte_tokenizer)) == to_multiset(
        reference_counts(odd_rows())
    )
    assert set(tmp_path.rglob("*")) == paths_before

    sentencepiece_counts_df = cache.count(
        odd_docs, TokenizerFile.load(spark, SENTENCEPIECE_MODEL)
    )
    assert to_multiset(sentencepiece_counts_df) == to_multiset(
        reference_counts(odd_rows(), SENTENCEPIECE_MODEL)
    )
    assert cache.read().count() == 2 * distinct_count


def test_texts_equal_after_normalization_share_cache_entry(
    spark, byte_tokenizer, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path))
    docs_df = documents(spark, [Doc(1, "one two"), Doc(2, "  one two ")])
    assert to_multiset(cache.count(docs_df, byte_tokenizer, trim)) == to_multiset(
        [(1, 7, 2), (2, 7, 2)]
    )
    assert cache.read().count() == 1


def test_empty_input_returns_empty_index_and_counts(
    spark, no_docs, byte_tokenizer, tmp_path
):
    token_files = TokenFiles(spark, str(tmp_path / "ids")).write(
        no_docs, byte_tokenizer, 0
    )
    assert token_files.index().collect() == []
    cache = TokenCountCache(spark, str(tmp_path / "counts"))
    assert cache.count(no_docs, byte_tokenizer).collect() == []
