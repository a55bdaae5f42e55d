"""Tests for state cached in Python workers across jobs."""

from __future__ import annotations

import gc

from parcelstar.llm.corpus import SENTENCEPIECE_MODEL
from parcelstar.llm.sentence_pieces import encode_documents
from parcelstar.llm.tokenizer import TokenizerFile, WordByWord
from parcelstar.llm.workers import kept_while_used, map_texts


def test_encoder_word_cache_does_not_leak_across_jobs(spark):
    def count_live_encoders(texts: list[bytes]) -> list[int]:
        return [sum(type(obj) is WordByWord for obj in gc.get_objects())] * len(texts)

    num_tasks = 2 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    encode_documents(docs_df, TokenizerFile.load(spark, SENTENCEPIECE_MODEL)).collect()
    encoder_counts = docs_df.select(
        map_texts(count_live_encoders, "int", "text")
    ).collect()
    assert [count for (count,) in encoder_counts] == [0] * num_tasks


def test_cached_value_is_reused_until_key_changes():
    cached_build = kept_while_used(lambda key: [key])
    first = cached_build("one")
    assert cached_build("one") is first
    assert cached_build("other") == ["other"]
    assert cached_build("one") is not first
