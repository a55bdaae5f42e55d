"""Pipeline that converts raw documents into token IDs for language model training.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.llm.corpus import SENTENCEPIECE_MODEL, read_table
from parcelstar.llm.decontamination import drop_contaminated
from parcelstar.llm.language import filter_identified_documents, train_language_model
from parcelstar.llm.repeats import MIN_PASSAGE_WORDS, remove_repeats
from parcelstar.llm.sentence_pieces import encode_documents
from parcelstar.llm.simhash import drop_near_duplicates
from parcelstar.llm.tokenizer import TokenizerFile
from parcelstar.session import materialize_to_parquet
from parcelstar.sources.tables import Table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the languages learned from the `lang` labels.

    Drops null texts, empty texts and texts with no letters. Unlabeled rows are also classified.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 50 words; drop documents left empty."""
    return remove_repeats(docs, min_words=MIN_PASSAGE_WORDS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `doc_id`, `ids`, `n_tokens` and a round-trip flag."""
    return encode_documents(docs, TokenizerFile.load(spark, SENTENCEPIECE_MODEL))


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    If `output_dir` is set, each stage writes to its own subdirectory and an interrupted run resumes
    after the last completed stage. Otherwise, outputs last only for the application's lifetime.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output_dir is None:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
        else:
            table = Table.at(spark, output_dir, name)
            docs = (
                table if table.exists() else table.replace(stage(spark, docs, sf_dir))
            ).read()
    return docs
