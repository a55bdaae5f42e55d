"""Corpus jobs with default settings, each run on the full `documents` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from parcelstar.functions.columns import is_true
from parcelstar.llm.corpus import BYTE_TOKENIZER, SENTENCEPIECE_MODEL, read_table
from parcelstar.llm.decontamination import find_contamination
from parcelstar.llm.language import identify_languages, train_language_model
from parcelstar.llm.licenses import scan_licenses
from parcelstar.llm.quality import evaluate_quality, learn_quality_rules, text_counts
from parcelstar.llm.repeats import MIN_PASSAGE_WORDS, find_repeats
from parcelstar.llm.sentence_pieces import encode_documents
from parcelstar.llm.sharding import assign_shards
from parcelstar.llm.simhash import near_duplicate_groups
from parcelstar.llm.token_counts import TokenCountCache
from parcelstar.llm.token_files import TokenFiles, ids_crc32
from parcelstar.llm.tokenizer import TokenizerFile
from parcelstar.llm.workers import utf8
from parcelstar.session import new_scratch_path, materialize_to_parquet


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, usage category, and matched sentence IDs."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeated substrings of 400+ bytes and hash the remaining content.

    `n_passage_words` counts words in repeated passages of 50+ words, which may be under 400 bytes.
    """
    repeats = find_repeats(
        read_table(spark, data_dir, "documents"), min_words=MIN_PASSAGE_WORDS
    )
    n_passage_words = aggregate(
        "passages", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_passage_words.cast("long").alias("n_passage_words"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and results for base rules and rules learned from `labels`."""
    counts = materialize_to_parquet(
        text_counts(read_table(spark, data_dir, "documents")), "text-counts"
    )
    rules = learn_quality_rules(counts, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(counts, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to byte-balanced shards, partitioned by language, source and length.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move the
    shard boundaries.
    """
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32(utf8("text")).alias("text_crc32")
    return assign_shards(
        docs, ["lang", "source", "n_chars"], checksum, shards=shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 0,
) -> DataFrame:
    """Write all token IDs to Parquet and read back each document's location, length and checksum."""
    files = TokenFiles(spark, output_dir or new_scratch_path(spark, "token-ids"))
    docs = read_table(spark, data_dir, "documents")
    metadata_cols = [name for name in ("lang", "source") if name in docs.columns]
    files.write(docs, TokenizerFile.load(spark, tokenizer), end_id, metadata_cols)
    return files.index(ids_crc32("ids").alias("ids_crc32"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, TokenizerFile.load(spark, model))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with `benchmark` items and report the highest-coverage item."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    top_match = get("leaks", 0)
    return find_contamination(*tables).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        top_match["item_id"].alias("item_id"),
        coalesce(top_match["coverage"], lit(0.0)).alias("coverage"),
        zeroifnull(array_size(top_match["tiles"])).alias("n_tiles"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, excluding the 25% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_true(crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a `limit`-token context.

    Runs that share a `cache_dir` only tokenize texts that are not already cached.
    """
    cache = TokenCountCache(spark, cache_dir or new_scratch_path(spark, "token-counts"))
    docs = read_table(spark, data_dir, "documents")
    counts = cache.count(docs, TokenizerFile.load(spark, tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > limit)
