"""Token counting with a cache keyed by content digest, to avoid tokenizing a text twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, octet_length

from parcelstar.llm.bloom import KeyBloomFilter
from parcelstar.llm.keys import digest, skew_safe_join
from parcelstar.llm.tokenizer import TokenizerFile
from parcelstar.llm.workers import map_texts, utf8
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.session import materialize_to_parquet
from parcelstar.sources.files import Folder

CACHE_COLUMNS = "content_digest binary, n_tokens long, tokenizer_version string"


class TokenCountCache:
    """A Parquet table of token counts keyed by content digest and partitioned by tokenizer version.

    The table is append-only, and each row is valid regardless of which job wrote it. Interrupted or
    concurrent jobs can therefore leave missing or duplicate counts, but never incorrect ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read all cached counts."""
        if not Folder(self.spark, self.path).has("tokenizer_version=*"):
            return create_small_dataframe(self.spark, [], CACHE_COLUMNS)
        return self.spark.read.schema(CACHE_COLUMNS).parquet(self.path)

    def count(
        self,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        normalise: Callable[[Column], Column] = utf8,
    ) -> DataFrame:
        """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its normalised text.

        The default normalisation only encodes to UTF-8 and treats null as empty (zero tokens),
        because a byte-level tokenizer counts every variant of a text differently. Duplicate texts
        and rows are tokenized once, but all appear in the output. If there are no cache misses,
        the texts are scanned only once, to compute their digests.
        """
        content_df = docs.select(
            "doc_id", utf8(normalise(col("text"))).alias("content")
        )
        content_df = content_df.withColumn("content_digest", digest(col("content")))
        n_bytes = octet_length("content").cast("long").alias("n_bytes")
        digests_df = materialize_to_parquet(
            content_df.select("doc_id", n_bytes, "content_digest"), "digests"
        )

        lookup_df = digests_df.groupBy("content_digest").agg(
            F.count("*").alias("copies")
        )
        lookup_df = lookup_df.join(self._counts(tokenizer), "content_digest", "left")
        lookup_df = materialize_to_parquet(lookup_df, "wanted")
        if not lookup_df.filter(isnull("n_tokens")).isEmpty():
            self._append(
                _get_distinct_cache_misses(content_df.drop("doc_id"), lookup_df),
                tokenizer,
            )

        counts_df = skew_safe_join(
            digests_df, self._counts(tokenizer), "content_digest", ["doc_id"]
        )
        return counts_df.select("doc_id", "n_bytes", "n_tokens")

    def _counts(self, tokenizer: TokenizerFile) -> DataFrame:
        version_df = self.read().filter(col("tokenizer_version") == tokenizer.version)
        return version_df.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def _append(self, content_df: DataFrame, tokenizer: TokenizerFile) -> None:
        n_tokens = map_texts(
            lambda texts: tokenizer.encode(texts).value_lengths(),
            "long",
            "content",
            uses=tokenizer,
        )
        counts_df = content_df.select(
            "content_digest",
            n_tokens.alias("n_tokens"),
            lit(tokenizer.version).alias("tokenizer_version"),
        )
        counts_df.write.parquet(
            self.path, mode="append", partitionBy="tokenizer_version"
        )


def _get_distinct_cache_misses(
    content_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return one row of `content_df` for each digest in `lookup_df` with a null `n_tokens`.

    Bloom filters keep texts that are definitely uncached and unique, and drop those that are
    definitely cached, without a shuffle. Only the rest are shuffled for deduplication and lookup.
    """
    misses_df = lookup_df.filter(isnull("n_tokens"))
    cached_or_duplicate_df = lookup_df.filter(
        isnotnull("n_tokens") | (col("copies") > 1)
    )
    seen_filter = KeyBloomFilter(cached_or_duplicate_df, "content_digest")
    candidates_df = KeyBloomFilter(misses_df, "content_digest").passing(
        seen_filter.passing(content_df)
    )
    deduped_df = candidates_df.dropDuplicates(["content_digest"]).join(
        misses_df, "content_digest", "semi"
    )
    return seen_filter.failing(content_df).unionByName(deduped_df)
