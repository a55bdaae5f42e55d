"""Exact substring deduplication across a corpus using suffix arrays.

No corpus-wide suffix array is needed. Texts are split into chunks such that identical windows fall
in chunks with the same seed (see `windows`). Spark drops chunks whose seed occurs only once and
buckets the rest by seed. Each task then builds suffix arrays over the distinct chunks in its
buckets, in batches of about 1 MiB.

Word-level passages use the same search. Each text gets a second representation (`form`) with a
fixed-width code per word, so a fixed number of words is also a fixed-size byte window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from parcelstar.functions.columns import nested_literal
from parcelstar.llm.bloom import KeyBloomFilter
from parcelstar.llm.keys import document_key, unique_column_name
from parcelstar.llm.windows import split_into_chunks, find_repeated_runs, seed_bytes
from parcelstar.llm.word_codes import CODE_BYTES, to_byte_spans, encode_word_codes
from parcelstar.llm.workers import map_partitions, map_texts, utf8
from parcelstar.session import materialize_to_parquet

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 50
MAX_BUCKET_BYTES = 256 * 2**10
SUFFIX_ARRAY_BATCH_BYTES = 2**20
BANDS_PER_SPLIT = 8

AS_BYTES, AS_WORDS = 0, 1

CHUNKS_TYPE = "array<struct<bucket: long, start: int, size: int, anchor: int, reach: int, form: int>>"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, repeated `spans`, and the remaining bytes (`kept`) for each row.

    A byte of the UTF-8 text is in a span if it belongs to a substring of `min_bytes` bytes that
    also occurs at another position, in the same row or any other. All occurrences are marked,
    including the first, so duplicate rows match each other regardless of ID. Spans are maximal,
    sorted and end-exclusive. Null or short text has no spans. `max_bucket_bytes` only affects how
    the work is distributed.

    Setting `min_words` adds a `passages` column with the spans, in word offsets, covered by
    repeated sequences of that many words, regardless of byte length. Other columns are unaffected.
    See the `word_codes` module for how words are split and compared.
    """
    search = _RepeatSearch(min_bytes, min_words, max_bucket_bytes)
    docs_with_spans = _with_spans(
        docs.select("doc_id", "text"), "spans", "passages", search
    )
    return docs_with_spans.select(
        "doc_id",
        octet_length(utf8("text")).cast("long").alias("n_bytes"),
        "spans",
        _bytes_between_spans(utf8("text"), col("spans")).alias("kept"),
        *(["passages"] if min_words else []),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove the spans and passages found by `find_repeats`, updating `n_chars` if present.

    A multibyte character that partly overlaps a span is removed entirely. Modified rows left with
    only whitespace are dropped. Rows without repeats, including null or empty texts, are unchanged.
    """
    spans = unique_column_name(docs, "spans")
    passages = unique_column_name(docs, "passages")
    docs_with_spans = _with_spans(
        docs, spans, passages, _RepeatSearch(min_bytes, min_words, MAX_BUCKET_BYTES)
    )
    has_repeats = size(spans) + size(passages) > 0
    content = when(has_repeats, utf8("text"))
    remaining_bytes = _bytes_outside_spans(
        content, col(spans), col(passages), whole_characters=True
    )
    deduped_df = docs_with_spans.withColumn(
        "text", coalesce(remaining_bytes.cast("string"), "text")
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(has_repeats, n_chars).otherwise(col("n_chars"))
        )
    return deduped_df.filter(~has_repeats | col("text").rlike(r"\S")).drop(
        spans, passages
    )


def _empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def _with_spans(
    docs: DataFrame, byte_spans_col: str, word_spans_col: str, search: _RepeatSearch
) -> DataFrame:
    raw_spans = search.spans(
        _find_candidate_chunks(docs, search), search.offsets_per_anchor
    )
    if search.min_words:
        raw_spans = _to_word_spans(raw_spans, search.min_words)
    join_key = unique_column_name(docs, "owner")
    spans = materialize_to_parquet(_merged(raw_spans), "spans").toDF(
        join_key, byte_spans_col, word_spans_col
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    bloom_filter = KeyBloomFilter(spans, join_key)
    # Force a sort-merge join: the spans grow with the corpus and compress so well that Spark would
    # underestimate their size.
    return (
        bloom_filter.passing(keyed_docs)
        .join(spans.hint("merge"), join_key, "left")
        .unionByName(bloom_filter.failing(keyed_docs), allowMissingColumns=True)
        .withColumns(
            {
                name: coalesce(name, _empty_spans())
                for name in (byte_spans_col, word_spans_col)
            }
        )
        .drop(join_key)
    )


def _find_candidate_chunks(docs: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Return chunks whose seed occurs more than once; only these can contain a repeated window."""
    texts = docs.select(document_key().alias("owner"), "text")
    chunks_expr = map_texts(
        lambda batch: [search.pieces(text) for text in batch], CHUNKS_TYPE, "text"
    )
    chunks_by_doc = materialize_to_parquet(
        texts.select("owner", chunks_expr.alias("pieces")), "seeds"
    )
    copies = when(col("reach") > 0, 2).otherwise(1)
    chunks = chunks_by_doc.select("owner", inline("pieces")).withColumn(
        "salt", pmod(F.hash("owner", "start"), lit(64))
    )
    # Track the salts in use as a bitmask, so only frequent seeds explode into many rows.
    salt_bit = call_function("shiftleft", lit(1).cast("long"), col("salt"))
    salts = F.filter(sequence(lit(0), lit(63)), lambda salt: getbit("salts", salt) == 1)
    repeated_seeds = (
        chunks.groupBy("bucket")
        .agg(F.sum(copies).alias("copies"), bit_or(salt_bit).alias("salts"))
        .filter(col("copies") > 1)
        .select("bucket", explode(salts).alias("salt"))
    )
    chunk_struct = struct("bucket", "start", "size", "anchor", "reach", "form")
    candidates = (
        chunks.join(repeated_seeds, ["bucket", "salt"], "semi")
        .groupBy("owner")
        .agg(collect_set(chunk_struct).alias("pieces"))
    )

    def with_content(content: Column, form: Column) -> Column:
        form_chunks = F.filter("pieces", lambda chunk: chunk["form"] == form)
        return transform(
            form_chunks,
            lambda chunk: chunk.withField(
                "content", content.substr(chunk["start"] + 1, chunk["size"])
            ),
        )

    candidates = materialize_to_parquet(candidates, "candidates")
    candidate_docs = (
        KeyBloomFilter(candidates, "owner").passing(texts).join(candidates, "owner")
    )
    forms = [utf8("text")]
    if search.min_words:
        codes = map_texts(
            lambda batch: [encode_word_codes(text) for text in batch], "binary", "text"
        )
        candidate_docs = candidate_docs.withColumn("codes", codes)
        forms = [*forms, col("codes")]
    # Wrap the text in an array so it is converted to bytes once rather than once per chunk.
    chunks_with_content = flatten(transform(array(*forms), with_content))
    return candidate_docs.select("owner", inline(chunks_with_content)).withColumn(
        "copies", copies
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed search for repeated windows of `min_bytes` and, optionally, `min_words`."""

    min_bytes: int
    min_words: int | None
    max_bucket_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("A repeat has at least one byte")
        if self.min_words is not None and self.min_words < 1:
            raise ValueError("A passage has at least one word")

    @property
    def lengths(self) -> list[int]:
        """Window lengths in bytes, indexed by form."""
        return [
            self.min_bytes,
            *([self.min_words * CODE_BYTES] if self.min_words else []),
        ]

    @property
    def offsets_per_anchor(self) -> int:
        return max(length - seed_bytes(length) + 1 for length in self.lengths)

    def pieces(self, text: bytes) -> list[tuple]:
        """Run `split_into_chunks` on each form of the text and append the form to each tuple."""
        return [
            (*chunk, form)
            for form, length in enumerate(self.lengths)
            for chunk in split_into_chunks(
                encode_word_codes(text) if form == AS_WORDS else text, length
            )
        ]

    def spans(self, chunks: DataFrame, band_width: int) -> DataFrame:
        """Return (`owner`, `form`, `start`, `end`) rows covering the repeated windows in `chunks`.

        Each chunk holds the `content` at offset `start` of document `owner`. The windows in one
        `bucket` have at most `band_width` distinct anchor offsets.
        """
        balanced_chunks = self._spread(chunks, band_width)
        location = struct("owner", "start", "reach").alias("place")
        search_cols = ["form", "content", "anchor", "copies", location]
        bucketed_chunks = balanced_chunks.filter(~col("is_copy")).select(
            "bucket", *search_cols
        )
        sorted_chunks = bucketed_chunks.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        # Duplicates already carry an occurrence count and need no other chunk, so each gets its
        # own bucket and skips the shuffle.
        duplicate_chunks = balanced_chunks.filter("is_copy").select(
            monotonically_increasing_id().alias("bucket"), *search_cols
        )
        return self._search_buckets(sorted_chunks).union(
            self._search_buckets(duplicate_chunks)
        )

    def _spread(self, chunks: DataFrame, band_width: int) -> DataFrame:
        """Rebalance skewed buckets while preserving every window and its location.

        In an oversized bucket, such as one for a common line, all but one of each set of identical
        chunks are flagged `is_copy`. The rest are split into narrower bands and rebalanced
        recursively.
        """
        chunks = materialize_to_parquet(
            chunks.withColumn("size", octet_length("content")), "pieces"
        )
        is_skewed = F.sum("size") > greatest(lit(self.max_bucket_bytes), F.max("size"))
        bucket_stats = chunks.groupBy("bucket").agg(is_skewed.alias("is_crowded"))
        skewed_buckets = materialize_to_parquet(
            bucket_stats.filter("is_crowded").select("bucket"), "crowded"
        )
        chunks = chunks.drop("size").withColumn("is_copy", lit(False))
        if skewed_buckets.count() == 0:
            return chunks

        # The Bloom filter selects whole buckets, so a false positive only causes an extra split.
        skew_filter = KeyBloomFilter(skewed_buckets, "bucket")
        skewed_chunks = materialize_to_parquet(
            _flag_duplicate_chunks(skew_filter.passing(chunks)), "crowd"
        )
        # At band width 1 the bucket key is the hash of a full window, so only one chunk remains.
        if band_width > 1:
            next_band_width = -(-band_width // BANDS_PER_SPLIT)
            subchunks = self._split(
                skewed_chunks.filter(~col("is_copy")), next_band_width
            )
            skewed_chunks = skewed_chunks.filter("is_copy").unionByName(
                self._spread(subchunks, next_band_width)
            )
        return skew_filter.failing(chunks).unionByName(skewed_chunks)

    def _split(self, chunks: DataFrame, band_width: int) -> DataFrame:
        """Split chunks into bands by the anchor offsets of their windows.

        All windows in a band share a substring nearly as long as a window. Identical windows have
        the same band and substring, so hashing both gives a finer bucket key that colocates them.
        """
        anchor = col("anchor")
        content = col("content")
        band_index = col("band")
        window_length = get(nested_literal(self.lengths, "array<int>"), "form")
        min_offset = anchor - octet_length(content) + window_length
        band_indices = sequence(
            (min_offset / band_width).cast("int"), (anchor / band_width).cast("int")
        )
        band_min = greatest(band_index * band_width, min_offset)
        band_max = least(band_index * band_width + band_width - 1, anchor)
        shared_substring = content.substr(
            anchor - band_index * band_width + 1, window_length - band_width + 1
        )
        return chunks.withColumn("band", explode(band_indices)).select(
            "owner",
            "form",
            xxhash64(band_index, shared_substring).alias("bucket"),
            (col("start") + anchor - band_max).alias("start"),
            band_max.alias("anchor"),
            "reach",
            content.substr(
                anchor - band_max + 1, band_max - band_min + window_length
            ).alias("content"),
            "copies",
        )

    def _search_buckets(self, sorted_chunks: DataFrame) -> DataFrame:
        owner_type = (
            sorted_chunks.schema["place"].dataType["owner"].dataType.simpleString()
        )
        schema = f"owner {owner_type}, form int, start int, end int"
        return map_partitions(sorted_chunks, self._search_task, schema)

    def _search_task(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for bucket_batch in _batch_by_bucket(batches):
            for form in bucket_batch["form"].unique().to_pylist():
                chunks = bucket_batch.filter(pc.equal(bucket_batch["form"], form))
                doc_keys, starts, ends = _find_repeated_spans(
                    chunks, self.lengths[form]
                )
                yield doc_keys, np.full(len(doc_keys), form), starts, ends


def _flag_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Set `is_copy` on all but the first occurrence of a chunk, and count occurrences in `copies`.

    The first pass is salted so that no single task receives every occurrence of a frequent chunk.
    """

    def flag_duplicates(df: DataFrame, *extra_keys: Column) -> DataFrame:
        chunk_window = Window.partitionBy(
            "bucket", "form", "anchor", "content", *extra_keys
        )
        ordered_window = chunk_window.orderBy("owner", "start")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "is_copy": row_number().over(ordered_window) > 1,
                "copies": F.sum("copies").over(full_window),
            }
        )

    n_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flagged_df = flag_duplicates(chunks, pmod(xxhash64("owner", "start"), lit(n_salts)))
    return flagged_df.filter("is_copy").unionByName(
        flag_duplicates(flagged_df.filter(~col("is_copy")))
    )


def _find_repeated_spans(chunks: pa.Table, window_length: int) -> tuple:
    """Return the document keys, starts and ends of repeated-window runs in complete buckets."""
    contents = chunks["content"].combine_chunks().dictionary_encode()
    codes = contents.indices.to_numpy()
    anchors = np.zeros(len(contents.dictionary), np.int64)
    anchors[codes] = chunks["anchor"]
    copies = np.bincount(codes, chunks["copies"]).astype(np.int64)
    runs = find_repeated_runs(
        contents.dictionary.to_pylist(), anchors, copies, window_length
    )
    return _expand_runs_to_occurrences(*runs, codes, chunks["place"].combine_chunks())


def _batch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted chunks to about `SUFFIX_ARRAY_BATCH_BYTES` without splitting any bucket."""
    pending_batches = []
    for batch in batches:
        chunks = pa.Table.from_batches([*pending_batches, batch])
        buckets = chunks["bucket"].to_numpy()
        batch_indices = (
            pc.binary_length(chunks["content"]).to_numpy().cumsum()
            // SUFFIX_ARRAY_BATCH_BYTES
        )
        boundaries = np.unique(
            [
                0,
                *np.searchsorted(
                    buckets, buckets[np.flatnonzero(np.diff(batch_indices))]
                ),
            ]
        )
        yield from (chunks[start:end] for start, end in pairwise(boundaries))
        pending_batches = chunks[boundaries[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _expand_runs_to_occurrences(
    chunk_ids: np.ndarray,
    run_starts: np.ndarray,
    run_ends: np.ndarray,
    codes: np.ndarray,
    locations: pa.Array,
) -> tuple:
    """Expand runs within distinct chunks into document spans at each chunk's `locations`."""
    offsets = pa.array(
        np.searchsorted(chunk_ids, np.arange(len(codes) + 1)), pa.int32()
    )
    runs_by_location = pa.ListArray.from_arrays(
        offsets, np.arange(len(chunk_ids))
    ).take(codes)
    doc_keys, chunk_starts, extra_lengths = locations.take(
        runs_by_location.value_parent_indices()
    ).flatten()
    run_indices = runs_by_location.flatten().to_numpy()
    return (
        doc_keys,
        run_starts[run_indices] + chunk_starts,
        run_ends[run_indices] + chunk_starts + extra_lengths,
    )


def _to_word_spans(spans: DataFrame, min_words: int) -> DataFrame:
    """Convert word-code spans to word offsets, keeping only windows aligned to a code boundary.

    This must run before merging, or two accidental partial-code matches could add up to a word.
    """
    is_word_form = col("form") == AS_WORDS
    unit_bytes = when(is_word_form, CODE_BYTES).otherwise(1)
    start = ceil(col("start") / unit_bytes)
    end = floor(col("end") / unit_bytes)
    converted_spans = spans.withColumns(
        {"start": start.cast("int"), "end": end.cast("int")}
    )
    return converted_spans.filter(
        ~is_word_form | (col("end") - col("start") >= min_words)
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per document and form."""
    ordered_window = Window.partitionBy("owner", "form").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def collect_spans(form: int) -> Column:
        return sort_array(collect_list(when(col("form") == form, col("span"))))

    return (
        spans.distinct()
        .repartition("owner")
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("gaps", count_if("follows_gap").over(ordered_window))
        .groupBy("owner", "form", "gaps")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("owner")
        .agg(
            collect_spans(AS_BYTES).alias("spans"),
            collect_spans(AS_WORDS).alias("passages"),
        )
    )


def _bytes_between_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside sorted, disjoint spans, row by row to avoid buffering texts."""

    def concat_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], octet_length(text_bytes))
        # Use hex because Spark can only join strings in one pass, and a gap may end mid-character.
        parts = zip_with(
            starts,
            ends,
            lambda start, end: F.hex(text_bytes.substr(start + 1, end - start)),
        )
        return unhex(array_join(parts, ""))

    return when(size(spans) > 0, transform(array(content), concat_gaps)[0]).otherwise(
        content
    )


def _bytes_outside_spans(
    content: Column, spans: Column, passages: Column, whole_characters: bool = False
) -> Column:
    def remove_spans(
        text: bytes | None, byte_spans: list[dict], word_spans: list[dict]
    ) -> bytes | None:
        byte_ranges = [(span["start"], span["end"]) for span in byte_spans]
        if word_spans:
            byte_ranges += to_byte_spans(
                text, [(span["start"], span["end"]) for span in word_spans]
            )
        if not byte_ranges:
            return text
        starts, ends = zip(*sorted(byte_ranges))
        gaps = zip(accumulate(ends, max, initial=0), [*starts, len(text)])
        parts = (text[start:end] for start, end in gaps)
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    def remove_spans_batch(
        contents: pa.Array, byte_spans: pa.Array, word_spans: pa.Array
    ) -> pa.Array:
        texts = (content.as_py() for content in contents)
        deduped_texts = map(
            remove_spans, texts, byte_spans.to_pylist(), word_spans.to_pylist()
        )
        return pa.array(deduped_texts, pa.binary())

    return arrow_udf(remove_spans_batch, "binary").asNondeterministic()(
        content, spans, passages
    )
