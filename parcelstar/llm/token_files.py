"""Parquet storage for token ids, laid out for selective reads by training jobs.

Each row holds `doc_id`, `n_tokens`, any metadata columns and the `ids` array. Rows are sorted by
`doc_id` within and across files, so readers can use row group statistics and page indexes to skip
to the documents they need. Counts and metadata can be read without scanning the token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    regexp_extract,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from parcelstar.llm.tokenizer import TokenizerFile
from parcelstar.llm.workers import map_texts


@dataclass(frozen=True)
class ParquetLayout:
    """File, row group and page sizes, and the token id encoding (`dictionary` or `delta`).

    Parquet falls back to delta encoding when a row group's first page is too small to benefit from
    a dictionary.
    """

    encoding: str = "dictionary"
    file_rows: int = 500_000
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are encoded by dictionary or delta, not by {self.encoding}"
            )
        return {
            "compression": "zstd",
            "maxRecordsPerFile": self.file_rows,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#n_tokens": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can be large, so check sizes far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenFiles:
    """A directory of Parquet files containing tokenized documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        eos_id: int,
        metadata: Sequence[str] = (),
        layout: ParquetLayout = ParquetLayout(),
    ) -> TokenFiles:
        """Tokenize each row, append `eos_id` and write to the path, which must not already exist.

        A null or empty text produces only `eos_id`. Null document ids sort first, ties are broken
        by a hash of the text, and duplicate rows are preserved. Documents are never split, so a
        large one can push a page or row group past its configured size.
        """
        if reserved := {"doc_id", "n_tokens", "ids", "start"} & set(
            map(str.lower, metadata)
        ):
            raise ValueError(f"Metadata can't be named {', '.join(sorted(reserved))}")
        sort_keys = ["doc_id", xxhash64("text")]
        input_df = docs.select("doc_id", "text", *metadata)
        sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        text_ids = map_texts(tokenizer.encode, "array<int>", "text", uses=tokenizer)
        ids = array_append(text_ids, eos_id)
        encoded_df = sorted_df.select("doc_id", *metadata, ids.alias("ids"))
        output_df = encoded_df.select(
            "doc_id", size("ids").cast("long").alias("n_tokens"), *metadata, "ids"
        )
        output_df.write.options(**layout.writer_options()).parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Read the token files, with support for `doc_id` predicate pushdown and column pruning."""
        return self.spark.read.parquet(self.path)

    def index(self, *columns: Column | str) -> DataFrame:
        """Return each row's `doc_id`, `start` (its global token offset), `n_tokens` and `columns`.

        The token ids are read only if `columns` references them.
        """
        file_name = col("_metadata.file_name")
        partition_id, file_counter = (
            regexp_extract(file_name, pattern, 1).cast("long")
            for pattern in (r"^part-(\d+)-", r"[-.]c(\d+)\.")
        )
        file_id = (shiftleft(partition_id, 32) + file_counter).alias("_file")
        # This unpartitioned window runs in a single task, but has only one row per file.
        file_offset = F.sum("_total").over(Window.orderBy("_file")) - col("_total")
        offsets_df = (
            self.read()
            .select(file_id, "n_tokens")
            .groupBy("_file")
            .agg(F.sum("n_tokens").alias("_total"))
            .select("_file", file_offset.alias("_offset"))
        )
        rows_df = self.read().select(
            file_id,
            col("_metadata.row_index").alias("_row"),
            "doc_id",
            struct("n_tokens", *columns).alias("_values"),
        )
        n_tokens = col("_values.n_tokens")
        row_offset = (
            F.sum(n_tokens).over(Window.partitionBy("_file").orderBy("_row")) - n_tokens
        )
        start = (col("_offset") + row_offset).alias("start")
        return rows_df.join(offsets_df, "_file").select("doc_id", start, "_values.*")


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an id array serialized as little-endian 32-bit integers."""

    @arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_numpy().tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return compute_checksums(ids)
