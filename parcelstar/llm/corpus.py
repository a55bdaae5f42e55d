"""Access to corpus tables under a common root, and the standard tokenizer file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.session import apply_scale_settings

# Standard tokenizer file names, relative to `$TOKENIZER_DIR`.
BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory at any location Spark supports.

    The jobs use `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality)
    and `benchmark` (item_id, text).
    """
    apply_scale_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
