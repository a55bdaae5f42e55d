"""Shared helpers for unions, per-key deduplication and small summaries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, count, inline, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelstar.functions.columns import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Supports streaming DataFrames.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [named(name) for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_latest.*")


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass over `df`."""
    return df.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))


def size_summary(df: DataFrame) -> DataFrame:
    """Return one row with `row_count` and `null_fields`, the null count across all columns."""
    non_null_count = sum(count(named(name)) for name in df.columns)
    return df.agg(
        count("*").alias("row_count"),
        (count("*") * len(df.columns) - non_null_count).alias("null_fields"),
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more"
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model metrics, and a DDL schema.

    Passing the rows through Arrow embeds them in the query plan, so no Python worker is needed.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
