"""Document keys, plus salted joins and aggregations for skewed keys.

Each row's salt is derived from columns that vary within its key. Only the (key, salt) pairs present
in the data are looked up, so hot keys are spread across all tasks without replicating rare keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, sha2, struct, substring, unhex, xxhash64


def document_key() -> Column:
    """Return a composite key shared only by duplicate documents, even if IDs are null or reused."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def digest(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(content, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a salted left or inner join to a `lookup_df` with few rows per key. Scans `df` twice."""
    salted_df = _with_salt(df, salt_cols)
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    group_key: str,
    salt_cols: Sequence[str],
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-group aggregate columns to each row, e.g. `first_id=(F.min, "doc_id")`.

    Each aggregate function must be able to merge its own partial results, as `min`, `max` and `sum`
    can. The group key must not be null. Scans `df` twice.
    """
    salted_df = _with_salt(df, salt_cols)
    partial_totals = salted_df.groupBy(group_key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(group_key)
    group_totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(group_totals, [group_key, "_salt"]).drop("_salt")


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(n_salts)))
