"""Primary and foreign key checks. Each writes its violations to a table and returns a summary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from parcelstar.operators.relational import union_all
from parcelstar.sources.raw import RawTables
from parcelstar.sources.tables import Table
from parcelstar.warehouse.marts import MART_NAMES, Marts

PRIMARY_KEYS = {
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_time": ("date_id",),
    "fact_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_order_reviews": ("review_id",),
}

# Maps each foreign key column to the parent column it references.
FOREIGN_KEYS = {
    "fact_orders.customer_id": "dim_customers.customer_id",
    "fact_orders.product_id": "dim_products.product_id",
    "fact_orders.date_id": "dim_time.date_id",
    "raw_order_items.order_id": "raw_orders.order_id",
    "raw_order_payments.order_id": "raw_orders.order_id",
    "raw_order_reviews.order_id": "raw_orders.order_id",
    "raw_order_items.seller_id": "raw_sellers.seller_id",
    "raw_customers.customer_zip_code_prefix": "raw_geolocations.geolocation_zip_code_prefix",
    "raw_products.product_category_name": "raw_category_translation.product_category_name",
}


class TablesUnderTest(dict):
    """Raw and mart tables keyed by name, loaded lazily on first access."""

    def __init__(self, raw: RawTables, marts: Marts):
        super().__init__()
        self._raw, self._marts = raw, marts

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(
            name, (self._marts if name in MART_NAMES else self._raw)[name]
        )


def audit_primary_keys(
    tables: Mapping[str, DataFrame],
    violations_table: Table,
    primary_keys: Mapping[str, tuple[str, ...]] = PRIMARY_KEYS,
) -> DataFrame:
    """Write duplicate or null keys to `violations_table` and return row and key counts per table.

    A duplicate key is also conflicting if its rows differ, so dropping exact duplicates won't
    resolve it.
    """
    violations_table.replace(
        union_all(
            _find_key_violations(name, tables[name], primary_keys[name])
            for name in primary_keys
        )
    )
    violation_counts = (
        violations_table.read()
        .groupBy("table_name")
        .agg(
            F.sum(col("key_rows") - 1).alias("surplus_rows"),
            count_if(col("key_rows") > 1).alias("repeated_keys"),
            count_if("is_conflicting").alias("conflicting_keys"),
        )
    )
    row_counts = union_all(
        tables[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in primary_keys
    )
    return row_counts.join(violation_counts, "table_name", "left").select(
        "table_name",
        "row_count",
        (col("row_count") - zeroifnull("surplus_rows")).alias("distinct_keys"),
        zeroifnull("repeated_keys").alias("repeated_keys"),
        zeroifnull("conflicting_keys").alias("conflicting_keys"),
        isnull("surplus_rows").alias("passed"),
    )


def _find_key_violations(
    name: str, df: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    # Compare rows by a 64-bit hash to avoid shuffling long strings. xxhash64 skips nulls, so
    # include a null indicator for each column.
    fingerprint = xxhash64(*df.columns, *map(isnull, df.columns))
    return (
        df.select(*key_cols, fingerprint.alias("fingerprint"))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("key_rows"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("is_conflicting"),
        )
        .filter(
            " OR ".join(["key_rows > 1", *(f"{column} IS NULL" for column in key_cols)])
        )
        .select(
            lit(name).alias("table_name"),
            to_json(struct(*key_cols), {"ignoreNullFields": "false"}).alias("key"),
            "key_rows",
            "is_conflicting",
        )
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    orphans_table: Table,
    foreign_keys: Mapping[str, str] = FOREIGN_KEYS,
) -> DataFrame:
    """Write orphaned foreign key values to `orphans_table` and return counts per child column."""

    def select_values(qualified_col: str) -> DataFrame:
        table, column = qualified_col.split(".")
        return tables[table].select(col(column).alias("value"))

    orphans_table.replace(
        union_all(
            _find_orphans(child, select_values(child), select_values(parent))
            for child, parent in foreign_keys.items()
        )
    )
    orphan_counts = (
        orphans_table.read()
        .groupBy("child")
        .agg(
            F.sum("value_rows").alias("orphan_rows"), count("*").alias("orphan_values")
        )
    )
    row_counts = union_all(
        select_values(child).agg(
            lit(child).alias("child"),
            count("*").alias("child_rows"),
            count_if(isnull("value")).alias("null_rows"),
        )
        for child in foreign_keys
    )
    return row_counts.join(orphan_counts, "child", "left").fillna(0)


def _find_orphans(
    child: str, child_values: DataFrame, parent_values: DataFrame
) -> DataFrame:
    """Find orphaned values, deduplicating both sides before the anti join to avoid skew."""
    return (
        child_values.filter(isnotnull("value"))
        .groupBy("value")
        .agg(count("*").alias("value_rows"))
        .join(parent_values.distinct(), "value", "anti")
        .select(lit(child).alias("child"), col("value").cast("string"), "value_rows")
    )
