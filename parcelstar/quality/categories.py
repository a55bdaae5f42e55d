"""Coverage audit for the category translation table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when


def translation_coverage(stg_products: DataFrame, stg_category: DataFrame) -> DataFrame:
    """Return the `products` count and `status` for each native category name in either table.

    The status is 'unused' if no product has the category, 'untranslated' if it has no English name
    (all reports fall back to the native name), and 'translated' otherwise.
    """
    product_counts = (
        stg_products.filter(isnotnull("category_name"))
        .groupBy(col("category_name").alias("category_native"))
        .agg(count("*").alias("products"))
    )
    status = (
        when(isnull("products"), "unused")
        .when(isnull("category_english"), "untranslated")
        .otherwise("translated")
    )
    return (
        stg_category.join(product_counts, "category_native", "full")
        .withColumn("status", status)
        .fillna({"products": 0})
    )
