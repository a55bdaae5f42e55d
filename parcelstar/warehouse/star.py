"""Star schema joins and measures shared across reports.

Both dimensions grow with the data, so the joins have no broadcast hint. With
`session.SCALE_SETTINGS`, Spark broadcasts a side that is small at runtime and otherwise splits
partitions skewed by a hot customer or product key. Reports pre-aggregate by the join key where
possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_if


def with_customer(
    df: DataFrame, dim_customers: DataFrame, *attributes: str
) -> DataFrame:
    """Join customer `attributes` on `customer_id`, dropping unmatched rows."""
    return df.join(dim_customers.select("customer_id", *attributes), "customer_id")


def with_product(df: DataFrame, dim_products: DataFrame, *attributes: str) -> DataFrame:
    """Join product `attributes` on `product_id`, dropping unmatched rows."""
    return df.join(dim_products.select("product_id", *attributes), "product_id")


def order_count() -> Column:
    return count("*").alias("orders")


def late_order_count() -> Column:
    return count_if("is_late_delivery").alias("late_orders")


def mean_delivery_days() -> Column:
    return avg("actual_delivery_days").alias("mean_delivery_days")
