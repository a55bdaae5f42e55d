"""Market basket analysis: products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    desc,
    inline,
    row_number,
    struct,
    zeroifnull,
)

from parcelstar.operators.joins import materialize_for_join
from parcelstar.session import materialize_to_parquet

_PAIR_COLUMNS = ("product_id", "other_product_id")


def find_frequent_product_pairs(
    deliveries: DataFrame, order_items: DataFrame, min_shared: int
) -> DataFrame:
    """Return product pairs found in at least `min_shared` delivered orders, in both directions.

    `confidence` is the fraction of a product's orders that also contain the other product. `lift`
    divides that by the other product's share of all orders. `position` ranks each product's pairs
    by shared order count.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    order_products = order_items.select("order_id", "product_id").dropna().distinct()
    baskets = materialize_to_parquet(
        order_products.join(deliveries, "order_id", "semi"), "baskets"
    )
    total_orders = baskets.select("order_id").distinct().count()
    product_counts = baskets.groupBy("product_id").agg(count("*").alias("orders"))
    product_counts = materialize_for_join(
        product_counts.filter(col("orders") >= min_shared)
    )

    pairs = _count_shared_orders(
        baskets.join(product_counts, "product_id", "semi"), min_shared
    )
    reversed_pair = struct(
        col(_PAIR_COLUMNS[1]).alias(_PAIR_COLUMNS[0]),
        col(_PAIR_COLUMNS[0]).alias(_PAIR_COLUMNS[1]),
    )
    confidence = col("shared_orders") / col("orders")
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("shared_orders"), _PAIR_COLUMNS[1]
    )
    return (
        pairs.select(
            inline(array(struct(*_PAIR_COLUMNS), reversed_pair)), "shared_orders"
        )
        .join(
            product_counts.toDF("other_product_id", "other_orders"), "other_product_id"
        )
        .join(product_counts, "product_id")
        .select(
            *_PAIR_COLUMNS,
            "shared_orders",
            confidence.alias("confidence"),
            (confidence * total_orders / col("other_orders")).alias("lift"),
            row_number().over(rank_window).alias("position"),
        )
    )


def _count_shared_orders(baskets: DataFrame, min_shared: int) -> DataFrame:
    """Count co-occurrences of each unordered pair found in at least `min_shared` baskets.

    The `min_shared - 1` largest baskets may generate most pairs but cannot meet the threshold on
    their own. They are excluded from the self-join and only add to the counts of candidate pairs
    found in the other baskets.
    """
    baskets = materialize_to_parquet(baskets, "baskets")
    basket_sizes = (
        baskets.groupBy("order_id").count().orderBy(desc("count"), "order_id")
    )
    is_large_basket = col("order_id").isin(
        [row.order_id for row in basket_sizes.take(min_shared - 1)]
    )
    small_baskets = baskets.filter(~is_large_basket)
    pairs = (
        small_baskets.join(small_baskets.withColumnRenamed(*_PAIR_COLUMNS), "order_id")
        .filter(col("product_id") < col("other_product_id"))
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    large_basket_ids = (
        baskets.filter(is_large_basket)
        .groupBy("product_id")
        .agg(collect_list("order_id"))
    )
    large_basket_ids = materialize_for_join(
        large_basket_ids.toDF("product_id", "orders")
    )
    for product_col in _PAIR_COLUMNS:
        pairs = pairs.join(
            large_basket_ids.toDF(product_col, f"{product_col}_in"), product_col, "left"
        )
    large_basket_count = array_size(
        array_intersect(*(f"{product_col}_in" for product_col in _PAIR_COLUMNS))
    )
    pair_counts = pairs.select(
        *_PAIR_COLUMNS,
        (col("count") + zeroifnull(large_basket_count)).alias("shared_orders"),
    )
    return pair_counts.filter(col("shared_orders") >= min_shared)
