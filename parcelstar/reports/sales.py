"""Sales reports: revenue by state and product, freight rates and payment mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping_id,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from parcelstar.functions.money import to_cents, money_sum
from parcelstar.functions.times import truncate_to_month
from parcelstar.warehouse.star import (
    late_order_count,
    order_count,
    with_customer,
    with_product,
)

CUBE_DIMENSIONS = ("purchase_month", "customer_state", "category_name")

# Minimum support accepted by Spark's freqItems.
MIN_SKETCH_SHARE = 1e-4


def cube(
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """Build a cube of order counts, revenue, freight and delivery time over `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping ID: flags 4, 2 and 1 mark a rollup over months, states and
    categories respectively, which distinguishes a subtotal from a null state. Subtotals are
    derived from the finest grain, so the order rows are aggregated only once.
    """
    orders = fact_orders.join(dim_time, "date_id", "semi").withColumn(
        "purchase_month", truncate_to_month("date_id")
    )
    orders = with_customer(orders, dim_customers, "customer_state")
    base_aggregates = (
        with_product(orders, dim_products, "category_name")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            order_count(),
            late_order_count(),
            money_sum("total_price").alias("revenue"),
            money_sum("total_freight").alias("freight"),
            F.sum("actual_delivery_days").alias("delivery_days"),
        )
    )
    measures = {
        "orders": F.sum("orders"),
        "late_orders": F.sum("late_orders"),
        "revenue": money_sum("revenue"),
        "freight": money_sum("freight"),
        "mean_delivery_days": F.sum("delivery_days") / F.sum("orders"),
    }
    return (
        base_aggregates.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *measures)
    )


def top_products(
    fact_orders: DataFrame,
    order_items: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` products by delivered revenue in each customer state.

    Spark applies the limit in each map task before shuffling by state, so even a large state's
    reducer receives only the top products from each map task.
    """
    orders_with_state = with_customer(fact_orders, dim_customers, "customer_state")
    sales = (
        order_items.filter(isnotnull("price"))
        .join(orders_with_state.select("order_id", "customer_state"), "order_id")
        .groupBy("customer_state", "product_id")
        .agg(count("*").alias("units"), money_sum("price").alias("revenue"))
    )
    rank_window = Window.partitionBy("customer_state").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        with_product(sales, dim_products, "category_name")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "customer_state",
            "position",
            "product_id",
            "category_name",
            "units",
            "revenue",
        )
    )


def freight_rates(
    fact_orders: DataFrame, order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Return delivered freight by category, in total and per unit of price, weight and volume."""
    has_positive_price = col("price") > 0
    product_totals = (
        order_items.filter(isnotnull("freight_value"))
        .join(fact_orders.select("order_id"), "order_id", "semi")
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            money_sum("freight_value").alias("freight"),
            money_sum(when(has_positive_price, col("freight_value"))).alias(
                "priced_freight"
            ),
            money_sum(when(has_positive_price, col("price"))).alias("price"),
        )
    )
    volume_litres = col("length_cm") * col("height_cm") * col("width_cm") / 1_000
    freight_per_price = try_divide(money_sum("priced_freight"), money_sum("price"))
    return (
        product_totals.join(dim_products, "product_id")
        .groupBy("category_name")
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum("freight").alias("freight"),
            freight_per_price.alias("freight_per_price"),
            _freight_per(col("weight_g") / 1_000).alias("freight_per_kg"),
            _freight_per(volume_litres).alias("freight_per_litre"),
        )
    )


def _freight_per(size: Column) -> Column:
    """Aggregate freight per unit of `size`, over products with a positive size."""
    freight = money_sum(when(size > 0, col("freight")))
    return freight / F.sum(when(size > 0, size * col("lines")))


def payments_by_month(fact_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Aggregate delivered-order payments by purchase month and type, with monthly shares."""
    months = fact_orders.select(
        "order_id", truncate_to_month("date_id").alias("purchase_month")
    )
    # Pre-aggregate by order to reduce skew from hot keys and avoid a distinct count.
    order_totals = (
        order_payments.groupBy("order_id", "payment_type")
        .agg(
            count("*").alias("payments"),
            money_sum("payment_value").alias("amount"),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("with_installments"),
        )
        .join(months, "order_id")
    )
    payment_mix = order_totals.groupBy("purchase_month", "payment_type").agg(
        F.sum("payments").alias("payments"),
        order_count(),
        money_sum("amount").alias("amount"),
        try_divide(F.sum("installments"), F.sum("with_installments")).alias(
            "mean_installments"
        ),
    )
    monthly_cents = F.sum(to_cents("amount")).over(Window.partitionBy("purchase_month"))
    return payment_mix.withColumn(
        "amount_share", try_divide(to_cents("amount"), monthly_cents)
    )


def find_heavy_hitter_products(
    order_items: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return products whose line item share (`estimated_lines / total_lines`) is >= `min_share`.

    A fixed-size sketch finds candidates with no false negatives, and a second pass counts only
    those. This avoids shuffling a count for every product, and the reported counts are exact.
    """
    if not 2 * MIN_SKETCH_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {2 * MIN_SKETCH_SHARE} and 1")
    items = order_items.select("product_id").dropna()
    # The sketch holds at most 2 / min_share products, which bounds the broadcast size.
    candidates = items.freqItems(["product_id"], min_share / 2).select(
        explode("product_id_freqItems").alias("candidate")
    )
    counts = (
        items.join(broadcast(candidates), col("product_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("product_id"))
        .agg(count("*").alias("estimated_lines"))
        .withColumn("total_lines", F.sum("estimated_lines").over(Window.partitionBy()))
    )
    is_heavy_hitter = col("estimated_lines") / col("total_lines") >= min_share
    return counts.filter(isnotnull("product_id") & is_heavy_hitter)
