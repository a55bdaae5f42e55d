"""Seller performance and shipping lane reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, row_number

from parcelstar.functions.geo import great_circle_km
from parcelstar.functions.money import to_cents, money_sum
from parcelstar.functions.times import parse_timestamp
from parcelstar.operators.joins import in_skewed_partition
from parcelstar.warehouse.dimensions import build_dim_customers
from parcelstar.warehouse.star import (
    late_order_count,
    mean_delivery_days,
    order_count,
    with_customer,
)


def shipments(orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Aggregate line items into shipments, one row per order and seller.

    Each row has the order's columns, the total `price` and `freight` of the seller's items, and
    `handover_due_at`, their earliest shipping deadline. Most shipments have a single item and gain
    little from partial aggregation, so their aggregation reuses the join's shuffle. Only items in
    skewed partitions get a separate shuffle, with map-side aggregation to reduce its size.
    """
    items = raw_order_items.filter(isnotnull("seller_id")).withColumn(
        "due_at", parse_timestamp("shipping_limit_date")
    )
    is_skewed = in_skewed_partition(raw_order_items, "order_id")
    non_skewed_df = _totals_after_shuffle(items.filter(~is_skewed)).join(
        orders, "order_id"
    )
    skewed_df = _totals_before_shuffle(items.filter(is_skewed)).join(orders, "order_id")
    return non_skewed_df.unionByName(skewed_df)


def _totals_before_shuffle(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id", "seller_id").agg(
        money_sum("price").alias("price"),
        money_sum("freight_value").alias("freight"),
        F.min("due_at").alias("handover_due_at"),
    )


def _totals_after_shuffle(items: DataFrame) -> DataFrame:
    """Compute shipment totals with a window, reusing the join's sort and avoiding a hash table."""
    shipment_window = Window.partitionBy("order_id", "seller_id").orderBy("seller_id")
    full_window = shipment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        items.repartition("order_id")
        .select(
            "order_id",
            "seller_id",
            (F.sum(to_cents("price")).over(full_window) / 100).alias("price"),
            (F.sum(to_cents("freight_value")).over(full_window) / 100).alias("freight"),
            F.min("due_at").over(full_window).alias("handover_due_at"),
            row_number().over(shipment_window).alias("line"),
        )
        .filter("line = 1")
        .drop("line")
    )


def build_seller_scorecard(
    delivered_orders: DataFrame, raw_order_items: DataFrame, stg_sellers: DataFrame
) -> DataFrame:
    """Summarize orders, late deliveries, late handovers and revenue for every known seller."""
    orders = delivered_orders.select(
        "order_id", "is_late_delivery", "actual_delivery_days", "handed_over_at"
    )
    seller_metrics = (
        shipments(orders, raw_order_items)
        .groupBy("seller_id")
        .agg(
            order_count(),
            late_order_count(),
            count_if(col("handed_over_at") > col("handover_due_at")).alias(
                "late_handovers"
            ),
            mean_delivery_days(),
            money_sum("price").alias("revenue"),
        )
    )
    return (
        stg_sellers.select("seller_id", col("state").alias("seller_state"))
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["orders", "late_orders", "late_handovers"])
    )


def summarize_shipping_lanes(
    fact_orders: DataFrame,
    raw_order_items: DataFrame,
    stg_customers: DataFrame,
    stg_sellers: DataFrame,
    zip_coordinates: DataFrame,
) -> DataFrame:
    """Summarize shipments, freight, delivery time and distance by seller and customer state."""
    customers = build_dim_customers(stg_customers, zip_coordinates)
    orders = with_customer(fact_orders, customers, "customer_state", "lat", "lng")
    sellers = stg_sellers.join(zip_coordinates, "zip_code", "left").select(
        "seller_id",
        *(col(name).alias(f"seller_{name}") for name in ("state", "lat", "lng")),
    )
    distance_km = great_circle_km("seller_lat", "seller_lng", "lat", "lng")
    return (
        shipments(orders, raw_order_items)
        .join(sellers, "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("shipments"),
            count_if("is_late_delivery").alias("late_shipments"),
            money_sum("freight").alias("freight"),
            mean_delivery_days(),
            F.round(avg(distance_km), 1).alias("mean_km"),
        )
    )
