"""Transformations that build the fact table from exported orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
)

from parcelstar.functions.columns import is_true
from parcelstar.functions.money import money_sum
from parcelstar.functions.times import truncate_to_month, parse_date, parse_timestamp
from parcelstar.operators.joins import filter_by_keys
from parcelstar.operators.relational import aggregate_to_rows

# Date of the order export, used as the default as-of date for queries.
EXPORT_DATE = date(2019, 1, 1)

OPEN_STATUSES = ("created", "approved", "shipped")
ORDER_STATUSES = (*OPEN_STATUSES, "delivered", "canceled")

# Maps each parsed timestamp column to its raw string column.
ORDER_TIMES = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "handed_over_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "estimated_at": "order_estimated_delivery_date",
}

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "date_id",
    "total_price",
    "total_freight",
    "actual_delivery_days",
    "is_late_delivery",
    "order_status",
)
# Fact columns derived from the order itself rather than from its items.
DELIVERY_COLUMNS = tuple(
    name
    for name in FACT_COLUMNS
    if name not in ("product_id", "total_price", "total_freight")
)


def with_timeline(orders: DataFrame) -> DataFrame:
    """Add the `ORDER_TIMES` timestamps (null if unparseable) and the columns derived from them.

    `date_id` and `purchase_month` come from the purchase date. `actual_delivery_days` counts
    calendar days, so 23:59 to 00:01 is one day. `is_late_delivery` compares full timestamps, so a
    noon delivery is late if the estimate was 00:00 that day. Orders with no estimate are not late.
    """
    parsed_df = orders.withColumns(
        {name: parse_timestamp(raw_col) for name, raw_col in ORDER_TIMES.items()}
    )
    purchase_date = to_date("purchased_at")
    return parsed_df.withColumns(
        {
            "date_id": purchase_date,
            "purchase_month": truncate_to_month(purchase_date),
            "actual_delivery_days": datediff(to_date("delivered_at"), purchase_date),
            "is_late_delivery": is_true(col("delivered_at") > col("estimated_at")),
        }
    )


def with_purchase_month(orders: DataFrame) -> DataFrame:
    """Add only the `purchase_month` column, as defined in `with_timeline`."""
    return orders.withColumn(
        "purchase_month", truncate_to_month(parse_date("order_purchase_timestamp"))
    )


def is_delivered() -> Column:
    """Return whether an order belongs in the fact table. Requires the `with_timeline` columns."""
    return (col("order_status") == "delivered") & isnotnull("delivered_at")


def is_open() -> Column:
    """Return whether an order's status is one of `OPEN_STATUSES`."""
    return col("order_status").isin(*OPEN_STATUSES)


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return delivered orders with all timeline columns but no item totals."""
    return with_timeline(orders).filter(is_delivered())


def item_totals(order_items: DataFrame) -> DataFrame:
    """Aggregate items per order: the first item's `product_id`, `total_price` and `total_freight`.

    Ties on `order_item_id` are broken by `product_id` to keep the result deterministic.
    """
    first_item = F.min(struct("order_item_id", isnull("product_id"), "product_id"))
    return order_items.groupBy("order_id").agg(
        first_item["product_id"].alias("product_id"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
    )


def with_item_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Join `item_totals` to a subset of orders, aggregating only those orders' items."""
    matching_items = filter_by_keys(order_items, orders, "order_id")
    return orders.join(item_totals(matching_items), "order_id", "left")


def build_fact_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build one row per delivered order. Orders without items are kept, with null item columns."""
    totals = item_totals(order_items)
    return (
        delivered_orders(orders).join(totals, "order_id", "left").select(*FACT_COLUMNS)
    )


def count_timestamp_parse_results(orders: DataFrame) -> DataFrame:
    """Count the parseable, missing and unparseable values in each timestamp column."""
    counts = (
        struct(
            lit(raw_col).alias("column_name"),
            count(parsed_col).alias("readable_times"),
            (count("*") - count(raw_col)).alias("missing_times"),
            (count(raw_col) - count(parsed_col)).alias("unreadable_times"),
        )
        for parsed_col, raw_col in ORDER_TIMES.items()
    )
    return aggregate_to_rows(with_timeline(orders), counts)
