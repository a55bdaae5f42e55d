"""Order-level audits: timeline consistency, model input attrition and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from parcelstar.functions.money import to_cents
from parcelstar.warehouse.orders import ORDER_TIMES, item_totals, with_timeline

# Order lifecycle timestamps, in their expected chronological order.
TIMELINE_COLUMNS = ("purchased_at", "approved_at", "handed_over_at", "delivered_at")


def find_timeline_faults(orders: DataFrame) -> DataFrame:
    """Return status and timestamp inconsistencies, one row per `order_id` and `fault`."""
    is_marked_delivered = col("order_status").eqNullSafe("delivered")
    parse_failures = [
        isnotnull(raw_col) & isnull(parsed_col)
        for parsed_col, raw_col in ORDER_TIMES.items()
    ]
    timestamps = array_compact(array(*TIMELINE_COLUMNS))
    fault_conditions = {
        "unreadable_time": greatest(*parse_failures),
        "no_purchase_time": isnull("purchased_at"),
        "no_estimate": isnull("estimated_at"),
        "delivered_without_time": is_marked_delivered & isnull("delivered_at"),
        "time_without_delivered": ~is_marked_delivered & isnotnull("delivered_at"),
        "steps_out_of_order": timestamps != sort_array(timestamps),
    }
    faults = array(
        *(when(condition, fault) for fault, condition in fault_conditions.items())
    )
    return (
        with_timeline(orders)
        .select("order_id", explode(faults).alias("fault"))
        .filter(isnotnull("fault"))
    )


def compute_attrition(
    orders: DataFrame,
    order_items: DataFrame,
    stg_customers: DataFrame,
    stg_products: DataFrame,
) -> DataFrame:
    """Count orders by purchase month and `outcome`.

    The outcome is 'usable' if the model can use the order, otherwise the first exclusion reason.
    The fact table includes every outcome except 'not_delivered' and 'no_delivery_time'.
    """
    match_flag = lit(True)
    totals = item_totals(order_items).withColumn("has_lines", match_flag)
    customers = stg_customers.select(
        "customer_id", "state", match_flag.alias("has_customer")
    )
    products = stg_products.select(
        "product_id", "weight_g", match_flag.alias("has_product")
    )
    has_missing_feature = isnull("total_freight") | isnull("weight_g") | isnull("state")
    outcome = (
        when(~col("order_status").eqNullSafe("delivered"), "not_delivered")
        .when(isnull("delivered_at"), "no_delivery_time")
        .when(isnull("has_customer"), "unknown_customer")
        .when(isnull("has_lines"), "no_lines")
        .when(isnull("has_product"), "unknown_product")
        .when(has_missing_feature, "missing_feature")
        .when(isnull("purchased_at"), "no_purchase_time")
        .otherwise("usable")
    )
    return (
        with_timeline(orders)
        .join(totals, "order_id", "left")
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .groupBy("purchase_month", outcome.alias("outcome"))
        .agg(count("*").alias("orders"))
    )


def reconcile_payments(
    orders: DataFrame, order_items: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Return each order's billed and paid totals, their difference in cents and the `outcome`.

    Items and payments are each aggregated per order before joining to avoid fan-out.
    """
    billed = order_items.groupBy("order_id").agg(
        F.sum(_whole_cents("price") + _whole_cents("freight_value")).alias(
            "billed_cents"
        )
    )
    paid = order_payments.groupBy("order_id").agg(
        F.sum(_whole_cents("payment_value")).alias("paid_cents")
    )
    gap_cents = col("paid_cents") - col("billed_cents")
    outcome = (
        when(isnull("billed_cents"), "no_lines")
        .when(isnull("paid_cents"), "no_payments")
        .when(gap_cents == 0, "matched")
        .when(gap_cents > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.select("order_id")
        .join(billed, "order_id", "left")
        .join(paid, "order_id", "left")
        .withColumns({"gap_cents": gap_cents, "outcome": outcome})
    )


def _whole_cents(amount_col: str) -> Column:
    return zeroifnull(to_cents(amount_col).cast("bigint"))
