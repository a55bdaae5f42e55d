"""Distinct buyer counts and cohort retention, keyed by `customer_unique_id`, not `customer_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    struct,
)

from parcelstar.functions.sketches import distinct_sketch
from parcelstar.functions.times import month_number, truncate_to_month
from parcelstar.warehouse.star import order_count, with_customer

COHORT_COLUMNS = ("cohort_month", "first_was_late")


def retention_by_cohort(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute the fraction of each cohort that ordered in each month since its first order.

    Buyers are grouped into cohorts by first purchase month and whether that delivery was late.
    Orders are pre-aggregated to one row per buyer and month, which keeps window partitions small
    even for the most active buyers.
    """
    first_order = F.min(struct("date_id", "order_id", "is_late_delivery"))
    active_months = (
        _get_dated_customer_orders(fact_orders, dim_customers)
        .groupBy("customer_unique_id", "purchase_month")
        .agg(first_order["is_late_delivery"].alias("opened_late"))
    )
    buyer_window = Window.partitionBy("customer_unique_id").orderBy("purchase_month")
    months_since = month_number("purchase_month") - month_number("cohort_month")
    activity = (
        active_months.withColumns(
            {
                "cohort_month": first("purchase_month").over(buyer_window),
                "first_was_late": first("opened_late").over(buyer_window),
            }
        )
        .groupBy(*COHORT_COLUMNS, months_since.alias("months_since"))
        .agg(count("*").alias("active_persons"))
    )
    # Every buyer is active in month 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_persons").over(Window.partitionBy(*COHORT_COLUMNS))
    return activity.withColumn("cohort_persons", cohort_size).withColumn(
        "retention", col("active_persons") / col("cohort_persons")
    )


def buyer_sketches(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per month and non-null state."""
    return (
        _get_dated_customer_orders(fact_orders, dim_customers)
        .filter(isnotnull("customer_state"))
        .groupBy("purchase_month", "customer_state")
        .agg(order_count(), distinct_sketch("customer_unique_id").alias("buyer_sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct `buyers` by month and state, month, state and overall.

    Filter the sketches first to get totals for any other month range or set of states.
    """
    return sketches.cube("purchase_month", "customer_state").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
    )


def _get_dated_customer_orders(
    fact_orders: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    return (
        with_customer(
            fact_orders, dim_customers, "customer_unique_id", "customer_state"
        )
        .filter(isnotnull("date_id") & isnotnull("customer_unique_id"))
        .withColumn("purchase_month", truncate_to_month("date_id"))
    )
