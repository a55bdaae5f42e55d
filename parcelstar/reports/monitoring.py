"""Early indicators of delivery delays that averages over delivered orders would miss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    lit,
    product,
    sqrt,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
)

from parcelstar.functions.columns import is_true
from parcelstar.warehouse.orders import is_delivered, is_open, with_timeline
from parcelstar.warehouse.star import late_order_count, order_count, with_customer


def delivered_share_by_day(
    orders: DataFrame, dim_customers: DataFrame, as_of: date
) -> DataFrame:
    """Return each state's cumulative `delivered_share` by `days` since purchase.

    Using only delivered orders would bias the share upward, because the slowest are still open.
    This uses the Kaplan-Meier estimator instead: an order not delivered by `as_of` is
    right-censored and counts toward `waiting_orders` for every day up to its age.
    """
    has_arrived = is_true(is_delivered() & (to_date("delivered_at") <= as_of))
    age_days = datediff(lit(as_of), "date_id")
    durations = (
        with_timeline(orders)
        .filter(is_open() | is_delivered())
        .select(
            "customer_id",
            has_arrived.alias("has_arrived"),
            when(has_arrived, col("actual_delivery_days"))
            .otherwise(age_days)
            .alias("days"),
        )
        .filter(col("days") >= 0)
    )
    counts = (
        with_customer(durations, dim_customers, "customer_state")
        .groupBy("customer_state", "days")
        .agg(order_count(), count_if("has_arrived").alias("delivered_orders"))
    )
    state_window = Window.partitionBy("customer_state")
    survival_factor = 1 - col("delivered_orders") / col("waiting_orders")
    return (
        counts.withColumn(
            "waiting_orders", F.sum("orders").over(state_window.orderBy(desc("days")))
        )
        .filter(col("delivered_orders") > 0)
        .withColumn(
            "delivered_share",
            1 - product(survival_factor).over(state_window.orderBy("days")),
        )
        .drop("orders")
    )


def weekly_late_alerts(
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    baseline_weeks: int = 8,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Compare the late-delivery rate per state and purchase week with a trailing baseline.

    `z_score` is the rate increase in standard errors, so a low-volume state needs a larger increase
    to trigger `is_alert`. It is null if the baseline is empty, or if all or no orders were late.
    """
    weekly_counts = (
        with_customer(
            fact_orders.filter(isnotnull("date_id")), dim_customers, "customer_state"
        )
        .groupBy("customer_state", trunc("date_id", "week").alias("purchase_week"))
        .agg(order_count(), late_order_count())
    )
    baseline_window = (
        Window.partitionBy("customer_state")
        .orderBy(unix_date("purchase_week"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    orders = col("orders")
    late = col("late_orders")
    baseline_orders, baseline_late = (
        F.sum(count).over(baseline_window) for count in (orders, late)
    )
    pooled_rate = (late + baseline_late) / (orders + baseline_orders)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / orders + 1 / baseline_orders)
    )
    return (
        weekly_counts.withColumn("late_share", late / orders)
        .withColumn("earlier_late_share", baseline_late / baseline_orders)
        .withColumn(
            "z_score",
            try_divide(expr("late_share - earlier_late_share"), standard_error),
        )
        .withColumn("is_alert", is_true(col("z_score") >= min_z_score))
    )
