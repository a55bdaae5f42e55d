"""Fulfilment stage durations and delivery time percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, percentile_approx, year

from parcelstar.functions.times import hours_between
from parcelstar.operators.quantiles import exact_quantiles
from parcelstar.warehouse.star import order_count, with_customer

# Maps each fulfilment stage to its start and end timestamp columns.
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "handed_over_at"),
    "transit": ("handed_over_at", "delivered_at"),
}

DELIVERY_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def stage_times(delivered_orders: DataFrame) -> DataFrame:
    """Return the mean, exact median and exact p90 hours per stage, by month and late-delivery flag.

    An order's stage is included only if both timestamps are valid and in chronological order.
    """
    group_cols = ["purchase_month", "is_late_delivery"]
    stage_hours = {
        stage: hours_between(start, end) for stage, (start, end) in STAGES.items()
    }
    durations = (
        delivered_orders.withColumns(stage_hours)
        .unpivot(group_cols, list(STAGES), "stage", "hours")
        .filter(col("hours") >= 0)
    )
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    return exact_quantiles(
        durations, [*group_cols, "stage"], "hours", quantiles
    ).withColumnsRenamed({"count": "orders", "mean": "mean_hours"})


def delivery_percentiles(
    delivered_orders: DataFrame, dim_customers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate percentiles of purchase-to-delivery hours per state and purchase year.

    Uses mergeable sketches; each rank is off by at most `rank_error` times the group's row count.
    """
    durations = delivered_orders.filter(isnotnull("date_id")).select(
        "customer_id",
        year("date_id").alias("purchase_year"),
        hours_between("purchased_at", "delivered_at").alias("hours"),
    )
    probabilities = list(DELIVERY_PERCENTILES.values())
    percentiles = percentile_approx("hours", probabilities, round(1 / rank_error))
    return (
        with_customer(durations, dim_customers, "customer_state")
        .groupBy("customer_state", "purchase_year")
        .agg(
            order_count(),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(DELIVERY_PERCENTILES)
            ),
        )
    )
