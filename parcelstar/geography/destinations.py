"""Order destination analysis: delivery metrics per grid cell and hub site selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, isnotnull, try_divide, when

from parcelstar.operators.clustering import fit_centers, nearest_center
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.session import materialize
from parcelstar.warehouse.star import late_order_count, order_count, with_customer

COORDINATE_COLUMNS = ("lat", "lng")


def build_delivery_grid(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Aggregate orders, customers, late orders and mean delivery time per one-degree grid cell.

    Orders from customers with a missing coordinate are grouped into one row with null coordinates.
    """
    customer_metrics = fact_orders.groupBy("customer_id").agg(
        order_count(),
        late_order_count(),
        F.sum("actual_delivery_days").alias("delivery_days"),
        count("actual_delivery_days").alias("timed_orders"),
    )
    has_coords = isnotnull("lat") & isnotnull("lng")
    cell_keys = [
        when(has_coords, floor(axis).cast("int")).alias(f"cell_{axis}")
        for axis in COORDINATE_COLUMNS
    ]
    return (
        with_customer(customer_metrics, dim_customers, *COORDINATE_COLUMNS)
        .groupBy(*cell_keys)
        .agg(
            F.sum("orders").alias("orders"),
            count("*").alias("customers"),
            F.sum("late_orders").alias("late_orders"),
            try_divide(F.sum("delivery_days"), F.sum("timed_orders")).alias(
                "mean_delivery_days"
            ),
        )
    )


def compute_hub_sites(
    fact_orders: DataFrame, dim_customers: DataFrame, num_hubs: int = 12
) -> DataFrame:
    """Fit hub sites to minimize squared distances to orders, numbered from south to north.

    K-means runs on distinct locations weighted by order count, so its input size is bounded by
    the number of zip codes. `orders` counts the orders nearest to each site.
    """
    locations = materialize(
        with_customer(
            fact_orders.groupBy("customer_id").count(),
            dim_customers,
            *COORDINATE_COLUMNS,
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.sum("count").alias("orders"))
        .dropna()
    )
    centers = fit_centers(
        locations, COORDINATE_COLUMNS, "orders", num_hubs, tolerance=1e-6
    )
    sites = create_small_dataframe(
        locations.sparkSession,
        [(hub, *center) for hub, center in enumerate(centers, start=1)],
        "hub int, lat double, lng double",
    )
    hub_orders = locations.groupBy(
        nearest_center(COORDINATE_COLUMNS, centers).alias("hub")
    ).agg(F.sum("orders").alias("orders"))
    return sites.join(hub_orders, "hub")
