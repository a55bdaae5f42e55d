"""Entry points for delivery, seller and sales reports, each run on the source tables in `data_dir`.

Tables are written to `output_dir`, which defaults to the session's shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelstar.reports import backlog, baskets, durations, monitoring, sales, sellers
from parcelstar.reports.delay_effects import estimate_delay_effects
from parcelstar.sources.raw import RawTables
from parcelstar.sources.tables import Table
from parcelstar.warehouse.marts import open_marts
from parcelstar.warehouse.orders import EXPORT_DATE, delivered_orders
from parcelstar.warehouse.staging import read_staging_view, zip_positions


def late_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_weeks: int = 8,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return weekly late-delivery rates per state, flagging statistically significant increases."""
    marts = open_marts(spark, data_dir)
    return monitoring.weekly_late_alerts(
        marts.deliveries(), marts.customers(), baseline_weeks, min_z_score
    )


def delivery_time_curve(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each state's share of orders delivered within N days, accounting for open orders."""
    orders = RawTables(spark, data_dir)["raw_orders"]
    return monitoring.delivered_share_by_day(
        orders, open_marts(spark, data_dir).customers(), as_of
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hours that late and on-time orders spend in approval, handling and transit."""
    return durations.stage_times(
        delivered_orders(RawTables(spark, data_dir)["raw_orders"])
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail percentiles of delivery hours per state and year."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    orders = delivered_orders(raw["raw_orders"])
    return durations.delivery_percentiles(orders, marts.customers())


def open_orders_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2016, 1, 1),
    last_day: date = date(2018, 12, 31),
) -> DataFrame:
    """Return daily counts of open and overdue orders per state."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    orders = raw["raw_orders"]
    return backlog.daily_backlog(orders, marts.customers(), first_day, last_day)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, late deliveries and missed handover deadlines per seller."""
    raw = RawTables(spark, data_dir)
    orders = delivered_orders(raw["raw_orders"])
    return sellers.build_seller_scorecard(
        orders, raw["raw_order_items"], read_staging_view(raw, "stg_sellers")
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance, cost and speed for each state-to-state shipping lane."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    return sellers.summarize_shipping_lanes(
        marts.deliveries(),
        raw["raw_order_items"],
        read_staging_view(raw, "stg_customers"),
        read_staging_view(raw, "stg_sellers"),
        zip_positions(raw["raw_geolocations"]),
    )


def seller_state_delay_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Estimate seller and destination effects on delivery days, each controlling for the other."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    order_items = raw["raw_order_items"]
    return estimate_delay_effects(
        marts.deliveries(), order_items, marts.customers(), penalty
    )


def sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store orders, revenue and lateness by month, state and category, with all subtotals."""
    marts = open_marts(spark, data_dir)
    summary = sales.cube(
        marts["fact_orders"],
        marts.customers(),
        marts["dim_products"],
        marts["dim_time"],
    )
    return Table.at(spark, output_dir, "sales_cube").replace(summary).read()


def top_products_by_state(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products per state, ranked by revenue from delivered orders."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    order_items = read_staging_view(raw, "stg_order_items")
    return sales.top_products(
        marts.deliveries(), order_items, marts.customers(), marts["dim_products"], count
    )


def freight_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost per category relative to price, weight and volume."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    order_items = read_staging_view(raw, "stg_order_items")
    return sales.freight_rates(marts.deliveries(), order_items, marts["dim_products"])


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of payment methods for delivered orders."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    return sales.payments_by_month(
        marts.deliveries(), read_staging_view(raw, "stg_order_payments")
    )


def approx_heavy_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter products, using `min_share` of all order items as the threshold."""
    return sales.find_heavy_hitter_products(
        read_staging_view(RawTables(spark, data_dir), "stg_order_items"), min_share
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_shared: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in delivered orders, with confidence and lift."""
    order_items = read_staging_view(RawTables(spark, data_dir), "stg_order_items")
    return baskets.find_frequent_product_pairs(
        open_marts(spark, data_dir).deliveries(), order_items, min_shared
    )
