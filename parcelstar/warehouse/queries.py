"""Entry points that run each warehouse model on the source tables in `data_dir`.

Marts overwrite their table in `warehouse_dir`, which defaults to the session's scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.sources.raw import RawTables
from parcelstar.warehouse.marts import Warehouse
from parcelstar.warehouse.orders import item_totals, count_timestamp_parse_results
from parcelstar.warehouse.staging import read_staging_view


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders."""
    return read_staging_view(RawTables(spark, data_dir), "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order items."""
    return read_staging_view(RawTables(spark, data_dir), "stg_order_items")


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged payments."""
    return read_staging_view(RawTables(spark, data_dir), "stg_order_payments")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers, with standardized address column names."""
    return read_staging_view(RawTables(spark, data_dir), "stg_customers")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sellers, with standardized address column names."""
    return read_staging_view(RawTables(spark, data_dir), "stg_sellers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged products, with their untranslated category, weight and size."""
    return read_staging_view(RawTables(spark, data_dir), "stg_products")


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one centroid, city and state per zip code."""
    return read_staging_view(RawTables(spark, data_dir), "stg_geolocation")


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first product, total price and freight per order with items, delivered or not."""
    return item_totals(read_staging_view(RawTables(spark, data_dir), "stg_order_items"))


def unreadable_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each order timestamp column that the fact table treats as missing."""
    return count_timestamp_parse_results(
        read_staging_view(RawTables(spark, data_dir), "stg_orders")
    )
