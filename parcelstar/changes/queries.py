"""Incremental jobs that apply the change feed or CSV exports in `data_dir`.

Jobs update the tables in `warehouse_dir`, first building any missing ones from the raw tables.
If `warehouse_dir` is omitted, they start from scratch in the session's shared directory.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelstar.changes.dimensions import (
    record_product_history,
    upsert_customers,
    get_versions_at_purchase,
)
from parcelstar.changes.facts import merge_into_fact, rebuild_months
from parcelstar.changes.orders import (
    OrderStore,
    build_status_periods,
    apply_order_updates,
)
from parcelstar.sources.raw import RawTables
from parcelstar.warehouse.marts import LiveMarts, Warehouse
from parcelstar.warehouse.staging import read_staging_view, zip_positions

# The months just before the order export, which receive the most late corrections.
RECENT_MONTHS = (date(2018, 10, 1), date(2018, 11, 1), date(2018, 12, 1))


def merge_order_updates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes, and return the current orders."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    store = OrderStore(warehouse.table("orders")).create_if_missing(raw["raw_orders"])
    return store.merge(raw["order_updates"]).current()


def merge_fact_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the order change feed into the fact table and return the applied changes."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return merge_into_fact(
        warehouse.store_if_missing("fact_orders", LiveMarts(raw)),
        warehouse.table("fact_order_changes"),
        OrderStore(warehouse.table("fact_order_versions")),
        raw["order_updates"],
        read_staging_view(raw, "stg_order_items"),
    )


def backfill_fact_months(
    spark: SparkSession,
    data_dir: str,
    months: Collection[date] = RECENT_MONTHS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill fact partitions from corrected orders; return monthly before/after metrics."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return rebuild_months(
        warehouse.store_if_missing("fact_orders", LiveMarts(raw)),
        apply_order_updates(raw["raw_orders"], raw["order_updates"]),
        read_staging_view(raw, "stg_order_items"),
        months,
    )


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the status periods of each order in the change feed."""
    periods = build_status_periods(RawTables(spark, data_dir)["order_updates"])
    return (
        Warehouse.at(spark, warehouse_dir)
        .table("order_status_history")
        .replace(periods)
        .read()
    )
