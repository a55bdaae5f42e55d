"""Change data capture (CDC) processing for orders.

Each update contains the full order record. The highest (`updated_at`, `update_id`) takes
precedence, so duplicate and out-of-order updates do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, struct, when

from parcelstar.changes.merging import merge_changes, get_affected_partitions
from parcelstar.operators.joins import filter_by_keys
from parcelstar.operators.relational import latest_per_key
from parcelstar.operators.runs import collapse_runs
from parcelstar.session import cached
from parcelstar.sources.schemas import ORDER_COLUMNS
from parcelstar.sources.tables import Table
from parcelstar.warehouse.marts import FACT_PARTITION
from parcelstar.warehouse.orders import with_purchase_month

VERSION_COLUMNS = ("updated_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's latest update: `ORDER_COLUMNS`, `VERSION_COLUMNS` and `is_deleted`."""
    columns = (*ORDER_COLUMNS, *VERSION_COLUMNS, "is_deleted")
    return latest_per_key(updates.select(*columns), ["order_id"], VERSION_COLUMNS)


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the orders after applying all inserts, updates and deletes."""
    latest = get_latest_updates(updates)
    unchanged = orders.select(*ORDER_COLUMNS).join(latest, "order_id", "anti")
    return unchanged.unionByName(
        latest.filter(~col("is_deleted")).select(*ORDER_COLUMNS)
    )


def get_update_status() -> Column:
    """Return an update's order status, or 'deleted' for a delete."""
    return when(col("is_deleted"), "deleted").otherwise(col("order_status"))


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Build each order's status periods, numbered from 1. The last period is open-ended."""
    events = updates.select(
        "order_id", *VERSION_COLUMNS, get_update_status().alias("status")
    ).distinct()
    return collapse_runs(
        events, "order_id", "updated_at", ["status"], tie_break=["update_id"]
    ).withColumnsRenamed({"run_number": "period_number", "events": "updates"})


class OrderStore:
    """An orders table that accepts change feed updates in arbitrary batches and in any order.

    Each row records its version and deleted orders are retained as tombstones, so a stale update
    cannot overwrite newer data or restore a deleted order. The table is partitioned by purchase
    month, and a merge rewrites only the affected partitions.
    """

    def __init__(self, table: Table):
        self.table = table

    def create_if_missing(self, orders: DataFrame) -> OrderStore:
        """Initialize a missing table from an export, treating its rows as older than any update."""
        snapshot = orders.select(
            *ORDER_COLUMNS,
            lit(None).cast("timestamp").alias("updated_at"),
            lit(None).cast("bigint").alias("update_id"),
            lit(False).alias("is_deleted"),
        )
        self.table.create_if_missing(
            with_purchase_month(snapshot), partition_by=FACT_PARTITION
        )
        return self

    def merge(
        self, updates: DataFrame, then: Callable[[DataFrame], None] | None = None
    ) -> OrderStore:
        """Atomically apply the updates that are newer than the stored versions.

        The `then` callback runs after the merge with the rows of `versions_of(updates)`. These come
        from the merge's cache, which avoids rereading the feed or the table.
        """
        with cached(with_purchase_month(get_latest_updates(updates))) as latest:
            compared = self._compared(latest)
            # Full stored rows are only needed for the callback; the merge uses just key columns.
            merge_input = (
                _resolve_latest_version(compared)
                if then
                else compared.filter("is_newer").drop("stored")
            )
            with cached(merge_input) as rows:
                newer_updates = rows.filter("is_newer")
                months = get_affected_partitions(
                    newer_updates, array("old", FACT_PARTITION)
                )
                merge_changes(self.table, newer_updates, "order_id", partitions=months)
                if then:
                    then(rows.filter(isnotnull("order_id")).select(*latest.columns))
        return self

    def versions_of(self, orders: DataFrame) -> DataFrame:
        """Return the stored rows, including tombstones, for the order IDs in `orders`."""
        return filter_by_keys(self.table.read(), orders, "order_id")

    def current(self) -> DataFrame:
        """Return non-deleted orders with their `last_update_id` (null if never updated)."""
        active_orders = self.table.read().filter(~col("is_deleted"))
        return active_orders.select(
            *ORDER_COLUMNS, col("update_id").alias("last_update_id")
        )

    def _compared(self, latest_updates: DataFrame) -> DataFrame:
        """Add the `stored` row, its partition (`old`) and an `is_newer` flag to each update."""
        existing = self.versions_of(latest_updates).select(
            "order_id",
            struct(*VERSION_COLUMNS).alias("applied"),
            col(FACT_PARTITION).alias("old"),
            struct(*latest_updates.drop("order_id").columns).alias("stored"),
        )
        # Rows from the initial export have null version fields, which sort before any update.
        is_newer = isnull("applied") | (struct(*VERSION_COLUMNS) > col("applied"))
        joined = latest_updates.join(existing, "order_id", "left")
        return joined.withColumn("is_newer", is_newer).drop("applied")


def _resolve_latest_version(compared: DataFrame) -> DataFrame:
    """Use the update's values if it is newer, otherwise the `stored` row's values."""
    resolved_columns = {
        name: when(col("is_newer"), col(name)).otherwise(col("stored")[name])
        for name in compared.select("stored.*").columns
    }
    return compared.withColumns(resolved_columns).drop("stored")
