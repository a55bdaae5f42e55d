"""Incremental updates and partition backfills for the fact table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    transform,
    when,
)

from parcelstar.changes.merging import merge_changes, get_affected_partitions
from parcelstar.changes.orders import OrderStore
from parcelstar.functions.columns import is_true
from parcelstar.functions.money import money_sum
from parcelstar.functions.times import truncate_to_month, parse_date
from parcelstar.operators.joins import filter_by_keys
from parcelstar.session import cached
from parcelstar.sources.tables import BatchId, Table
from parcelstar.warehouse.marts import FACT_PARTITION, with_fact_partition
from parcelstar.warehouse.orders import (
    FACT_COLUMNS,
    delivered_orders,
    is_delivered,
    with_item_totals,
    with_timeline,
)


def build_fact_revisions(changed_orders: DataFrame) -> DataFrame:
    """Build a fact row per changed order, with `is_fact` marking those that belong in the table.

    `changed_orders` has one row per order: its latest state, `is_deleted` and its `item_totals`.
    """
    is_fact = is_true(is_delivered() & ~col("is_deleted")).alias("is_fact")
    return with_timeline(changed_orders).select(*FACT_COLUMNS, FACT_PARTITION, is_fact)


def compute_fact_changes(
    existing_fact: DataFrame, changed_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute the 'insert', 'update' and 'delete' rows that bring the fact table up to date.

    Deletes contain the old row; inserts and updates contain the new one. Unchanged rows are
    omitted. `months` holds the purchase months of the old and new rows.
    """
    row = struct(*FACT_COLUMNS)
    old, new = col("old"), col("new")
    before = filter_by_keys(existing_fact, changed_orders, "order_id")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    row_versions = array_compact(array(old, new))
    months = transform(row_versions, lambda x: truncate_to_month(x["date_id"])).alias(
        "months"
    )
    return (
        build_fact_revisions(with_item_totals(changed_orders, order_items))
        .select("order_id", when(col("is_fact"), row).alias("new"))
        .join(before.select("order_id", row.alias("old")), "order_id", "left")
        .filter(~old.eqNullSafe(new))
        .select(
            change_type.alias("change_type"), coalesce(new, old).alias("row"), months
        )
        .select("change_type", "row.*", "months")
    )


def merge_into_fact(
    fact: Table,
    change_log: Table,
    store: OrderStore,
    updates: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Log the fact changes for `updates` as a numbered `change_set`, then apply and return them.

    `store` tracks each order's latest update across runs and drives the fact table. The feed can
    therefore be batched arbitrarily, and a stale update cannot restore a deleted order.

    Changes are logged first, and the fact table records the last applied change set. Retries are
    idempotent: rerunning an interrupted job completes it without logging or applying changes twice.
    """

    def log_changes(orders: DataFrame) -> None:
        changes = compute_fact_changes(fact.read(), orders, order_items)
        change_log.append(changes.withColumn("change_set", lit(change_log.version + 1)))

    if change_log.exists():
        _apply_last_change_set(fact, change_log)
    store.create_if_missing(updates.limit(0)).merge(updates, then=log_changes)
    return _apply_last_change_set(fact, change_log)


def _apply_last_change_set(fact: Table, change_log: Table) -> DataFrame:
    change_set_id = change_log.version
    changes = (
        change_log.read().filter(col("change_set") == change_set_id).drop("change_set")
    )
    with cached(with_fact_partition(changes)) as cached_changes:
        merge_changes(
            fact,
            cached_changes,
            "order_id",
            partitions=get_affected_partitions(cached_changes, "months"),
            remove_if=col("change_type") == "delete",
            batch=BatchId(change_log.path, change_set_id),
        )
    return changes.drop("months")


def rebuild_months(
    fact: Table, orders: DataFrame, order_items: DataFrame, months: Collection[date]
) -> DataFrame:
    """Rebuild the given purchase months from `orders`; return before/after metrics for all months.

    The write neither reads nor rewrites other partitions.
    """
    months = sorted({month.replace(day=1) for month in months})
    backfill_orders = orders.filter(
        truncate_to_month(parse_date("order_purchase_timestamp")).isin(months)
    )
    before = fact.read()
    with cached(delivered_orders(backfill_orders)) as delivered:
        fact.replace_partitions(with_item_totals(delivered, order_items), months)

    is_after = col("is_after")
    is_late = col("is_late_delivery")
    snapshots = before.withColumn("is_after", lit(False)).unionByName(
        fact.read().withColumn("is_after", lit(True))
    )
    return snapshots.groupBy(FACT_PARTITION).agg(
        is_true(col(FACT_PARTITION).isin(months)).alias("rebuilt"),
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        count_if(is_late & ~is_after).alias("late_before"),
        count_if(is_late & is_after).alias("late_after"),
        money_sum(when(is_after, col("total_price"))).alias("price_after"),
    )
