"""Streaming jobs that keep tables in sync with each order's latest state in the change feed.

Spark's state store holds the latest update for every order seen in the feed and emits it whenever
a batch contains that order. Late updates are always accepted, and stale ones have no effect. Any
other order attributes a job needs are also held in state, so batches never scan the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from parcelstar.changes.facts import build_fact_revisions
from parcelstar.changes.merging import merge_changes, get_affected_partitions
from parcelstar.changes.orders import VERSION_COLUMNS, get_latest_updates
from parcelstar.functions.columns import is_in_null_safe, is_true
from parcelstar.functions.times import utc_date, utc_instant
from parcelstar.operators.relational import union_all
from parcelstar.reports.lateness import (
    LATE_COUNTS,
    late_counts,
    summed_by_state,
    with_late_pct,
)
from parcelstar.session import cached
from parcelstar.sources.schemas import ORDER_COLUMNS
from parcelstar.sources.tables import BatchId, Table
from parcelstar.streaming.job import StreamJob
from parcelstar.warehouse.marts import FACT_PARTITION
from parcelstar.warehouse.orders import (
    delivered_orders,
    is_open,
    item_totals,
    with_purchase_month,
    with_timeline,
)
from parcelstar.warehouse.star import with_customer

LATE_BY_STATE = "late_by_state"
OVERDUE_ORDERS = "overdue_orders"


def start_fact_orders_stream(
    job: StreamJob, updates: DataFrame, fact_table: Table, order_items: DataFrame
) -> StreamingQuery:
    """Start a stream that applies upserts and deletes to `fact_table` as updates arrive.

    Item totals are computed once, on the first run. Each batch reads and rewrites only the month
    partitions of the orders it changes.
    """

    def write_batch(changed_df: DataFrame, batch_id: BatchId) -> None:
        merge_changes(
            fact_table,
            build_fact_revisions(changed_df),
            "order_id",
            partitions=get_affected_partitions(changed_df, "months"),
            remove_if=~col("is_fact"),
            batch=batch_id,
        )

    order_partitions = fact_table.read().select("order_id", FACT_PARTITION)
    initial_state = order_partitions.join(item_totals(order_items), "order_id", "full")
    return job.for_changed_keys(
        _get_changed_orders(job, updates, initial_state), write_batch
    )


def _get_changed_orders(
    job: StreamJob, updates: DataFrame, initial_state: DataFrame
) -> DataFrame:
    """Like `get_latest_updates`, plus `months`: every purchase month the order has had.

    `initial_state` has one row per order with its initial month. Extra columns are passed through.
    """
    latest = struct(*VERSION_COLUMNS, "is_deleted", *ORDER_COLUMNS[1:]).alias("latest")
    events = with_purchase_month(updates).select("order_id", FACT_PARTITION, latest)
    snapshot_stream = job.opening_stream("orders_at_start", initial_state)
    extra_columns = [
        name
        for name in initial_state.columns
        if name not in ("order_id", FACT_PARTITION)
    ]
    return (
        events.unionByName(snapshot_stream, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            # Wrap the month in a struct so that collect_set keeps nulls.
            collect_set(struct(FACT_PARTITION))[FACT_PARTITION].alias("months"),
            *(F.max(name).alias(name) for name in ("latest", *extra_columns)),
        )
        .filter(isnotnull("latest"))
        .select("order_id", "latest.*", "months", *extra_columns)
    )


def start_late_rates_stream(
    job: StreamJob,
    updates: DataFrame,
    initial_orders: DataFrame,
    dim_customers: DataFrame,
) -> StreamingQuery:
    """Start a stream that maintains the `LATE_BY_STATE` table, seeded from `initial_orders`.

    A ledger partitioned by purchase month records each order's current contribution. Each batch
    retracts its orders' old entries from the report and adds the new ones, so the report is never
    fully recomputed and unaffected ledger partitions are not read.
    """

    def build_ledger_entries(orders: DataFrame) -> DataFrame:
        deliveries = with_customer(
            delivered_orders(orders), dim_customers, "customer_state"
        )
        return deliveries.select(
            "order_id", "customer_state", "is_late_delivery", FACT_PARTITION
        )

    ledger = job.table("counted_orders")
    ledger.create_if_missing(
        build_ledger_entries(initial_orders), partition_by=FACT_PARTITION
    )
    report = job.table(LATE_BY_STATE).create_if_missing(
        with_late_pct(late_counts(ledger.read()))
    )

    def write_batch(changed_df: DataFrame, batch_id: BatchId) -> None:
        changed_ids = changed_df.select("order_id")
        months = get_affected_partitions(changed_df, "months")
        partition_entries = ledger.read().filter(
            is_in_null_safe(FACT_PARTITION, months)
        )
        old_entries = partition_entries.join(changed_ids, "order_id", "semi")
        with cached(
            build_ledger_entries(changed_df.filter(~col("is_deleted")))
        ) as new_entries:
            # Write the report first: it needs the pre-merge ledger, even if the batch is replayed.
            report.replace(
                _apply_report_deltas(report.read(), old_entries, new_entries),
                batch=batch_id,
            )
            merge_changes(
                ledger,
                changed_ids.join(new_entries, "order_id", "left"),
                "order_id",
                partitions=months,
                remove_if=isnull("is_late_delivery"),
                batch=batch_id,
            )

    initial_state = ledger.read().select("order_id", FACT_PARTITION)
    return job.for_changed_keys(
        _get_changed_orders(job, updates, initial_state), write_batch
    )


def _apply_report_deltas(
    report: DataFrame, old_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    retractions = late_counts(old_entries).withColumns(
        {name: -col(name) for name in LATE_COUNTS}
    )
    totals = summed_by_state(
        union_all([report.drop("late_pct"), retractions, late_counts(new_entries)])
    )
    return with_late_pct(totals.filter(col("total_orders") > 0))


def start_overdue_orders_stream(
    job: StreamJob, updates: DataFrame, initial_orders: DataFrame
) -> StreamingQuery:
    """Start a stream that maintains the `OVERDUE_ORDERS` table, seeded from `initial_orders`.

    The event-time clock is the maximum `updated_at` seen so far. An order can become overdue
    without receiving an update, so each batch rechecks all open orders, which are stored
    separately from closed ones.
    """

    def with_utc_estimate(orders: DataFrame) -> DataFrame:
        return with_timeline(orders).withColumn(
            "estimated_at", utc_instant("estimated_at")
        )

    is_pending = is_true(is_open()) & isnotnull("estimated_at")
    pending_table = job.table("awaited_orders").create_if_missing(
        with_utc_estimate(initial_orders)
        .filter(is_pending)
        .select("order_id", "order_status", "estimated_at")
    )
    clock_table = job.table("clock")
    overdue_table = job.table(OVERDUE_ORDERS).create_if_missing(
        _filter_overdue_orders(pending_table.read(), None)
    )

    def write_batch(changed_df: DataFrame, batch_id: BatchId) -> None:
        should_remove = col("is_deleted") | ~is_pending
        merge_changes(
            pending_table,
            with_utc_estimate(changed_df),
            "order_id",
            remove_if=should_remove,
            batch=batch_id,
        )
        event_times = changed_df.select(unix_micros("updated_at").alias("micros"))
        if clock_table.exists():
            event_times = event_times.union(clock_table.read())
        clock_table.replace(
            event_times.agg(F.max("micros").alias("micros")), batch=batch_id
        )
        overdue_table.replace(
            _filter_overdue_orders(
                pending_table.read(), clock_table.read().collect()[0].micros
            ),
            batch=batch_id,
        )

    return job.for_changed_keys(get_latest_updates(updates), write_batch)


def _filter_overdue_orders(
    pending_orders: DataFrame, clock_micros: int | None
) -> DataFrame:
    now = timestamp_micros(lit(clock_micros).cast("bigint"))
    days_overdue = datediff(utc_date(now), utc_date("estimated_at"))
    return pending_orders.filter(col("estimated_at") < now).withColumn(
        "days_overdue", days_overdue
    )
