"""Streaming aggregations over the order update feed: hourly activity and transit times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count_if, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from parcelstar.changes.merging import merge_changes, get_affected_partitions
from parcelstar.changes.orders import get_update_status
from parcelstar.functions.times import (
    truncate_to_month,
    utc_date,
    utc_hour,
    utc_hours_between,
)
from parcelstar.session import cached
from parcelstar.sources.tables import BatchId
from parcelstar.streaming.job import StreamJob, deduplicate_batch

HOURLY_ACTIVITY = "hourly_activity"
LATE_UPDATES = "late_updates"
TRANSIT_TIMES = "transit_times"
SHIPPING_MONTH = "shipping_month"

_HOUR = timedelta(hours=1)


def start_hourly_activity_stream(
    job: StreamJob,
    updates: DataFrame,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Count deduplicated updates by hour and status in the job's `HOURLY_ACTIVITY` table.

    Updates received more than `allowed_lateness` after their event time are counted separately and
    stored in `LATE_UPDATES`. Lateness is computed per row rather than from a watermark, so the
    counts don't depend on micro-batch boundaries.
    """
    is_late = utc_hours_between("updated_at", "received_at") > allowed_lateness / _HOUR

    def count_updates(df: DataFrame) -> DataFrame:
        return df.groupBy(
            utc_hour("updated_at").alias("hour_start"),
            get_update_status().alias("status"),
        ).agg(count_if(~is_late).alias("updates"), count_if(is_late).alias("too_late"))

    empty_df = job.no_rows(updates)
    seen_table = job.table("seen_updates").create_if_missing(
        empty_df.select("update_id", "received_at")
    )
    late_table = job.table(LATE_UPDATES).create_if_missing(empty_df)
    activity_table = job.table(HOURLY_ACTIVITY).create_if_missing(
        count_updates(empty_df)
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(
            deduplicate_batch(batch_df, seen_table, "update_id", "received_at")
        ) as new_df:
            totals = (
                activity_table.read()
                .unionByName(count_updates(new_df))
                .groupBy("hour_start", "status")
                .agg(
                    F.sum("updates").alias("updates"),
                    F.sum("too_late").alias("too_late"),
                )
            )
            activity_table.replace(totals, batch=batch)
            late_table.append(new_df.filter(is_late), batch=batch)
            # Commit this last so a retried batch doesn't drop its own updates as duplicates.
            seen_table.append(new_df, batch=batch)

    return job.for_new_rows(updates, write_batch)


def start_transit_times_stream(
    job: StreamJob, updates: DataFrame, max_transit_time: timedelta = timedelta(days=30)
) -> StreamingQuery:
    """Upsert each order's first shipment and its delivery into the job's `TRANSIT_TIMES` table.

    An earlier shipment can arrive out of order at any time and change which delivery matches. The
    state store therefore holds each order's distinct delivery times along with its first shipment,
    which avoids rereading an update log. The table is partitioned by `SHIPPING_MONTH`, and each
    micro-batch rewrites only the affected partitions.
    """
    shipped_at, delivered_at = (
        when(col("order_status") == status, col("updated_at"))
        for status in ("shipped", "delivered")
    )

    def is_in_transit_window(delivery_time: Column) -> Column:
        return utc_hours_between("shipped_at", delivery_time).between(
            0, max_transit_time / _HOUR
        )

    transit_df = (
        updates.filter(
            ~col("is_deleted") & col("order_status").isin("shipped", "delivered")
        )
        .groupBy("order_id")
        .agg(
            F.min(shipped_at).alias("shipped_at"),
            collect_set(delivered_at).alias("deliveries"),
            collect_set(truncate_to_month(utc_date(shipped_at))).alias("months"),
        )
        .filter(isnotnull("shipped_at"))
        .withColumn(
            "delivered_at", array_min(F.filter("deliveries", is_in_transit_window))
        )
        .withColumn("transit_hours", utc_hours_between("shipped_at", "delivered_at"))
        .withColumn(SHIPPING_MONTH, truncate_to_month(utc_date("shipped_at")))
        .drop("deliveries")
    )
    table = job.table(TRANSIT_TIMES)
    table.create_if_missing(
        job.no_rows(transit_df).drop("months"), partition_by=SHIPPING_MONTH
    )

    def upsert_batch(changes_df: DataFrame, batch: BatchId) -> None:
        affected_months = get_affected_partitions(changes_df, "months")
        merge_changes(
            table, changes_df, "order_id", partitions=affected_months, batch=batch
        )

    return job.for_changed_keys(transit_df, upsert_batch)
