"""Entry points that run each streaming job until all available data in `data_dir` is processed.

A job stores its checkpoint and tables in `job_dir`, so rerunning it there processes only new data.
Without a `job_dir`, it starts a new run in the session's scratch directory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelstar.ml.models import ModelStore
from parcelstar.sources.raw import RawTables
from parcelstar.streaming import activity, arrivals, orders
from parcelstar.streaming.job import StreamJob
from parcelstar.warehouse.marts import LiveMarts, Warehouse
from parcelstar.warehouse.staging import observed_points, read_staging_view


def stream_fact_orders(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Update the stored fact table from the order feed. `job_dir` may be a warehouse root."""
    raw = RawTables(spark, data_dir)
    job = StreamJob.at(spark, job_dir)
    warehouse = Warehouse(spark, job.root)
    fact_table = warehouse.store_if_missing("fact_orders", LiveMarts(raw))
    orders.start_fact_orders_stream(
        job,
        raw.stream("order_updates"),
        fact_table,
        read_staging_view(raw, "stg_order_items"),
    ).awaitTermination()
    return warehouse["fact_orders"]


def stream_late_by_state(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return late delivery rates by state, reflecting corrections, cancellations and deletions."""
    raw = RawTables(spark, data_dir)
    job = StreamJob.at(spark, job_dir)
    orders.start_late_rates_stream(
        job, raw.stream("order_updates"), raw["raw_orders"], LiveMarts(raw).customers()
    ).awaitTermination()
    return job.table(orders.LATE_BY_STATE).read()


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return open orders past their estimated delivery time as of the feed's latest event time."""
    raw = RawTables(spark, data_dir)
    job = StreamJob.at(spark, job_dir)
    updates = raw.stream("order_updates")
    orders.start_overdue_orders_stream(
        job, updates, raw["raw_orders"]
    ).awaitTermination()
    return job.table(orders.OVERDUE_ORDERS).read()


def stream_hourly_order_activity(
    spark: SparkSession,
    data_dir: str,
    allowed_delay_hours: float = 24.0,
    job_dir: str | None = None,
) -> DataFrame:
    """Count order updates by hour and status, with late-arriving updates counted separately."""
    raw = RawTables(spark, data_dir)
    job = StreamJob.at(spark, job_dir)
    activity.start_hourly_activity_stream(
        job, raw.stream("order_updates"), timedelta(hours=allowed_delay_hours)
    ).awaitTermination()
    return job.table(activity.HOURLY_ACTIVITY).read()


def stream_transit_times(
    spark: SparkSession,
    data_dir: str,
    longest_transit_days: float = 30.0,
    job_dir: str | None = None,
) -> DataFrame:
    """Match each shipment in the feed to its delivery, if any, within `longest_transit_days`."""
    raw = RawTables(spark, data_dir)
    job = StreamJob.at(spark, job_dir)
    activity.start_transit_times_stream(
        job, raw.stream("order_updates"), timedelta(days=longest_transit_days)
    ).awaitTermination()
    return job.table(activity.TRANSIT_TIMES).read().drop(activity.SHIPPING_MONTH)


def stream_zip_centroids(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return each zip code's centroid, updated incrementally as geolocation points arrive."""
    raw = RawTables(spark, data_dir)
    job = StreamJob.at(spark, job_dir)
    points = observed_points(raw.stream("raw_geolocations"))
    arrivals.start_zip_centroids_stream(job, points).awaitTermination()
    return job.table(arrivals.ZIP_CENTROIDS).read()
