"""Tests that streaming results match batch semantics across micro-batches, stops and restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from parcelstar.streaming.activity import (
    HOURLY_ACTIVITY,
    LATE_UPDATES,
    TRANSIT_TIMES,
    start_hourly_activity_stream,
    start_transit_times_stream,
)
from parcelstar.streaming.job import StreamJob
from parcelstar.streaming.orders import (
    OVERDUE_ORDERS,
    start_fact_orders_stream,
    start_overdue_orders_stream,
)
from tests.support import (
    Feed,
    make_source_df,
    order,
    collect_sorted_rows,
    settings,
    update,
    utc,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def running_job(spark, tmp_path) -> StreamJob:
    return StreamJob(spark, str(tmp_path / "job"), interval="100 milliseconds")


@pytest.fixture
def updates(tmp_path) -> Feed:
    return Feed(tmp_path / "data", "order_updates")


def test_order_becomes_overdue_as_event_time_advances_and_clears_on_delivery(
    spark, running_job, updates
):
    open_order = order(
        order_status="shipped", order_estimated_delivery_date="2019-01-05 00:00:00"
    )
    query = start_overdue_orders_stream(
        running_job,
        updates.stream(spark),
        make_source_df(spark, "raw_orders", [open_order]),
    )

    def process_and_get_overdue(*events):
        updates.send(events)
        query.processAllAvailable()
        return collect_sorted_rows(
            running_job.table(OVERDUE_ORDERS).read().select("order_id", "days_overdue")
        )

    assert process_and_get_overdue(update(1, "2019-01-05", "other")) == []
    assert process_and_get_overdue(update(2, "2019-01-07 01:00", "other")) == [
        ("o1", 2)
    ]
    assert process_and_get_overdue(update(3, "2019-01-06", "o1")) == []


def test_out_of_order_shipment_event_updates_transit_time(spark, running_job, updates):
    query = start_transit_times_stream(
        running_job, updates.stream(spark), timedelta(days=3)
    )

    def process_and_get_hours(*events):
        updates.send(events)
        query.processAllAvailable()
        return [
            row.transit_hours
            for row in running_job.table(TRANSIT_TIMES).read().collect()
        ]

    assert process_and_get_hours(update(1, "2019-01-10"), update(2, "2019-01-20")) == []
    assert process_and_get_hours(update(3, "2019-01-19", order_status="shipped")) == [
        24.0
    ]
    assert process_and_get_hours(update(4, "2019-01-15", order_status="shipped")) == [
        None
    ]
    assert process_and_get_hours(update(5, "2019-01-07", order_status="shipped")) == [
        72.0
    ]


def test_late_updates_are_deduplicated_and_quarantined(spark, running_job, updates):
    on_time_update = update(
        1, "2019-01-01 10:30", received_at=utc("2019-01-02 10:30:00")
    )
    late_update = update(2, "2019-01-01 10:30", received_at=utc("2019-01-02 10:30:01"))
    query = start_hourly_activity_stream(running_job, updates.stream(spark))
    for events in ([on_time_update, late_update, late_update], [late_update]):
        updates.send(events)
        query.processAllAvailable()

    counts = running_job.table(HOURLY_ACTIVITY).read()
    assert collect_sorted_rows(counts) == [(utc("2019-01-01 10:00"), "delivered", 1, 1)]
    assert collect_sorted_rows(
        running_job.table(LATE_UPDATES).read().select("update_id")
    ) == [(2,)]
