"""Tests that incremental jobs produce the same tables regardless of batching, replays or crashes."""

from __future__ import annotations

import pytest
from parcelstar.changes.orders import OrderStore
from parcelstar.sources.tables import Table
from parcelstar.warehouse.marts import Warehouse
from tests.support import (
    assert_matches_reference_sql,
    assert_frames_equal,
    make_source_df,
    order,
    collect_sorted_rows,
    update,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_stale_updates_do_not_overwrite_or_undelete_orders(spark, tmp_path):
    store = OrderStore(Table(spark, str(tmp_path)))
    store.create_if_missing(
        make_source_df(spark, "raw_orders", [order("o1"), order("o2"), order("o3")])
    )
    latest_updates = [
        update(1, "2019-01-09", "o1", order_status="canceled"),
        update(2, "2019-01-09", "o2", is_deleted=True),
    ]
    stale_updates = [update(3, "2019-01-02", "o1"), update(4, "2019-01-02", "o2")]
    for updates in (latest_updates, stale_updates):
        store.merge(make_source_df(spark, "order_updates", updates))

    current_df = store.current().select("order_id", "order_status", "last_update_id")
    assert collect_sorted_rows(current_df) == [
        ("o1", "canceled", 1),
        ("o3", "delivered", None),
    ]


def test_merge_handles_overlapping_out_of_order_batches(
    spark, tmp_path, odd_tables, odd_dir
):
    updates = odd_tables["order_updates"]
    store = OrderStore(Table(spark, str(tmp_path)))
    store.create_if_missing(
        make_source_df(spark, "raw_orders", odd_tables["raw_orders"])
    )
    for batch in (updates[200:], updates[:120], updates[100:220]):
        store.merge(make_source_df(spark, "order_updates", batch))
    assert_matches_reference_sql(store.current(), "merged_orders", odd_dir)


def test_merge_callback_receives_stored_versions_of_affected_orders(spark, tmp_path):
    store = OrderStore(Table(spark, str(tmp_path)))
    store.create_if_missing(
        make_source_df(spark, "raw_orders", [order("o1"), order("o2"), order("o2")])
    )
    first_batch = [
        update(1, "2019-01-09", "o1", order_status=None),
        update(2, "2019-01-09", None),
    ]
    second_batch = [
        update(3, "2019-01-02", "o1", order_purchase_timestamp="2015-05-05 10:00:00"),
        update(4, "2019-01-02", "o2", is_deleted=True),
        *[update(5, "2019-01-02", "o3", order_purchase_timestamp=None)] * 2,
    ]
    callback_inputs = []
    for batch in (first_batch, second_batch, []):
        updates_df = make_source_df(spark, "order_updates", batch)
        store.merge(
            updates_df,
            then=lambda orders_df: callback_inputs.append(orders_df.toArrow()),
        )
        assert_frames_equal(callback_inputs[-1], store.versions_of(updates_df))
    assert [orders.num_rows for orders in callback_inputs] == [1, 4, 0]
