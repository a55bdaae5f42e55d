"""Tests for star schema business rules, using hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from parcelstar.catalog import discover_queries
from parcelstar.sources.raw import RawTables
from parcelstar.sources.schemas import SchemaMismatchError
from parcelstar.warehouse.dimensions import build_dim_time
from parcelstar.warehouse.orders import build_fact_orders
from tests.support import (
    arrow_table,
    assert_matches_reference_sql,
    make_source_df,
    order,
    collect_sorted_rows,
    write_tables,
)


def make_fact_orders(spark, orders, lines=()):
    return build_fact_orders(
        make_source_df(spark, "raw_orders", orders),
        make_source_df(spark, "raw_order_items", lines),
    )


def test_fact_orders_requires_exact_delivered_status_and_valid_delivery_timestamp(
    spark,
):
    orders = [
        order("kept"),
        order("shipped", order_status="shipped"),
        order("capital", order_status="Delivered"),
        order("no time", order_delivered_customer_date=None),
        order("no such day", order_delivered_customer_date="2018-11-31 10:00:00"),
    ]
    assert collect_sorted_rows(make_fact_orders(spark, orders)) == [
        ("kept", "c1", None, date(2018, 10, 1), None, None, 4, False, "delivered")
    ]


def test_delivery_days_use_calendar_dates_and_late_flag_uses_timestamps(spark):
    orders = [
        order("a", order_purchase_timestamp="2018-10-04 23:59:00"),
        order("b", order_delivered_customer_date="2018-10-10 00:00:00"),
        order("c", order_delivered_customer_date="2018-10-10 00:00:01"),
        order("d", order_delivered_customer_date="2018-09-30 12:00:00"),
        order("e", order_purchase_timestamp=None, order_estimated_delivery_date=None),
    ]
    fact_df = make_fact_orders(spark, orders).select(
        "order_id", "actual_delivery_days", "is_late_delivery"
    )
    assert collect_sorted_rows(fact_df) == [
        ("a", 1, False),
        ("b", 9, False),
        ("c", 9, True),
        ("d", -1, False),
        ("e", None, False),
    ]


def test_fact_orders_uses_first_line_product_and_sums_all_lines(spark):
    lines = [
        {
            "order_id": "o1",
            "order_item_id": item_id,
            "product_id": product_id,
            "price": price,
        }
        for item_id, product_id, price in [
            (2, "a", 0.1),
            (1, "c", 0.2),
            (1, "b", None),
            (1, None, 0.4),
        ]
    ]
    fact_df = make_fact_orders(spark, [order()], lines).select(
        "product_id", "total_price", "total_freight"
    )
    assert collect_sorted_rows(fact_df) == [("b", 0.7, None)]


def test_dim_time_has_expected_calendar_attributes(spark, odd_dir):
    assert_matches_reference_sql(build_dim_time(spark), "dim_time", odd_dir)
    assert collect_sorted_rows(
        build_dim_time(spark, date(2021, 10, 31), date(2021, 11, 1))
    ) == [
        (date(2021, 10, 31), 2021, 10, 31, 0, False),
        (date(2021, 11, 1), 2021, 11, 1, 1, True),
    ]


def test_schema_mismatch_reports_actual_and_expected_types(spark, tmp_path):
    sellers = arrow_table("raw_sellers", [])
    sellers = sellers.set_column(1, "seller_zip_code_prefix", sellers["seller_id"])
    pq.write_table(sellers, tmp_path / "raw_sellers.parquet")
    with pytest.raises(SchemaMismatchError, match="is string, but should be bigint"):
        RawTables(spark, str(tmp_path)).require(["raw_sellers"])


@pytest.mark.parametrize("name", ["stream_transit_times"])
def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path, name):
    write_tables(tmp_path)
    for table_name in ("raw_orders", "order_updates"):
        incomplete_table = arrow_table(table_name, []).drop(
            ["order_estimated_delivery_date"]
        )
        pq.write_table(incomplete_table, tmp_path / f"{table_name}.parquet")
    with pytest.raises(
        SchemaMismatchError, match="has no column order_estimated_delivery_date"
    ):
        discover_queries()[name](spark, str(tmp_path))
