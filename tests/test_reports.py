"""Tests for reports: hand-computed cases, row ordering and error bounds of approximate results."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from parcelstar.operators.relational import create_small_dataframe
from parcelstar.reports.backlog import daily_backlog
from parcelstar.reports.monitoring import delivered_share_by_day, weekly_late_alerts
from parcelstar.reports.sales import find_heavy_hitter_products
from tests.support import make_source_df, order, collect_sorted_rows, source


def customers(spark, **states):
    return create_small_dataframe(
        spark, states.items(), "customer_id string, customer_state string"
    )


def test_backlog_includes_order_through_day_before_delivery(spark):
    orders = [
        order("late", order_estimated_delivery_date="2018-10-04 00:00:00"),
        order("open", order_status="shipped", order_estimated_delivery_date=None),
        order("same day", order_purchase_timestamp="2018-10-05 08:00:00"),
        order("canceled", order_status="canceled"),
    ]
    date_range = date(2018, 10, 3), date(2018, 10, 5)
    backlog_df = daily_backlog(
        make_source_df(spark, "raw_orders", orders),
        customers(spark, c1="SP"),
        *date_range,
    )
    assert [
        (day.day, *counts) for day, _, *counts in collect_sorted_rows(backlog_df)
    ] == [
        (3, 2, 0),
        (4, 2, 1),
        (5, 1, 0),
    ]


def test_delivered_share_treats_open_orders_as_right_censored(spark):
    orders = [
        order("after four days"),
        order("after nine days", order_delivered_customer_date="2018-10-10 12:00:00"),
        order("open", order_status="shipped"),
        order(
            "young",
            order_status="created",
            order_purchase_timestamp="2018-10-15 09:00:00",
        ),
    ]
    curve_df = delivered_share_by_day(
        make_source_df(spark, "raw_orders", orders),
        customers(spark, c1="SP"),
        date(2018, 10, 20),
    )
    assert collect_sorted_rows(curve_df) == [
        ("SP", 4, 1, 4, 0.25),
        ("SP", 9, 1, 2, 0.625),
    ]


def test_late_rate_increase_alerts_only_with_sufficient_sample_size(spark):
    previous_week = date(2018, 10, 1)
    week = date(2018, 10, 8)
    outcomes = [
        (previous_week, False),
        (previous_week, False),
        (week, False),
        (week, True),
    ]
    fact_df = create_small_dataframe(
        spark,
        [
            (customer_id, *outcome)
            for customer_id in ["few", *["many"] * 20]
            for outcome in outcomes
        ],
        "customer_id string, date_id date, is_late_delivery boolean",
    )
    alerts_df = weekly_late_alerts(
        fact_df, customers(spark, few="AC", many="SP")
    ).where("is_alert")
    assert collect_sorted_rows(alerts_df.select("customer_state", "purchase_week")) == [
        ("SP", week)
    ]


def test_finds_heavy_hitters_among_long_tail_products(spark):
    product_id = (
        when(col("id") % 3 == 0, "hot")
        .when(col("id") % 300 == 1, "heavy")
        .when(col("id") % 1_500 == 2, "light")
        .otherwise(col("id").cast("string"))
    )
    items_df = spark.range(30_100).select(
        when(col("id") < 30_000, product_id).alias("product_id")
    )
    assert collect_sorted_rows(find_heavy_hitter_products(items_df)) == [
        ("heavy", 100, 30_000),
        ("hot", 10_000, 30_000),
    ]
