"""Tests for the daily order forecast."""

from __future__ import annotations

from datetime import date

import pytest

from parcelstar.ml.demand import forecast_orders
from parcelstar.ml.queries import forecast_daily_orders
from tests.support import (
    run_reference_sql,
    make_source_df,
    order,
    sample_dir,
    source,
    write_tables,
)


def test_forecast_beats_four_week_average_baseline(spark):
    data_dir = sample_dir("sf0.1")
    orders_pdf = run_reference_sql("order_timelines", data_dir).merge(
        source("raw_customers", data_dir)
    )

    def count_by_state(start: str, end_exclusive: str):
        in_range = orders_pdf.purchased_at.between(
            start, end_exclusive, inclusive="left"
        )
        return orders_pdf[in_range].customer_state.value_counts()

    forecast_pdf = forecast_daily_orders(spark, data_dir).toPandas()
    states = count_by_state("2016-07-01", "2018-10-01").index
    assert forecast_pdf.groupby(
        "customer_state"
    ).date_id.nunique().to_dict() == dict.fromkeys(states, 92)
    assert (
        forecast_pdf.actual_orders.sum()
        == count_by_state("2018-10-01", "2019-01-01").reindex(states).sum()
    )

    baseline = forecast_pdf.customer_state.map(
        count_by_state("2018-09-03", "2018-10-01") / 28
    ).fillna(0)
    errors = [
        predicted - forecast_pdf.actual_orders
        for predicted in (forecast_pdf.forecast_orders, baseline)
    ]
    daily_total_maes = [
        error.groupby(forecast_pdf.date_id).sum().abs().mean() for error in errors
    ]
    assert errors[0].abs().mean() <= errors[1].abs().mean()
    assert daily_total_maes[0] <= 0.7 * daily_total_maes[1]


def test_forecast_extrapolates_short_constant_history_without_leakage(spark):
    timestamps = [
        f"2018-10-{day:02} 09:00:00"
        for day in [*range(1, 15), *range(1, 15), *[15] * 50]
    ]
    orders_df = make_source_df(
        spark, "raw_orders", [order(order_purchase_timestamp=ts) for ts in timestamps]
    )
    customers_df = make_source_df(
        spark, "raw_customers", [{"customer_id": "c1", "customer_state": "SP"}]
    )
    forecast_rows = forecast_orders(
        orders_df, customers_df, date(2018, 10, 1), date(2018, 10, 14), 60
    ).collect()
    assert [row.forecast_orders for row in forecast_rows] == pytest.approx(
        [2.0] * 60, rel=0.01
    )


def test_empty_input_returns_empty_forecast(spark, tmp_path):
    assert forecast_daily_orders(spark, write_tables(tmp_path)).isEmpty()
