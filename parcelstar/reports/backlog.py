"""Daily backlog of open and overdue orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from parcelstar.warehouse.orders import is_delivered, is_open, with_timeline
from parcelstar.warehouse.star import with_customer


def daily_backlog(
    orders: DataFrame, dim_customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return `open_orders` and `overdue_orders` for each day and state with any open orders.

    An order is open from its purchase date through the day before delivery, or indefinitely if not
    yet delivered. It is overdue from its estimated delivery date. To avoid exploding to one row per
    order and day, each order emits +1/-1 deltas that feed a daily running total per state.
    """
    exclusive_end = lit(last_day + timedelta(days=1))
    start = greatest("date_id", lit(first_day))
    end = least(when(is_delivered(), to_date("delivered_at")), exclusive_end)
    due = greatest(start, coalesce(to_date("estimated_at"), exclusive_end))
    intervals = (
        with_timeline(orders)
        .filter(isnotnull("date_id") & (is_open() | is_delivered()))
        .select("customer_id", start.alias("start"), due.alias("due"), end.alias("end"))
    )
    deltas = array(
        _step(least("start", "end"), opened=1, overdue=0),
        _step(least("due", "end"), opened=0, overdue=1),
        _step(col("end"), opened=-1, overdue=-1),
    )
    daily_deltas = (
        with_customer(intervals, dim_customers, "customer_state")
        .select("customer_state", inline(deltas))
        .groupBy("customer_state", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "open_orders": F.sum("opened").over(state_window),
            "overdue_orders": F.sum("overdue").over(state_window),
            "unchanged_until": date_sub(lead("day").over(state_window), 1),
        }
    )
    return running_totals.filter(col("open_orders") > 0).select(
        explode(sequence("day", "unchanged_until")).alias("date_id"),
        "customer_state",
        "open_orders",
        "overdue_orders",
    )


def _step(day: Column, opened: int, overdue: int) -> Column:
    return struct(
        day.alias("day"), lit(opened).alias("opened"), lit(overdue).alias("overdue")
    )
