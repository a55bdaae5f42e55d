"""Forecast daily orders per state for delivery capacity planning.

Most states have too few daily orders to estimate their own seasonality. A Poisson regression
therefore learns trend, weekday, peak season and Black Friday effects from the daily totals, and the
forecast is allocated to states by their share of orders over the last year.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    lit,
    log,
    posexplode,
    when,
    zeroifnull,
)

from parcelstar.functions.columns import nested_literal
from parcelstar.functions.times import parse_date
from parcelstar.operators.joins import materialize_for_join
from parcelstar.warehouse.dimensions import build_dim_time
from parcelstar.warehouse.star import with_customer

SHARE_DAYS = 365
# Just enough to keep the coefficient at 0 for a season that is absent from the history.
REGULARIZATION_STRENGTH = 1e-6


def forecast_orders(
    orders: DataFrame,
    dim_customers: DataFrame,
    start: date,
    end: date,
    horizon_days: int,
) -> DataFrame:
    """Return daily `actual_orders` and `forecast_orders` by state for the horizon after `end`.

    Covers the states with orders from `start` through `end`. Later orders don't affect forecasts.
    """
    if end < start or horizon_days < 1:
        raise ValueError("Both the history and the horizon need at least one day")
    horizon_end = end + timedelta(horizon_days)
    day = col("date_id")
    dated = orders.select(
        "customer_id", parse_date("order_purchase_timestamp").alias("date_id")
    )
    with_state = with_customer(
        dated.filter(day.between(start, horizon_end)), dim_customers, "customer_state"
    )
    daily = materialize_for_join(
        with_state.dropna().groupBy("customer_state", "date_id").count()
    )
    history = daily.filter(day <= end)

    recent_count = zeroifnull(
        F.sum(when(day > end - timedelta(SHARE_DAYS), col("count")))
    )
    share = recent_count / max(history.agg(recent_count).first()[0], 1)
    totals = nested_literal(
        _forecast_daily_totals(history, start, end, horizon_end), "array<double>"
    )
    return (
        history.groupBy("customer_state")
        .agg(share.alias("share"))
        .select("*", posexplode(totals).alias("ahead", "total"))
        .withColumn("date_id", date_add(lit(end), col("ahead") + 1))
        .join(daily, ["customer_state", "date_id"], "left")
        .select(
            "customer_state",
            "date_id",
            zeroifnull("count").alias("actual_orders"),
            (col("share") * col("total")).alias("forecast_orders"),
        )
    )


def _forecast_daily_totals(
    history: DataFrame, start: date, end: date, horizon_end: date
) -> list[float]:
    """Forecast total orders across all states for each day after `end` through `horizon_end`."""
    if history.isEmpty():
        return []
    calendar = build_dim_time(history.sparkSession, start, horizon_end)
    days = calendar.select("date_id", _features(start, end).alias("features"))
    totals = history.groupBy("date_id").agg(F.sum("count").alias("label"))
    train = (
        days.filter(col("date_id") <= end)
        .join(totals, "date_id", "left")
        .fillna({"label": 0})
    )
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=REGULARIZATION_STRENGTH, tol=1e-4
    )
    forecast = regression.fit(materialize_for_join(train)).transform(
        days.filter(col("date_id") > end)
    )
    return [
        total for _, total in sorted(forecast.select("date_id", "prediction").collect())
    ]


def _features(start: date, end: date) -> Column:
    """Build the trend and seasonality feature vector.

    Growth follows a power law in the shop's age, assumed to be a third of the history at `start`.
    """
    age = datediff("date_id", lit(start)) + ((end - start).days + 1) / 3
    weekday = col("day_of_week")
    is_black_friday = (col("month") == 11) & (weekday == 5) & col("day").between(23, 29)
    features = [log(age), col("is_peak_season"), is_black_friday]
    features += [weekday == day_number for day_number in range(1, 7)]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))
