"""Model serving: score requests, open orders and the full state-by-category prediction grid."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    isnotnull,
    isnull,
    lit,
    rint,
    to_date,
    when,
)

from parcelstar.functions.columns import first_match, is_true
from parcelstar.ml.features import with_codes
from parcelstar.ml.models import Model, with_prediction
from parcelstar.operators.joins import materialize_for_join
from parcelstar.operators.relational import create_small_dataframe, union_all
from parcelstar.session import cached
from parcelstar.sources.tables import store_tables
from parcelstar.warehouse.orders import is_open, with_item_totals, with_timeline

ACCEPTED = "ok"
MAX_GRID_STATES = 10_000


class RejectedRequestError(ValueError):
    """Raised when a prediction request fails validation."""


class NumericInputSpec(NamedTuple):
    """Inclusive bounds, default value and rejection reason for a numeric input."""

    least: float
    greatest: float
    default: float
    fault: str


NUMERIC_INPUT_SPECS = {
    "weight_g": NumericInputSpec(
        0.0, 50_000.0, default=500.0, fault="weight_out_of_range"
    ),
    "total_freight": NumericInputSpec(
        0.0, 500.0, default=20.0, fault="freight_out_of_range"
    ),
}


def validate_requests(requests_df: DataFrame, encodings_df: DataFrame) -> DataFrame:
    """Fill in defaults, encode labels, and set `status` to 'ok' or the first rejection reason."""
    filled_df = requests_df.withColumns(
        {
            name: coalesce(name, lit(spec.default))
            for name, spec in NUMERIC_INPUT_SPECS.items()
        }
    )
    rejection_rules = [
        *(
            (~col(name).between(spec.least, spec.greatest), spec.fault)
            for name, spec in NUMERIC_INPUT_SPECS.items()
        ),
        (isnull("state_code"), "unknown_state"),
        (isnull("category_code"), "unknown_category"),
    ]
    return with_codes(filled_df, encodings_df).withColumn(
        "status", first_match(rejection_rules, ACCEPTED)
    )


def score_requests(requests_df: DataFrame, model: Model) -> DataFrame:
    """Validate requests and add `predicted_days` and `whole_days`, which are null if rejected."""
    validated_df = validate_requests(requests_df, model.codes)
    days_if_accepted = when(col("status") == ACCEPTED, col("predicted_days"))
    return (
        with_prediction(validated_df, model.pipeline, "predicted_days")
        .withColumn("predicted_days", days_if_accepted)
        .withColumn("whole_days", whole_days("predicted_days"))
    )


def predict_single_order(
    model: Model,
    customer_state: str,
    category_name: str,
    weight_g: float | None = None,
    total_freight: float | None = None,
) -> int:
    """Predict the delivery time of a single order, in whole days."""
    request_df = create_small_dataframe(
        model.codes.sparkSession,
        [(customer_state, category_name, weight_g, total_freight)],
        "customer_state string, category_name string, weight_g double, total_freight double",
    )
    result = score_requests(request_df, model).first()
    if result.status != ACCEPTED:
        raise RejectedRequestError(f"The request can't be scored: {result.status}")
    return result.whole_days


def store_by_status(
    validated_df: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    """Write accepted rows to `table_name` and the rest to `rejected_requests`; read both back."""
    is_accepted = col("status") == ACCEPTED
    with cached(validated_df) as df:
        dfs = {
            table_name: df.filter(is_accepted),
            "rejected_requests": df.filter(~is_accepted),
        }
        return union_all(
            table.read() for table in store_tables(output_dir, dfs).values()
        )


def whole_days(days_col: str) -> Column:
    """Round a prediction to whole days for display, using half-to-even rounding."""
    return rint(days_col).try_cast("int")


def forecast_open_orders(
    orders_df: DataFrame,
    order_items_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    model: Model,
) -> DataFrame:
    """Predict each open order's delivery date and whether it is `at_risk` of being late.

    The deadline is midnight at the start of the promised date, so delivery on that date is late.
    Orders with a missing feature, an unseen label or no purchase time have `scored` set to false.
    """
    open_orders_df = with_timeline(orders_df.filter(is_open())).select(
        "order_id", "customer_id", "date_id", "estimated_at"
    )
    features_df = (
        with_item_totals(open_orders_df, order_items_df)
        .join(
            customers_df.select("customer_id", "customer_state"), "customer_id", "left"
        )
        .join(
            products_df.select("product_id", "weight_g", "category_name"),
            "product_id",
            "left",
        )
    )
    predictions_df = model.predict(features_df).withColumn(
        "predicted_days", when(isnotnull("date_id"), col("predicted_days"))
    )
    is_scored = isnotnull("predicted_days")
    predicted_date = date_add("date_id", whole_days("predicted_days"))
    return predictions_df.select(
        "order_id",
        is_scored.alias("scored"),
        "predicted_days",
        predicted_date.alias("predicted_date"),
        when(is_scored, is_true(predicted_date >= to_date("estimated_at"))).alias(
            "at_risk"
        ),
    )


def build_prediction_grid(picklists_df: DataFrame, model: Model) -> DataFrame:
    """Score every state and category pair in the picklists at the default weight and freight."""
    choices_df = materialize_for_join(picklists_df)
    states_df, categories_df = (
        choices_df.filter(col("picklist") == picklist).select(
            col("choice").alias(feature)
        )
        for picklist, feature in (
            ("state", "customer_state"),
            ("category", "category_name"),
        )
    )
    if (state_count := states_df.count()) > MAX_GRID_STATES:
        raise ValueError(
            f"A grid takes at most {MAX_GRID_STATES:,} states, not {state_count:,}"
        )
    defaults = {name: lit(spec.default) for name, spec in NUMERIC_INPUT_SPECS.items()}
    grid_df = categories_df.crossJoin(broadcast(states_df)).withColumns(defaults)
    return model.predict(grid_df).select(
        "customer_state",
        "category_name",
        isnotnull("predicted_days").alias("scored"),
        "predicted_days",
    )
