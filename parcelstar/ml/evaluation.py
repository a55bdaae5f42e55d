"""Evaluate the delivery models per order, against baselines, by state and by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from parcelstar.changes.orders import get_latest_updates
from parcelstar.ml.estimators import (
    BOOSTING,
    FOREST,
    LINEAR,
    STANDARD_TREES,
    TrainOrders,
    TreeSetting,
    fit_candidates,
)
from parcelstar.ml.features import NUM_BUCKETS, TARGET, TrainingData, bucket, is_train
from parcelstar.ml.models import Model
from parcelstar.ml.training import (
    EmptySplitError,
    count_split_rows,
    error_columns,
    evaluate_models,
    with_predictions,
)
from parcelstar.operators.joins import materialize_for_join
from parcelstar.operators.relational import aggregate_to_rows, create_small_dataframe
from parcelstar.session import map_concurrently, materialize
from parcelstar.warehouse.orders import delivered_orders
from parcelstar.warehouse.star import late_order_count, order_count

HOLDOUT_COLUMNS = {
    LINEAR: "linear_days",
    FOREST: "forest_days",
    BOOSTING: "boosting_days",
}
BASELINES = ("train_mean", "state_mean", "shop_estimate")


def predict_holdout(
    data: TrainingData, tree_settings: Sequence[TreeSetting] = STANDARD_TREES
) -> DataFrame:
    """Return each test order with its actual delivery days and every candidate's prediction."""
    count_split_rows(data.rows, train=is_train())
    fitted = fit_candidates(data.train, tree_settings)
    pipelines = {HOLDOUT_COLUMNS[name]: pipeline for name, pipeline in fitted.items()}
    return with_predictions(data.test, pipelines).select("order_id", TARGET, *pipelines)


def evaluate_baselines(model_rows: DataFrame) -> DataFrame:
    """Compute test errors for the baseline predictors.

    The baselines are the global training mean, the per-state training mean (falling back to the
    global mean for states without training rows), and the shop's own estimate where it can be
    parsed. `model_rows` must include `date_id` and `estimated_at`.
    """
    estimated_days = datediff(to_date("estimated_at"), "date_id")
    df = materialize(
        model_rows.select(
            "customer_state",
            TARGET,
            is_train().alias("is_train"),
            estimated_days.alias("shop_estimate"),
        )
    )
    train_days = when(col("is_train"), col(TARGET))
    totals = df.groupBy("customer_state").agg(
        F.sum(train_days).alias("days"), count(train_days).alias("orders")
    )
    all_states = Window.partitionBy()
    train_mean = try_divide(
        F.sum("days").over(all_states), F.sum("orders").over(all_states)
    )
    means = totals.select(
        "customer_state",
        train_mean.alias("train_mean"),
        coalesce(try_divide("days", "orders"), train_mean).alias("state_mean"),
    )
    test = df.filter(~col("is_train")).join(
        materialize_for_join(means), "customer_state"
    )
    return aggregate_to_rows(test, map(_baseline_errors, BASELINES))


def _baseline_errors(name: str) -> Column:
    return struct(
        lit(name).alias("predictor"),
        count(name).alias("test_rows"),
        *error_columns(name),
    )


def errors_by_state(model: Model, test: DataFrame) -> DataFrame:
    """Compute a model's bias and error metrics for each customer state."""
    return (
        model.predict(test)
        .groupBy("customer_state")
        .agg(count("*").alias("test_rows"), *_bias_and_errors())
    )


def evaluate_forecast_outcomes(forecast: DataFrame, updates: DataFrame) -> DataFrame:
    """Evaluate scored open orders that the change feed now shows as delivered, by `at_risk` flag.

    Orders that were still open are slower than most, so expect larger errors than on the test set.
    """
    outcomes = delivered_orders(get_latest_updates(updates).filter(~col("is_deleted")))
    return (
        forecast.filter("scored")
        .join(outcomes.filter(isnotnull(TARGET)), "order_id")
        .groupBy("at_risk")
        .agg(order_count(), late_order_count(), *_bias_and_errors())
    )


def _bias_and_errors() -> list[Column]:
    return [
        avg(TARGET).alias("mean_actual"),
        avg("predicted_days").alias("mean_predicted"),
        *error_columns("predicted_days"),
    ]


def cross_validate(
    data: TrainingData,
    num_folds: int = 5,
    tree_settings: Sequence[TreeSetting] = STANDARD_TREES,
) -> DataFrame:
    """Evaluate each candidate model on each non-empty fold after fitting it on the other folds.

    Folds are contiguous bucket ranges, so with five folds the last one is the usual test set.
    """
    spark = data.rows.sparkSession
    df = data.rows.withColumn(
        "fold", floor(bucket() * num_folds / NUM_BUCKETS).cast("int")
    )
    sizes = dict(sorted(df.groupBy("fold").count().collect()))
    if len(sizes) < 2:
        raise EmptySplitError(
            f"Cross-validation needs rows in two folds; the folds have {sizes}"
        )
    train_splits = [df.filter(col("fold") != fold) for fold in sizes]
    train_by_fold = dict(zip(sizes, TrainOrders.together(train_splits)))

    def evaluate_fold(fold: int) -> list[tuple]:
        pipelines = train_by_fold[fold].fit_candidates(tree_settings)
        errors = evaluate_models(df.filter(col("fold") == fold), pipelines)
        train_rows = sum(sizes.values()) - sizes[fold]
        return [(name, fold, train_rows, sizes[fold], *errors[name]) for name in errors]

    return create_small_dataframe(
        spark,
        chain.from_iterable(map_concurrently(spark, evaluate_fold, sizes)),
        "model string, fold int, train_rows bigint, test_rows bigint, rmse double, mae double",
    )
