"""Training, evaluation and serving queries over the source tables in `data_dir`.

A query that needs a saved model trains one first, unless `model_dir` points to a model store.
Tables are written to `output_dir`, which defaults to the session's shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelstar.ml import (
    demand,
    drift,
    evaluation,
    explanation,
    features,
    promises,
    serving,
)
from parcelstar.ml.backtest import backtest_monthly_fits
from parcelstar.ml.features import TARGET, TrainingData
from parcelstar.ml.models import Model, ModelStore
from parcelstar.ml.promotion import retrain_and_promote_if_better
from parcelstar.ml.training import linear_coefficients, train_and_publish
from parcelstar.ml.tuning import tune_and_publish
from parcelstar.operators.joins import materialize_for_join
from parcelstar.sources.raw import RawTables
from parcelstar.sources.tables import Table
from parcelstar.warehouse.marts import open_marts
from parcelstar.warehouse.staging import read_staging_view


def training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivery model's feature table and label encodings."""
    return _data(spark, data_dir).store(output_dir).rows


def labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders joined to their state and product, including incomplete rows."""
    return features.get_labelled_orders(open_marts(spark, data_dir))


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery model's label encoding for each state and category."""
    return features.fit_label_codes(_load_model_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment of each order in the dataset, determined by its ID."""
    return features.split_assignments(_load_model_rows(spark, data_dir))


def label_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label encodings that would change if refitted at scoring time instead of saved."""
    return drift.compute_encoding_drift(labelled_orders(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and the prediction requests."""
    return drift.compute_feature_distances(
        _load_model_rows(spark, data_dir), _load_unique_requests(spark, data_dir)
    )


def tune_tree_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Grid-search tree depth, tree count and learning rate, and publish the best model."""
    return tune_and_publish(_data(spark, data_dir), ModelStore.at(spark, model_dir))


def linear_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model of delivery days and return its coefficients."""
    return linear_coefficients(_data(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every holdout order with all three candidate models."""
    return evaluation.predict_holdout(_data(spark, data_dir))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the mean baselines and the shop's own delivery estimate."""
    return evaluation.evaluate_baselines(
        _load_model_rows(spark, data_dir, "date_id", "estimated_at")
    )


def cross_validate_models(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Return per-fold errors for the three candidates, to check that model selection is stable."""
    return evaluation.cross_validate(_data(spark, data_dir), folds)


def backtest_monthly_retrain(
    spark: SparkSession, data_dir: str, min_train_rows: int = 100
) -> DataFrame:
    """Backtest the linear model month by month, training only on earlier deliveries."""
    data = _data(spark, data_dir, "purchased_at", "delivered_at")
    return backtest_monthly_fits(data.rows, min_train_rows)


def promote_retrained_model(
    spark: SparkSession,
    data_dir: str,
    initial_cutoff: date = date(2018, 1, 1),
    retrain_cutoff: date = date(2018, 10, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain on newer deliveries and promote the new model only if it outperforms the live one."""
    data = _data(spark, data_dir, "purchased_at", "delivered_at")
    return retrain_and_promote_if_better(
        data, ModelStore.at(spark, model_dir), initial_cutoff, retrain_cutoff
    )


def model_error_by_state(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the live model's bias and error by state."""
    data = _data(spark, data_dir)
    return evaluation.errors_by_state(
        load_or_train_model(spark, data_dir, model_dir, data), data.test
    )


def validate_prediction_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in defaults and write accepted and rejected requests to separate tables."""
    encodings_df = materialize_for_join(label_codes(spark, data_dir))
    validated_df = serving.validate_requests(
        _load_unique_requests(spark, data_dir), encodings_df
    )
    stored_df = serving.store_by_status(validated_df, output_dir, "accepted_requests")
    return stored_df.select("request_id", "weight_g", "total_freight", "status")


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the live model's prediction, or the rejection reason, for every request."""
    model = load_or_train_model(spark, data_dir, model_dir)
    predictions_df = serving.score_requests(
        _load_unique_requests(spark, data_dir), model
    )
    stored_df = serving.store_by_status(predictions_df, output_dir, "predictions")
    return stored_df.select("request_id", "status", "predicted_days", "whole_days")


def predict_open_orders(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the predicted delivery date of every open order, flagging those likely to be late."""
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    forecast_df = serving.forecast_open_orders(
        raw["raw_orders"],
        read_staging_view(raw, "stg_order_items"),
        marts.customers(),
        marts["dim_products"],
        load_or_train_model(spark, data_dir, model_dir),
    )
    return (
        Table.at(spark, output_dir, "open_order_forecast").replace(forecast_df).read()
    )


def open_order_forecast_errors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate open-order forecasts against deliveries reported later in the update feed."""
    updates_df = RawTables(spark, data_dir)["order_updates"]
    return evaluation.evaluate_forecast_outcomes(
        predict_open_orders(spark, data_dir, model_dir), updates_df
    )


def explain_delivery_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Attribute the live model's predictions to freight, weight, state and category, in days.

    Each row with `scope` 'request' holds one accepted request's signed feature contributions,
    which sum to `predicted_days` minus `typical_days`. The row with `scope` 'overall' holds the
    mean absolute contributions.
    """
    data = _data(spark, data_dir)
    model = load_or_train_model(spark, data_dir, model_dir, data)
    # Use the label encodings saved with the model, which may predate those of the current orders.
    train_df = features.with_codes(
        data.train.select(*features.FEATURES), model.codes
    ).dropna()
    explanations_df = explanation.explain_requests(
        _load_unique_requests(spark, data_dir), model, train_df
    )
    stored_df = (
        Table.at(spark, output_dir, "explanations").replace(explanations_df).read()
    )
    overall_df = explanation.summarize_contributions(stored_df).withColumn(
        "scope", lit("overall")
    )
    per_request_df = stored_df.select(lit("request").alias("scope"), "*")
    return per_request_df.unionByName(overall_df, allowMissingColumns=True)


def late_risk_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Publish a late-delivery risk model and return its probability for each holdout order."""
    data = _data(spark, data_dir, *promises.RISK_TIMES)
    model = promises.fit_late_risk(data)
    ModelStore.at(spark, model_dir).section("late_risk").publish(model)
    predictions_df = model.predict(data.test, "late_probability")
    return predictions_df.select("order_id", "is_late_delivery", "late_probability")


def delivery_promise_model(
    spark: SparkSession,
    data_dir: str,
    kept_share: float = 0.9,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish a delivery promise model and return the promised days for each holdout order.

    `kept_share` is the target on-time rate.
    """
    data = _data(spark, data_dir)
    model = promises.fit_promise(data, kept_share)
    ModelStore.at(spark, model_dir).section("delivery_promise").publish(model)
    return model.predict(data.test, "promised_days").select(
        "order_id", TARGET, "promised_days"
    )


def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2016, 7, 1),
    history_end: date = date(2018, 9, 30),
    horizon_days: int = 92,
) -> DataFrame:
    """Return forecast and actual daily orders per state for `horizon_days` after `history_end`."""
    orders_df = RawTables(spark, data_dir)["raw_orders"]
    customers_df = open_marts(spark, data_dir).customers()
    return demand.forecast_orders(
        orders_df, customers_df, history_start, history_end, horizon_days
    )


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    data: TrainingData | None = None,
) -> Model:
    """Load the live model from `model_dir`, or train and publish one for this run if it is None."""
    store = ModelStore.at(spark, model_dir)
    if model_dir is None:
        train_and_publish(data or _data(spark, data_dir), store)
    return store.load()


def _load_model_rows(spark: SparkSession, data_dir: str, *time_cols: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    marts = open_marts(spark, data_dir)
    df = features.get_orders_with_all_features(marts)
    return (
        features.with_order_times(df, raw["raw_orders"], *time_cols)
        if time_cols
        else df
    )


def _data(spark: SparkSession, data_dir: str, *time_cols: str) -> TrainingData:
    return TrainingData.from_rows(_load_model_rows(spark, data_dir, *time_cols))


def _load_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated prediction requests. Rows that share an ID are exact duplicates."""
    return RawTables(spark, data_dir)["prediction_requests"].distinct()
