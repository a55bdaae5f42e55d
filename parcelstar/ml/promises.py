"""Delivery promise models: late-delivery probability and the number of days to promise.

Both are linear in engineered features, with a separate coefficient for each state and category.
Every step from label-encoded rows to the final prediction is a stage of the saved pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import sqrt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, percentile_approx

from parcelstar.ml.features import CATEGORICAL_FEATURES, TARGET, TrainingData, is_train
from parcelstar.ml.models import Model
from parcelstar.ml.training import count_split_rows
from parcelstar.session import materialize

_LOG_FREIGHT = "ln(1 + greatest(total_freight, 0))"
_LOG_WEIGHT = "ln(1 + greatest(weight_g, 0))"
_PARCEL_TERMS = {
    "log_freight": _LOG_FREIGHT,
    "log_weight": _LOG_WEIGHT,
    "log_freight_squared": f"pow({_LOG_FREIGHT}, 2)",
    "log_weight_squared": f"pow({_LOG_WEIGHT}, 2)",
    "log_freight_by_weight": f"{_LOG_FREIGHT} * {_LOG_WEIGHT}",
}

# Timestamp columns required by the risk model, all known at purchase time.
RISK_TIMES = ("purchased_at", "estimated_at")
_ESTIMATE_TERMS = {
    "log_days_allowed": "ln(1 + greatest(datediff(estimated_at, purchased_at), 0))",
    "has_no_estimate": "double(estimated_at IS NULL)",
}
_SEASON_TERMS = {"month_of_year": "month(purchased_at)"}

# L2 regularization strength, roughly equivalent to this many neutral pseudo-observations. It
# limits overfitting on rare categorical values and has less effect as the data grows.
PRIOR_ORDERS = 1.0


def fit_late_risk(data: TrainingData) -> Model:
    """Fit a logistic regression that predicts the probability of a late delivery.

    `data` must include the `RISK_TIMES` columns. Only the training split is used.
    """
    train_count = count_split_rows(data.rows, train=is_train())["train"]
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="label",
        regParam=PRIOR_ORDERS / train_count,
        tol=1e-3,
    )
    preprocessor = _fit_preparation(
        data.train, _PARCEL_TERMS | _ESTIMATE_TERMS, _SEASON_TERMS
    )
    examples_df = _build_training_examples(
        preprocessor, data.train, col("is_late_delivery").cast("double")
    )
    pipeline = PipelineModel([*preprocessor.stages, regression.fit(examples_df)])
    return Model("LateRisk", pipeline, data.codes)


def fit_promise(data: TrainingData, kept_share: float = 0.9) -> Model:
    """Fit a model of the whole days to promise for a target on-time rate of `kept_share`.

    Delays scale with the expected delivery time, so log days are regressed on the features, and
    the `kept_share` quantile of the training residuals is added as a margin. If a prediction
    would overflow an integer, scoring raises an error that reports the weight and freight.
    """
    if not 0 < kept_share < 1:
        raise ValueError("kept_share must lie between 0 and 1")
    train_count = count_split_rows(data.rows, train=is_train())["train"]
    regression = LinearRegression(
        labelCol="label",
        predictionCol="log_days",
        regParam=PRIOR_ORDERS / train_count,
        standardization=False,
    )
    preprocessor = _fit_preparation(data.train, _PARCEL_TERMS, {})
    examples_df = _build_training_examples(
        preprocessor, data.train, log1p(greatest(TARGET, lit(0)))
    )
    linear_model = regression.fit(examples_df)

    residual_quantile = percentile_approx(col("label") - col("log_days"), kept_share)
    margin = linear_model.transform(examples_df).agg(residual_quantile).first()[0]
    # In-sample residuals understate out-of-sample error, so apply the least-squares correction.
    num_terms = min(linear_model.numFeatures, train_count // 2)
    margin *= sqrt((train_count + num_terms) / (train_count - num_terms))

    days_sql = f"greatest(expm1(log_days + ({margin!r}D)), 0)"
    error_sql = "format_string('No promise fits %s g at a freight of %s', weight_g, total_freight)"
    # Round down: delivery times are whole days, so a fractional day cannot raise the on-time rate.
    prediction_sql = f"if(nanvl({days_sql}, 0) < {2**31 - 1}, int(floor({days_sql} + 1e-9)), raise_error({error_sql}))"
    postprocessor = _build_sql_transformer({"prediction": prediction_sql})
    pipeline = PipelineModel([*preprocessor.stages, linear_model, postprocessor])
    return Model("DeliveryPromise", pipeline, data.codes, {"kept_share": kept_share})


def _fit_preparation(
    train_df: DataFrame,
    numeric_exprs: Mapping[str, str],
    categorical_exprs: Mapping[str, str],
) -> PipelineModel:
    """Fit stages that compute SQL features, one-hot encode categoricals and assemble a vector."""
    categorical_cols = [*CATEGORICAL_FEATURES.values(), *categorical_exprs]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    stages = [
        _build_sql_transformer({**numeric_exprs, **categorical_exprs}),
        OneHotEncoder(
            inputCols=categorical_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols],
            outputCol="features",
            handleInvalid="keep",
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def _build_training_examples(
    preprocessor: PipelineModel, train_df: DataFrame, label: Column
) -> DataFrame:
    """Materialize `features` and `label` once, since fitting makes several passes over them."""
    return materialize(
        preprocessor.transform(train_df).select("features", label.alias("label"))
    )


def _build_sql_transformer(exprs: Mapping[str, str]) -> SQLTransformer:
    columns = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
