"""Train the candidate models, compare them on holdout orders and publish the best one."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, sqrt, struct

from parcelstar.ml.estimators import (
    STANDARD_TREES,
    TreeSetting,
    fit_candidates,
    fit_linear,
)
from parcelstar.ml.features import MODEL_INPUTS, TARGET, TrainingData, is_train
from parcelstar.ml.models import Model, ModelStore, with_prediction
from parcelstar.operators.relational import create_small_dataframe

log = logging.getLogger(__name__)


class EmptySplitError(ValueError):
    """Raised when a split needed for training or evaluation has no rows."""


class ErrorMetrics(NamedTuple):
    """Root mean squared error and mean absolute error, in days."""

    rmse: float
    mae: float


def rmse_of(prediction: str) -> Column:
    """Return an aggregate expression for the RMSE of a prediction column, ignoring nulls."""
    return sqrt(avg((col(prediction) - col(TARGET)) ** 2))


def error_columns(prediction: str) -> list[Column]:
    """Return `rmse` and `mae` aggregate expressions for a prediction column, ignoring nulls."""
    mae = avg(F.abs(col(prediction) - col(TARGET)))
    return [rmse_of(prediction).alias("rmse"), mae.alias("mae")]


def with_predictions(
    rows: DataFrame, pipelines: Mapping[str, PipelineModel]
) -> DataFrame:
    """Add a prediction column for each model, named after its key in `pipelines`."""
    for output_col, pipeline in pipelines.items():
        rows = with_prediction(rows, pipeline, output_col)
    return rows


def evaluate_models(
    test_df: DataFrame, pipelines: Mapping[str, PipelineModel]
) -> dict[str, ErrorMetrics]:
    """Compute error metrics for all models in a single pass over `test_df`."""
    metrics_df = with_predictions(test_df, pipelines).agg(
        *(struct(*error_columns(name)) for name in pipelines)
    )
    return {
        name: ErrorMetrics(*values)
        for name, values in zip(pipelines, metrics_df.collect()[0])
    }


def count_split_rows(rows: DataFrame, **split_filters: Column) -> dict[str, int]:
    """Count the rows matching each named filter. Raises `EmptySplitError` if a split is empty."""
    counts_df = rows.agg(
        *(count_if(condition).alias(name) for name, condition in split_filters.items())
    )
    split_counts = counts_df.collect()[0].asDict()
    if empty_splits := [name for name, count in split_counts.items() if count == 0]:
        raise EmptySplitError(
            f"There are no {' and no '.join(empty_splits)} rows; the sides have {split_counts}"
        )
    return split_counts


def train_and_publish(
    data: TrainingData, store: ModelStore, trees: Sequence[TreeSetting] = STANDARD_TREES
) -> DataFrame:
    """Fit all candidates on the training split and publish the one with the lowest test RMSE.

    Returns one row per candidate. Ties go to the first candidate, which is also the simplest.
    """
    split_counts = count_split_rows(data.rows, train=is_train(), test=~is_train())
    pipelines = fit_candidates(data.train, trees)
    metrics = evaluate_models(data.test, pipelines)
    for name, (rmse, mae) in metrics.items():
        log.info("%s misses by %.2f days (rmse) and %.2f days (mae)", name, rmse, mae)

    best_name = min(metrics, key=lambda name: metrics[name].rmse)
    metadata = {"train_rows": split_counts["train"], **metrics[best_name]._asdict()}
    version = store.publish(
        Model(best_name, pipelines[best_name], data.codes, metadata)
    )
    log.info("Published %s as version %s", best_name, version)
    return create_small_dataframe(
        store.spark,
        [
            (
                name,
                split_counts["train"],
                split_counts["test"],
                *metrics[name],
                name == best_name,
            )
            for name in metrics
        ],
        "model string, train_rows bigint, test_rows bigint, rmse double, mae double, "
        "selected boolean",
    )


def linear_coefficients(data: TrainingData) -> DataFrame:
    """Fit the linear model and return a `coefficient` per `term`: the intercept and four inputs."""
    count_split_rows(data.rows, train=is_train())
    linear_model = fit_linear(data.train).stages[-1]
    terms = [
        ("intercept", linear_model.intercept),
        *zip(MODEL_INPUTS, linear_model.coefficients.toArray()),
    ]
    return create_small_dataframe(
        data.rows.sparkSession, terms, "term string, coefficient double"
    )
