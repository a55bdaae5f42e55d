"""Hyperparameter tuning for the tree models, with the test split held out from the search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from math import sqrt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from parcelstar.ml.estimators import BOOSTING, FOREST, TrainOrders, TreeSetting
from parcelstar.ml.features import TrainingData, bucket, is_train
from parcelstar.ml.models import Model, ModelStore
from parcelstar.ml.training import count_split_rows, evaluate_models
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.session import map_concurrently

# Training buckets from this one onward (20% of them) form the validation split.
FIRST_VALIDATION_BUCKET = 64


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter grid. Every combination is evaluated for each model type."""

    forest_depths: Sequence[int] = (6, 8)
    forest_sizes: Sequence[int] = (25, 100)
    boosting_depths: Sequence[int] = (3, 4)
    boosting_sizes: Sequence[int] = (25, 50, 75, 100)
    learning_rates: Sequence[float] = (0.1, 0.2)

    def fits(self) -> list[TreeSetting]:
        """Return the settings to fit.

        Shorter boosting runs are prefixes of the longest one, so they need no separate fit.
        """
        max_iterations = max(self.boosting_sizes)
        boosting_grid = product(
            self.boosting_depths, [max_iterations], self.learning_rates
        )
        forest_grid = product(self.forest_depths, self.forest_sizes)
        return [TreeSetting(BOOSTING, *params) for params in boosting_grid] + [
            TreeSetting(FOREST, *params) for params in forest_grid
        ]


def tune_and_publish(
    data: TrainingData, store: ModelStore, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Grid-search within the training split, refit the best setting on all of it and publish.

    Returns one row per setting with its `validation_rmse`. Only the `selected` setting is
    evaluated on the test split, so its `test_rmse` and `test_mae` are free of selection bias.
    """
    is_fitting = bucket() < FIRST_VALIDATION_BUCKET
    is_validation = is_train() & ~is_fitting
    count_split_rows(
        data.rows, fitting=is_fitting, validation=is_validation, test=~is_train()
    )
    train_orders = TrainOrders(data.rows.filter(is_fitting))
    validation_df = data.rows.filter(is_validation)

    def evaluate_setting(setting: TreeSetting) -> dict[TreeSetting, float]:
        pipeline = train_orders.fit(setting)
        if setting.model == FOREST:
            return {
                setting: evaluate_models(validation_df, {FOREST: pipeline})[FOREST].rmse
            }
        rmse_by_iteration = _rmse_by_stage(pipeline, validation_df)
        return {
            setting._replace(trees=size): rmse_by_iteration[size - 1]
            for size in space.boosting_sizes
        }

    results = map_concurrently(store.spark, evaluate_setting, space.fits(), at_once=6)
    rmse_by_setting = {
        setting: rmse for result in results for setting, rmse in result.items()
    }
    best = min(rmse_by_setting, key=rmse_by_setting.get)

    pipeline = TrainOrders(data.train).fit(best)
    metrics = evaluate_models(data.test, {best.model: pipeline})[best.model]
    store.publish(
        Model(best.model, pipeline, data.codes, best._asdict() | metrics._asdict())
    )
    return create_small_dataframe(
        store.spark,
        [
            (
                *setting[:4],
                rmse,
                setting == best,
                *(metrics if setting == best else (None, None)),
            )
            for setting, rmse in rmse_by_setting.items()
        ],
        "model string, depth int, trees int, learning_rate double, validation_rmse double, "
        "selected boolean, test_rmse double, test_mae double",
    )


def _rmse_by_stage(pipeline: PipelineModel, df: DataFrame) -> list[float]:
    """Compute the RMSE after each boosting iteration in a single pass."""
    *preprocessing_stages, gbt_model = pipeline.stages
    features_df = (
        PipelineModel(preprocessing_stages)
        .transform(df)
        .withColumn(gbt_model.getWeightCol(), lit(1))
    )
    return [
        sqrt(mse) for mse in gbt_model.evaluateEachIteration(features_df, "squared")
    ]
