"""Retrain on newer deliveries and promote the new model only if it outperforms the live one."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_date

from parcelstar.ml.estimators import STANDARD_BOOSTING, TrainOrders, TreeSetting
from parcelstar.ml.features import TrainingData
from parcelstar.ml.models import Model, ModelStore
from parcelstar.ml.training import (
    EmptySplitError,
    count_split_rows,
    evaluate_models,
    rmse_of,
)
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.session import map_concurrently


def promote_if_better(
    store: ModelStore, challenger: Model, test_df: DataFrame
) -> DataFrame:
    """Save `challenger` as a new version and promote it if its test RMSE beats the live model's.

    Each model uses its own label encodings, and only orders that both can score are evaluated.
    Returns one row for the 'incumbent' and one for the 'challenger'.
    """
    models = {"incumbent": store.load(), "challenger": challenger}
    for candidate, model in models.items():
        test_df = model.predict(test_df, candidate)
    metrics_df = test_df.dropna(subset=list(models)).agg(
        count("*"), *map(rmse_of, models)
    )
    test_count, *rmse_values = metrics_df.first()
    if test_count == 0:
        raise EmptySplitError("There are no test rows that both models can score")

    rmse = dict(zip(models, rmse_values))
    winner = "challenger" if rmse["challenger"] < rmse["incumbent"] else "incumbent"
    version = store.save(
        replace(challenger, notes=challenger.notes | {"rmse": rmse["challenger"]})
    )
    if winner == "challenger":
        store.promote(version)
    return create_small_dataframe(
        store.spark,
        [
            (
                name,
                model.notes.get("train_rows"),
                test_count,
                rmse[name],
                name == winner,
            )
            for name, model in models.items()
        ],
        "candidate string, train_rows bigint, test_rows bigint, rmse double, is_live boolean",
    )


def retrain_and_promote_if_better(
    data: TrainingData,
    store: ModelStore,
    initial_cutoff: date,
    retrain_cutoff: date,
    setting: TreeSetting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train a challenger on orders delivered before `retrain_cutoff` and promote it if better.

    The challenger and the live model are evaluated on orders purchased on or after that date. If
    there is no live model yet, one trained on orders delivered before `initial_cutoff` is
    published first. `data` must include `purchased_at` and `delivered_at`.
    """
    cutoffs = {"challenger": retrain_cutoff}
    if not store.has_live_model():
        cutoffs["incumbent"] = initial_cutoff
    is_test = to_date("purchased_at") >= retrain_cutoff
    train_filters = {
        name: ~is_test & (to_date("delivered_at") < cutoff)
        for name, cutoff in cutoffs.items()
    }
    split_counts = count_split_rows(data.rows, test=is_test, **train_filters)
    test_df = data.rows.filter(is_test)

    def fit_candidate(candidate: str) -> Model:
        pipeline = TrainOrders(data.rows.filter(train_filters[candidate])).fit(setting)
        rmse = evaluate_models(test_df, {candidate: pipeline})[candidate].rmse
        metadata = {"train_rows": split_counts[candidate], "rmse": rmse}
        return Model(setting.model, pipeline, data.codes, metadata)

    models = dict(
        zip(train_filters, map_concurrently(store.spark, fit_candidate, train_filters))
    )
    if "incumbent" in models:
        store.publish(models["incumbent"])
    return promote_if_better(store, models["challenger"], test_df)
