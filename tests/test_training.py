"""Tests for training, evaluating, saving and promoting delivery-time models."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from parcelstar.ml import queries
from parcelstar.ml.evaluation import HOLDOUT_COLUMNS, predict_holdout
from parcelstar.ml.features import MODEL_INPUTS, TARGET, TrainingData, with_order_times
from parcelstar.ml.models import MissingModelError, ModelStore
from parcelstar.ml.serving import predict_single_order
from parcelstar.ml.training import (
    EmptySplitError,
    linear_coefficients,
    train_and_publish,
)
from tests.support import (
    reference_model_rows,
    rmse,
)


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(MODEL_INPUTS)]])


def least_squares(train: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(train), train[TARGET])[0]


def linear_rmse(train: pd.DataFrame, test: pd.DataFrame) -> float:
    return rmse(build_design_matrix(test) @ least_squares(train) - test[TARGET])


def test_saved_model_metrics_match_training_report(spark, trained, sample):
    state_metrics = queries.model_error_by_state(
        spark, sample, trained.store.root
    ).toPandas()
    selected = trained.report.where("selected").first()
    assert np.average(
        state_metrics.rmse**2, weights=state_metrics.test_rows
    ) == pytest.approx(selected.rmse**2)
    assert np.average(
        state_metrics.mae, weights=state_metrics.test_rows
    ) == pytest.approx(selected.mae)


def test_linear_model_matches_least_squares_fit(spark, any_dir):
    expected = least_squares(reference_model_rows(any_dir).query("split == 'train'"))
    coefficients = dict(queries.linear_model_fit(spark, any_dir).collect())
    assert coefficients == pytest.approx(
        dict(zip(["intercept", *MODEL_INPUTS], expected))
    )


def test_linear_model_handles_constant_and_collinear_features(training_data):
    df = training_data.train.withColumns(
        {"category_code": lit(0), "weight_g": 40 * col("total_freight")}
    )
    coefficients = [
        row.coefficient for row in linear_coefficients(TrainingData(df, None)).collect()
    ]
    train = df.toPandas()
    assert rmse(
        build_design_matrix(train) @ coefficients - train[TARGET]
    ) == pytest.approx(linear_rmse(train, train))


def test_holdout_rmse_matches_training_report(spark, trained, sample):
    predictions = queries.holdout_predictions(spark, sample).toPandas()
    test_order_ids = reference_model_rows(sample).query("split == 'test'").order_id
    assert sorted(predictions.order_id) == sorted(test_order_ids)
    for row in trained.report.collect():
        errors = predictions[HOLDOUT_COLUMNS[row.model]] - predictions[TARGET]
        assert rmse(errors) == pytest.approx(row.rmse)


def test_cli_predicts_with_saved_model_in_separate_process(trained, sample):
    row = reference_model_rows(sample).iloc[0]
    command = [sys.executable, "-m", "parcelstar", "--master", "local[2]", "predict"]
    request_args = ["--state", row.customer_state, "--category", row.category_name]
    output = subprocess.check_output(
        [*command, trained.store.root, *request_args],
        cwd=Path(__file__).parents[1],
        text=True,
    )
    expected_days = predict_single_order(
        trained.store.load(), row.customer_state, row.category_name
    )
    assert output.endswith(f"{expected_days} days\n")


def test_empty_test_split_raises_without_publishing_model(training_data, store):
    with pytest.raises(EmptySplitError, match="no test rows"):
        train_and_publish(replace(training_data, rows=training_data.train), store)
    with pytest.raises(MissingModelError, match="train one first"):
        store.load()


def test_backtest_matches_monthly_refit(spark, any_dir):
    df, expected = reference_model_rows(any_dir), {}
    for month, test in df.groupby(df.purchased_at.dt.to_period("M").dt.start_time):
        train = df[(df.purchased_at < month) & (df.delivered_at < month)]
        if len(train) >= 20:
            expected[month.date(), len(train), len(test)] = linear_rmse(train, test)

    report = queries.backtest_monthly_retrain(
        spark, any_dir, min_train_rows=20
    ).collect()
    assert expected
    assert {row[:3]: row.rmse for row in report} == pytest.approx(expected)


def test_tuning_publishes_model_with_lowest_validation_rmse(spark, sample, store):
    report = queries.tune_tree_models(spark, sample, store.root).toPandas()
    best = report.loc[report.validation_rmse.idxmin()]

    assert len(report) == 20
    assert list(report.index[report.selected]) == list(report.test_rmse.dropna().index)
    assert (
        best.selected
        and best.test_rmse <= 0.85 * reference_model_rows(sample)[TARGET].std()
    )
    assert store.load().notes["rmse"] == best.test_rmse


def test_both_retraining_candidates_beat_their_mean_baselines(spark, sample):
    df = reference_model_rows(sample)
    test = df[df.purchased_at >= "2018-10-01"]
    history = df[df.purchased_at < "2018-10-01"]
    report = queries.promote_retrained_model(spark, sample).collect()
    for row, cutoff in zip(report, ("2018-01-01", "2018-10-01"), strict=True):
        train = history[history.delivered_at < cutoff]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.rmse <= 0.9 * rmse(test[TARGET] - train[TARGET].mean())
