"""Tests for model serving and the late-risk and delivery promise models."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, lit, log1p

from parcelstar.ml import queries
from parcelstar.ml.explanation import CONTRIBUTION_COLUMNS, explain_requests
from parcelstar.ml.features import TARGET
from parcelstar.ml.models import MissingModelError, Model, ModelStore
from parcelstar.ml.promises import fit_promise
from parcelstar.ml.serving import score_requests
from parcelstar.warehouse.orders import OPEN_STATUSES
from tests.support import (
    assert_frames_equal,
    run_reference_sql,
    reference_model_rows,
    rmse,
    sample_dir,
    source,
)


@pytest.fixture(scope="module")
def model(trained) -> Model:
    return trained.store.load()


@pytest.fixture(scope="module")
def usual_labels(sample) -> dict[str, str]:
    return (
        reference_model_rows(sample)[["customer_state", "category_name"]]
        .mode()
        .iloc[0]
        .to_dict()
    )


def correlation_with_state_means(scored: pd.DataFrame, data_dir: str) -> float:
    state_means = (
        reference_model_rows(data_dir).groupby("customer_state")[TARGET].mean()
    )
    return scored.predicted_days.corr(scored.customer_state.map(state_means))


def test_every_request_has_prediction_or_rejection_reason(spark, trained, sample):
    predictions = queries.predict_delivery_days(
        spark, sample, trained.store.root
    ).toPandas()
    expected = run_reference_sql("screened_requests", sample)
    assert len(predictions.merge(expected)) == len(predictions) == len(expected)
    assert (predictions.predicted_days.notna() == (predictions.status == "ok")).all()

    scored = predictions.dropna().merge(source("prediction_requests", sample))
    assert (scored.whole_days == scored.predicted_days.round()).all()
    assert correlation_with_state_means(scored, sample) >= 0.6


def test_scoring_raises_when_model_is_missing(spark, sample, tmp_path):
    with pytest.raises(MissingModelError):
        queries.predict_delivery_days(spark, sample, str(tmp_path))


def test_open_orders_are_at_risk_when_predicted_on_or_after_estimated_date(
    spark, trained, sample
):
    forecast = queries.predict_open_orders(spark, sample, trained.store.root).toPandas()
    orders = run_reference_sql("order_timelines", sample)
    open_orders = orders[orders.order_status.isin(OPEN_STATUSES)]
    assert sorted(forecast.order_id) == sorted(open_orders.order_id)
    assert forecast[~forecast.scored].iloc[:, 2:].isna().all(axis=None)

    scored = (
        forecast[forecast.scored].merge(orders).merge(source("raw_customers", sample))
    )
    days = pd.to_timedelta(scored.predicted_days.round(), unit="D")
    predicted_arrival = scored.purchased_at.dt.normalize() + days
    assert (scored.predicted_date == predicted_arrival.dt.date).all()
    assert (
        scored.at_risk == (predicted_arrival >= scored.estimated_at.dt.normalize())
    ).all()
    assert correlation_with_state_means(scored, sample) >= 0.6


def test_forecast_errors_are_computed_from_actual_deliveries(spark, trained, sample):
    forecast = queries.predict_open_orders(spark, sample, trained.store.root).toPandas()
    outcomes = (
        forecast.dropna()
        .merge(run_reference_sql("merged_fact_orders", sample))
        .dropna(subset=TARGET)
    )
    report = queries.open_order_forecast_errors(
        spark, sample, trained.store.root
    ).collect()

    assert sum(row.orders for row in report) == len(outcomes) > 0
    for row in report:
        risk_group = outcomes[outcomes.at_risk == row.at_risk]
        assert row.late_orders == risk_group.is_late_delivery.sum()
        assert row.rmse == pytest.approx(
            rmse(risk_group.predicted_days - risk_group[TARGET])
        )


def test_baseline_plus_feature_contributions_equals_prediction(spark, trained, sample):
    report = queries.explain_delivery_predictions(spark, sample, trained.store.root)
    explanations = report.where("scope = 'request'").toPandas().set_index("request_id")
    predictions = (
        queries.predict_delivery_days(spark, sample, trained.store.root)
        .dropna()
        .collect()
    )
    contributions = explanations[list(CONTRIBUTION_COLUMNS.values())]

    totals = explanations.typical_days + contributions.sum(axis=1)
    expected = {row.request_id: row.predicted_days for row in predictions}
    assert totals.to_dict() == pytest.approx(expected)
    overall = report.where("scope = 'overall'").select(*contributions.columns).first()
    assert overall.asDict() == pytest.approx(contributions.abs().mean().to_dict())


def test_late_risk_model_meets_auc_and_calibration_thresholds(spark):
    scored = queries.late_risk_model(spark, sample_dir("sf0.1")).toPandas()
    is_late = scored.is_late_delivery
    probability = scored.late_probability
    mann_whitney_u = (
        probability.rank()[is_late].sum() - is_late.sum() * (is_late.sum() + 1) / 2
    )

    assert probability.between(0, 1).all()
    assert mann_whitney_u / (is_late.sum() * (~is_late).sum()) >= 0.68
    assert probability.mean() == pytest.approx(is_late.mean(), abs=0.02)


def test_promise_model_has_90_percent_coverage_and_beats_constant_baseline(
    spark, sample, training_data, tmp_path
):
    result = queries.delivery_promise_model(spark, sample, model_dir=str(tmp_path))
    test = result.toPandas()

    def pinball_loss(promised_days) -> float:
        residuals = test[TARGET] - promised_days
        return np.maximum(0.9 * residuals, -0.1 * residuals).mean()

    baseline_days = (
        reference_model_rows(sample).query("split == 'train'")[TARGET].quantile(0.9)
    )
    assert 0.85 <= (test[TARGET] <= test.promised_days).mean() <= 0.95
    assert pinball_loss(test.promised_days) <= 0.85 * pinball_loss(baseline_days)

    store = ModelStore(spark, str(tmp_path))
    saved_model = store.section("delivery_promise").load()
    assert not store.has_live_model()
    assert_frames_equal(
        saved_model.predict(training_data.test, "promised_days").select(result.columns),
        result,
    )


def test_promise_model_raises_on_extreme_outlier(spark, training_data):
    skewed_target = floor(exp(log1p(F.abs("total_freight")) ** 2 / 4))
    model = fit_promise(
        replace(
            training_data, rows=training_data.rows.withColumn(TARGET, skewed_target)
        )
    )
    with pytest.raises(SparkRuntimeException, match="No promise fits"):
        model.predict(
            training_data.test.withColumn("total_freight", lit(1e99))
        ).collect()
