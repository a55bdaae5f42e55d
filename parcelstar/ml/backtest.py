"""Backtest monthly retraining of the linear model.

A least-squares fit needs only the count, means and covariances of its rows. These sufficient
statistics are aggregated by the month in which orders became available and then accumulated, so
fitting all monthly models takes one pass over the data, and evaluating them takes another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, covar_pop, greatest

from parcelstar.functions.times import month_number, truncate_to_month
from parcelstar.ml.features import MODEL_INPUTS, TARGET
from parcelstar.ml.training import error_columns
from parcelstar.operators.relational import create_small_dataframe

_VARIABLES = (*MODEL_INPUTS, TARGET)
_UPPER_TRIANGLE = np.triu_indices(len(_VARIABLES))


@dataclass(frozen=True)
class Moments:
    """Count, means and scatter matrix of the model inputs followed by the target."""

    count: int
    means: np.ndarray
    scatter: np.ndarray

    def merged(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.means - self.means
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        means = self.means + delta * (other.count / count)
        return Moments(count, means, self.scatter + other.scatter + between_scatter)

    def least_squares(self) -> list[float]:
        """Return the intercept followed by the slopes. Handles constant or collinear inputs."""
        scale = np.sqrt(np.diag(self.scatter)[:-1])
        scale[scale == 0] = 1.0
        correlations = self.scatter[:-1, :-1] / np.outer(scale, scale)
        scaled, *_ = np.linalg.lstsq(
            correlations, self.scatter[:-1, -1] / scale, rcond=1e-12
        )
        slopes = scaled / scale
        return [float(self.means[-1] - self.means[:-1] @ slopes), *slopes.tolist()]


def backtest_monthly_fits(df: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """Evaluate each purchase month with a model fitted on the orders delivered before it.

    `df` contains model rows with `purchased_at` and `delivered_at`. Months with fewer than
    `min_train_rows` earlier orders are excluded.
    """
    fits = create_small_dataframe(
        df.sparkSession,
        _monthly_fits(df, min_train_rows),
        "month int, train_rows bigint, terms array<double>",
    )
    coefs = col("terms")
    prediction = sum(
        (coefs[index] * col(name) for index, name in enumerate(MODEL_INPUTS, start=1)),
        coefs[0],
    )
    # There is at most one fit per calendar month, so they can be broadcast.
    return (
        df.withColumn("month", month_number("purchased_at"))
        .join(broadcast(fits), "month")
        .withColumn("prediction", prediction)
        .groupBy(
            truncate_to_month("purchased_at").alias("purchase_month"), "train_rows"
        )
        .agg(
            F.count("*").alias("test_rows"),
            *error_columns("prediction"),
            avg("prediction").alias("mean_predicted"),
        )
    )


def _monthly_fits(
    df: DataFrame, min_train_rows: int
) -> Iterator[tuple[int, int, list[float]]]:
    """Yield (month, training row count, coefficients) using orders available before that month."""
    moments = _moments_by_available_month(df)
    months = sorted(moments)
    cumulative = None
    for month, next_month in zip(months, months[1:]):
        cumulative = (
            moments[month] if cumulative is None else cumulative.merged(moments[month])
        )
        if cumulative.count >= min_train_rows:
            coefs = cumulative.least_squares()
            for test_month in range(month + 1, next_month + 1):
                yield test_month, cumulative.count, coefs


def _moments_by_available_month(df: DataFrame) -> dict[int, Moments]:
    covariances = (
        covar_pop(_VARIABLES[i], _VARIABLES[j]) for i, j in zip(*_UPPER_TRIANGLE)
    )
    summaries = df.groupBy(month_number(greatest("purchased_at", "delivered_at"))).agg(
        F.count("*"), array(*map(avg, _VARIABLES)), array(*covariances)
    )
    moments = {}
    for month, count, means, upper_values in summaries.collect():
        covariance = np.zeros((len(_VARIABLES), len(_VARIABLES)))
        covariance[_UPPER_TRIANGLE] = covariance.T[_UPPER_TRIANGLE] = upper_values
        moments[month] = Moments(count, np.array(means), covariance * count)
    return moments
