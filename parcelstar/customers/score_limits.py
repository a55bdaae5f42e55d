"""RFM scoring with stored quartile thresholds. Cheap to reapply, and ties get the same score."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx

from parcelstar.customers.rfm import QUARTILES, SCORES, merit
from parcelstar.operators.ranking import tile_ends


def estimate_score_thresholds(
    rfm_metrics: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return one row per `score`, with the inclusive upper bounds for scores 1-3 in `limits`."""
    row_count = max(rfm_metrics.count(), 1)
    percentiles = [(end - 0.5) / row_count for end in tile_ends(row_count, QUARTILES)]
    quantile_exprs = (
        percentile_approx(
            _rank_value_nulls_last(score), percentiles, round(1 / rank_error)
        ).alias(score)
        for score in SCORES
    )
    return rfm_metrics.agg(*quantile_exprs).unpivot([], list(SCORES), "score", "limits")


def score_by_thresholds(rfm_metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add RFM scores using `estimate_score_thresholds` output from current or historical data."""
    thresholds_by_score = dict(thresholds.select("score", "limits").collect())

    def score_column(score: str) -> Column:
        value = _rank_value_nulls_last(score)
        return sum(
            (
                (value > threshold).cast("int")
                for threshold in thresholds_by_score[score] or ()
            ),
            lit(1),
        )

    return rfm_metrics.withColumns({score: score_column(score) for score in SCORES})


def _rank_value_nulls_last(score: str) -> Column:
    return coalesce(merit(score).cast("double"), lit(math.inf))
