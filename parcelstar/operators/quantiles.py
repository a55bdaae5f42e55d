"""Exact per-group quantiles that scale to groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    percentile_approx,
    when,
)

from parcelstar.operators.joins import null_safe_join, materialize_for_join


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute `count`, `mean` and interpolated quantiles for each group with non-null values.

    Spark's `percentile` holds every distinct value of a group in one task's memory. Instead, a
    quantile sketch first finds an interval around each quantile. Values outside the intervals are
    clamped to an interval bound, which preserves the relevant ranks and lets them be aggregated
    before the shuffle. For a large group, about `4 / accuracy` of the rows per quantile remain to
    be sorted.
    """
    values_df = df.filter(isnotnull(value_col)).select(
        *group_by, col(value_col).cast("double").alias("_value")
    )
    counts_df = (
        _collapse_outside_brackets(
            values_df, group_by, sorted(quantiles.values()), accuracy
        )
        .groupBy(*group_by, "_value")
        .agg(count("*").alias("_copies"), F.sum("_original").alias("_total"))
    )
    window = Window.partitionBy(*group_by).orderBy("_value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = counts_df.withColumns(
        {
            "_reached": F.sum("_copies").over(running_window),
            "_size": F.sum("_copies").over(group_window),
        }
    )
    return ranked_df.groupBy(*group_by).agg(
        F.sum("_copies").alias("count"),
        (F.sum("_total") / F.sum("_copies")).alias("mean"),
        *(_interpolate(quantile).alias(name) for name, quantile in quantiles.items()),
    )


def _collapse_outside_brackets(
    values_df: DataFrame,
    group_by: Sequence[str],
    quantiles: Sequence[float],
    accuracy: int,
) -> DataFrame:
    # Half of the margin covers the sketch's rank error. The other half covers the two adjacent
    # values used for interpolation, provided the group is large; smaller groups are not clamped.
    margin = 2 / accuracy
    probabilities = [
        min(max(q + sign * margin, 0.0), 1.0) for q in quantiles for sign in (-1, 1)
    ]
    bounds_df = (
        values_df.groupBy(*group_by)
        .agg(
            count("*").alias("_size"),
            percentile_approx("_value", probabilities, accuracy).alias("_edges"),
        )
        .filter(col("_size") > 2 * accuracy)
        .drop("_size")
    )
    value, bounds = col("_value"), col("_edges")
    clamped_value = greatest(
        bounds[0],
        *(
            when(value >= bounds[i], least(value, bounds[i + 1]))
            for i in range(0, len(probabilities), 2)
        ),
    )
    return null_safe_join(values_df, materialize_for_join(bounds_df), group_by).select(
        *group_by,
        coalesce(clamped_value, value).alias("_value"),
        value.alias("_original"),
    )


def _interpolate(quantile: float) -> Column:
    """Return an aggregate that interpolates the value at 0-based rank `quantile * (size - 1)`."""
    position = (col("_size") - 1) * quantile
    lower = F.min(when(col("_reached") > floor(position), col("_value")))
    upper = F.min(when(col("_reached") > ceil(position), col("_value")))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
