"""Measure label encoding drift and feature drift between training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from parcelstar.functions.columns import first_match, all_not_null
from parcelstar.ml.features import FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from parcelstar.operators.ranges import RangeBoundaries
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.session import materialize


def compute_encoding_drift(labelled_orders: DataFrame) -> DataFrame:
    """Compare each label's training code with the code it would get if refitted for scoring.

    A refit would see all `labelled_orders`, while training sees only those with both numeric
    features. A single label that is missing from training shifts every code after it.
    """
    labels = (
        labelled_orders.withColumn("is_complete", all_not_null(NUMERIC_FEATURES))
        .unpivot("is_complete", list(CATEGORICAL_FEATURES), "feature", "label")
        .groupBy("feature", "label")
        .agg(count("*").alias("refit_rows"), bool_or("is_complete").alias("is_trained"))
    )
    label_window = Window.partitionBy("feature").orderBy("label")
    training_code = when(
        col("is_trained"), count_if("is_trained").over(label_window) - 1
    )
    return (
        labels.withColumn("refit_code", row_number().over(label_window) - 1)
        .withColumn("training_code", training_code.cast("int"))
        .withColumn("shifted", ~col("refit_code").eqNullSafe(col("training_code")))
        .drop("is_trained")
    )


def compute_feature_distances(model_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each feature's exact `distance` (0 to 1) between training and request distributions.

    Uses the Kolmogorov-Smirnov distance for numeric features and the total variation distance for
    categorical ones. Nulls are ignored, and the distance is null if either dataset has no values.
    """
    values = materialize(
        model_rows.select(*FEATURES, lit(True).alias("is_training")).union(
            requests.select(*FEATURES, lit(False))
        )
    )
    counts_df = values.groupBy("is_training").agg(
        *(count(name).alias(name) for name in FEATURES)
    )
    counts = {row.is_training: row for row in counts_df.collect()}
    totals = {
        name: tuple(
            counts[is_training][name] if is_training in counts else 0
            for is_training in (True, False)
        )
        for name in FEATURES
    }

    total_variation = (
        _compute_frequency_gaps(values, list(CATEGORICAL_FEATURES), totals)
        .groupBy("feature")
        .agg((F.sum(F.abs("gap")) / 2).alias("distance"))
    )
    distances = _max_cumulative_gap(
        _compute_frequency_gaps(values, NUMERIC_FEATURES, totals)
    ).union(total_variation)
    features = create_small_dataframe(
        values.sparkSession,
        [(name, *totals[name]) for name in FEATURES],
        "feature string, training_values bigint, request_values bigint",
    )
    # Floating-point rounding can push the summed frequencies slightly above 1.
    distance = when(col("distance") > 1, 1.0).otherwise(col("distance"))
    return features.join(distances, "feature", "left").withColumn("distance", distance)


def _compute_frequency_gaps(
    values: DataFrame, features: Sequence[str], totals: dict[str, tuple[int, int]]
) -> DataFrame:
    """Compute `gap`, the training minus request relative frequency, per `feature` and `value`."""

    def frequency(in_dataset: Column, dataset_index: int) -> Column:
        total = first_match(
            (col("feature") == name, totals[name][dataset_index]) for name in features
        )
        return try_divide(count_if(in_dataset), total)

    is_training = col("is_training")
    return (
        values.unpivot("is_training", list(features), "feature", "value")
        .filter(isnotnull("value"))
        .groupBy("feature", "value")
        .agg((frequency(is_training, 0) - frequency(~is_training, 1)).alias("gap"))
    )


def _max_cumulative_gap(gaps: DataFrame) -> DataFrame:
    """Return each feature's maximum absolute cumulative sum of gaps, ordered by value.

    Value ranges are summed in parallel, each producing its total and its min and max running sum.
    """
    gaps = materialize(gaps)
    key = struct("feature", "value")
    bucketed = gaps.withColumn(
        "range", RangeBoundaries.sampled(gaps, key, gaps.count()).number_of(key)
    )
    running_sum = F.sum("gap").over(
        Window.partitionBy("feature", "range").orderBy("value")
    )
    range_stats = (
        bucketed.withColumn("running", running_sum)
        .groupBy("feature", "range")
        .agg(
            F.sum("gap").alias("gap"),
            F.max("running").alias("high"),
            F.min("running").alias("low"),
        )
    )
    offset = F.sum("gap").over(Window.partitionBy("feature").orderBy("range")) - col(
        "gap"
    )
    max_abs_gap = greatest(F.abs(offset + col("high")), F.abs(offset + col("low")))
    range_maxima = range_stats.select("feature", max_abs_gap.alias("reach"))
    return range_maxima.groupBy("feature").agg(F.max("reach").alias("distance"))
