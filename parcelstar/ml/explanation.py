"""Explain predictions with exact Shapley values, using all training orders as background data.

A feature's contribution is the change in predicted days when its value is switched from a training
order's to the request's, averaged over all training orders and all feature permutations. A
request's contributions sum to the difference between its prediction and the base value
`typical_days`, the mean prediction for the training orders.

Requests are never cross joined with orders. A linear model needs only the feature means. A tree
leaf is reached if the features taken from the request and those taken from the order all fall
within its bounds, so it is enough to count, per leaf, the orders matching each feature subset.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, struct

from parcelstar.executors import ship_library
from parcelstar.ml.features import MODEL_INPUTS
from parcelstar.ml.leaves import LeafIndex
from parcelstar.ml.models import Model
from parcelstar.ml.serving import ACCEPTED, validate_requests

# Maps each model input to its contribution column.
CONTRIBUTION_COLUMNS = dict(
    zip(MODEL_INPUTS, ("freight_days", "weight_days", "state_days", "category_days"))
)
_OUTPUT_COLUMNS = ("typical_days", *CONTRIBUTION_COLUMNS.values(), "predicted_days")
_BIN_COLUMNS = [f"{name}_cell" for name in MODEL_INPUTS]
# Feature subsets are encoded as bitmasks.
_FEATURE_SUBSETS = np.arange(2 ** len(MODEL_INPUTS))


def explain_requests(requests: DataFrame, model: Model, train: DataFrame) -> DataFrame:
    """Return `typical_days`, the `CONTRIBUTION_COLUMNS` and `predicted_days` per accepted request.

    `train` contains the label-encoded orders used as background data.
    """
    if train.isEmpty():
        raise ValueError("There are no orders to compare the requests with")
    accepted = validate_requests(requests, model.codes).filter(
        col("status") == ACCEPTED
    )
    is_linear = isinstance(model.pipeline.stages[-1], LinearRegressionModel)
    explain = _explain_linear if is_linear else _explain_trees
    return explain(accepted, model.pipeline, train).select(
        "request_id", *_OUTPUT_COLUMNS
    )


def summarize_contributions(explanations: DataFrame) -> DataFrame:
    """Return one row with the mean absolute contributions, mean base value and mean prediction."""
    return explanations.agg(
        *(
            avg(F.abs(name) if name in CONTRIBUTION_COLUMNS.values() else name).alias(
                name
            )
            for name in _OUTPUT_COLUMNS
        )
    )


def _explain_linear(
    requests: DataFrame, pipeline: PipelineModel, train: DataFrame
) -> DataFrame:
    model = pipeline.stages[-1]
    means = train.agg(*map(avg, MODEL_INPUTS)).first()
    slopes = model.coefficients.toArray()
    contributions = {
        output_col: float(slope) * (col(name) - mean)
        for (name, output_col), slope, mean in zip(
            CONTRIBUTION_COLUMNS.items(), slopes, means
        )
    }
    base_value = lit(model.intercept + float(slopes @ list(means)))
    totals = {
        "typical_days": base_value,
        "predicted_days": sum(contributions.values(), base_value),
    }
    return requests.withColumns(contributions | totals)


def _explain_trees(
    requests: DataFrame, pipeline: PipelineModel, train: DataFrame
) -> DataFrame:
    sc = train.sparkSession.sparkContext
    leaves = LeafIndex.of(pipeline.stages[-1])
    ship_library(sc)
    fractions = _compute_leaf_match_fractions(
        _with_feature_bins(train, pipeline, leaves), leaves
    )
    broadcast = sc.broadcast(
        (leaves, _output_weights_by_match(fractions) * leaves.days[:, None])
    )

    def explain(bins: pa.Array) -> pa.Array:
        leaf_index, weights = broadcast.value
        outputs = np.zeros((len(bins), len(_OUTPUT_COLUMNS)))
        for row_slice, matches in leaf_index.matches(
            [column.to_numpy() for column in bins.flatten()]
        ):
            outputs[row_slice] = sum(
                (matches == mask) @ weights[mask] for mask in _FEATURE_SUBSETS
            )
        return pa.StructArray.from_arrays(list(outputs.T), _OUTPUT_COLUMNS)

    explain_udf = arrow_udf(
        explain, ", ".join(f"{name} double" for name in _OUTPUT_COLUMNS)
    )
    binned = _with_feature_bins(requests, pipeline, leaves)
    return binned.withColumn("days", explain_udf(struct(*_BIN_COLUMNS))).select(
        "request_id", "days.*"
    )


def _with_feature_bins(
    df: DataFrame, pipeline: PipelineModel, leaves: LeafIndex
) -> DataFrame:
    *binning_stages, assembler, _ = pipeline.stages
    # A value equal to a threshold goes left. The max double only pads the splits to the minimum
    # length that Bucketizer requires.
    upper_splits = [sys.float_info.max, inf]
    splits = [
        [-inf, *np.nextafter(thresholds, inf).tolist(), *upper_splits]
        for thresholds in leaves.thresholds
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=assembler.getInputCols(), outputCols=_BIN_COLUMNS
    )
    binned = PipelineModel([*binning_stages, bucketizer]).transform(df)
    return binned.withColumns({name: col(name).cast("int") for name in _BIN_COLUMNS})


def _compute_leaf_match_fractions(train: DataFrame, leaves: LeafIndex) -> np.ndarray:
    """Return, per feature subset and leaf, the fraction of orders matching exactly that subset."""
    broadcast = train.sparkSession.sparkContext.broadcast(leaves)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(_FEATURE_SUBSETS), len(broadcast.value.days)))
        for batch in batches:
            *bins, order_counts = (column.to_numpy() for column in batch.columns)
            for row_slice, matches in broadcast.value.matches(bins):
                weights = order_counts[row_slice].astype(float)
                totals += [weights @ (matches == mask) for mask in _FEATURE_SUBSETS]
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"place": flat_indices, "orders": totals.flat[flat_indices]}
        )

    partial_counts = (
        train.groupBy(*_BIN_COLUMNS)
        .count()
        .mapInArrow(count_matches, "place long, orders double")
    )
    flat_indices, order_counts = (
        partial_counts.groupBy("place").sum("orders").toArrow().columns
    )
    totals = np.zeros((len(_FEATURE_SUBSETS), len(leaves.days)))
    totals.flat[flat_indices.to_numpy()] = order_counts.to_numpy()
    return totals / totals.sum(axis=0)


def _output_weights_by_match(fractions: np.ndarray) -> np.ndarray:
    """Return leaf weights indexed by the request's match bitmask, leaf and output column."""
    weights = np.zeros((*fractions.shape, len(_OUTPUT_COLUMNS)))
    for coalition in _FEATURE_SUBSETS.tolist():
        leaf_probs = fractions[
            (_FEATURE_SUBSETS | coalition) == _FEATURE_SUBSETS[-1]
        ].sum(axis=0)
        is_superset = (_FEATURE_SUBSETS & coalition) == coalition
        weights[is_superset] += np.outer(leaf_probs, _shapley_weights(coalition))
    return weights


def _shapley_weights(coalition: int) -> list[float]:
    """Return the weight of a coalition's prediction in each output column.

    `coalition` is the bitmask of the features taken from the request.
    """
    num_features = len(MODEL_INPUTS)
    size = coalition.bit_count()
    bits = [coalition >> feature & 1 for feature in range(num_features)]
    weights = [
        (2 * bit - 1) / (num_features * comb(num_features - 1, size - bit))
        for bit in bits
    ]
    return [float(size == 0), *weights, float(size == num_features)]
