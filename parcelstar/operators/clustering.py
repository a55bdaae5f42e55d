"""Weighted k-means clustering with no empty clusters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col

from parcelstar.operators.layout import in_fixed_layout
from parcelstar.session import map_concurrently, materialize

Center = tuple[float, ...]

MAX_ITERATIONS = 300


def fit_centers(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k: int,
    *,
    tolerance: float = 1e-3,
    num_starts: int = 3,
) -> list[Center]:
    """Fit `k` cluster centers to distinct, weighted points and return them in ascending order.

    Returns fewer centers only if there are fewer than `k` points. The lowest-cost model with no
    empty cluster is selected from `num_starts` seeded runs. Initialization uses k-means|| and
    falls back to random only if every run leaves a cluster empty, as extreme outliers can cause.
    """
    points_df = in_fixed_layout(
        materialize(points_df.select(*feature_cols, weight_col)), feature_cols
    )
    first_points = points_df.select(*feature_cols).take(k + 1)
    if len(first_points) <= k:
        return sorted(map(tuple, first_points))
    if k == 1:
        means = (
            F.sum(col(name) * col(weight_col)) / F.sum(weight_col)
            for name in feature_cols
        )
        return [tuple(points_df.agg(*means).collect()[0])]

    vectors_df = points_df.select(
        array_to_vector(array(*feature_cols)).alias("features"), weight_col
    )
    estimator = KMeans(k=k, weightCol=weight_col, maxIter=MAX_ITERATIONS, tol=tolerance)

    def fit_kmeans(init_mode: str, seed: int) -> KMeansModel | None:
        model = estimator.fit(
            vectors_df, {estimator.initMode: init_mode, estimator.seed: seed}
        )
        return (
            model if sum(size > 0 for size in model.summary.clusterSizes) == k else None
        )

    for init_mode in ("k-means||", "random"):
        models = map_concurrently(
            points_df.sparkSession, partial(fit_kmeans, init_mode), range(num_starts)
        )
        if valid_models := [model for model in models if model is not None]:
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            return sorted(
                tuple(center.tolist()) for center in best_model.clusterCenters()
            )
    raise RuntimeError(f"No start gave {k} non-empty clusters; try more starts")


def nearest_center(feature_cols: Sequence[str], centers: Sequence[Center]) -> Column:
    """Return the 1-based index of each row's nearest center. Ties go to the lowest index."""
    distances = array(*(_squared_distance(feature_cols, center) for center in centers))
    distances = distances.cast("array<double>")
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distance(feature_cols: Sequence[str], center: Center) -> Column:
    return sum((col(name) - value) ** 2 for name, value in zip(feature_cols, center))
