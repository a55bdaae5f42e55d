"""K-means customer clustering, as an alternative to rule-based segmentation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    isnotnull,
    lit,
    stddev_pop,
    struct,
)

from parcelstar.operators.clustering import fit_centers, nearest_center
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.session import materialize

# SQL expressions for the customer features before standardization.
FEATURE_EXPRESSIONS = {
    "recency": "double(recency)",
    "log_frequency": "ln(frequency)",
    "log_monetary": "ln(monetary)",
}


class Clustering(NamedTuple):
    """Cluster assignments, plus the centroids (`means`) and `scaling` to assign new customers."""

    assignments: DataFrame
    means: DataFrame
    scaling: DataFrame


def cluster_customers(rfm_metrics: DataFrame, num_clusters: int = 5) -> Clustering:
    """Run k-means on customers with a purchase date and positive spend.

    Features are standardized to zero mean and unit variance. Cluster 1 is the largest.
    """
    spark = rfm_metrics.sparkSession
    features = materialize(
        rfm_metrics.filter(isnotnull("recency") & (col("monetary") > 0)).select(
            "customer_id",
            *(
                F.expr(expr).alias(feature)
                for feature, expr in FEATURE_EXPRESSIONS.items()
            ),
        )
    )
    feature_stats = features.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in FEATURE_EXPRESSIONS)
    ).collect()[0]
    scaling = [
        (feature, *stats) for feature, stats in zip(FEATURE_EXPRESSIONS, feature_stats)
    ]
    scaled = features.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in scaling
        }
    )

    # Round off floating-point noise from scaling, which varies with summation order.
    weighted_points = scaled.groupBy(
        *(F.round(feature, 9).alias(feature) for feature in FEATURE_EXPRESSIONS)
    ).count()
    centers = fit_centers(
        weighted_points, list(FEATURE_EXPRESSIONS), "count", num_clusters
    )
    assigned = scaled.withColumn(
        "center", nearest_center(list(FEATURE_EXPRESSIONS), centers)
    )
    cluster_stats = assigned.groupBy("center").agg(
        count("*").alias("customers"), *map(avg, FEATURE_EXPRESSIONS)
    )
    clusters_by_size = sorted(
        cluster_stats.collect(), key=lambda row: (-row.customers, row.center)
    )

    centers_by_size = lit([row.center for row in clusters_by_size]).cast("array<int>")
    cluster_number = array_position(centers_by_size, col("center")).cast("int")
    return Clustering(
        assigned.select("customer_id", cluster_number.alias("cluster_number")),
        create_small_dataframe(
            spark,
            [(rank, *row[1:]) for rank, row in enumerate(clusters_by_size, start=1)],
            "cluster_number int, customers bigint, "
            + ", ".join(f"{feature} double" for feature in FEATURE_EXPRESSIONS),
        ),
        create_small_dataframe(
            spark, scaling, "axis string, mean double, deviation double"
        ),
    )
