"""Customer reports computed from the source tables in `data_dir`.

Tables are written to `output_dir`, which defaults to the session's shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelstar.customers import buyers
from parcelstar.customers.clusters import cluster_customers
from parcelstar.customers.score_limits import (
    estimate_score_thresholds,
    score_by_thresholds,
)
from parcelstar.session import materialize
from parcelstar.sources.tables import Table, store_tables
from parcelstar.warehouse.marts import open_marts
from parcelstar.warehouse.orders import EXPORT_DATE


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer retention by first purchase month and whether the first delivery was late."""
    marts = open_marts(spark, data_dir)
    return buyers.retention_by_cohort(marts.deliveries(), marts.customers())


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per month and state, and estimate distinct buyers from them."""
    marts = open_marts(spark, data_dir)
    sketches = buyers.buyer_sketches(marts.deliveries(), marts.customers())
    sketch_table = Table.at(spark, output_dir, "buyer_sketches").replace(sketches)
    return buyers.estimate_distinct_buyers(sketch_table.read())
