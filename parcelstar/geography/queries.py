"""Geographic reports that run on the source tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.geography.destinations import build_delivery_grid, compute_hub_sites
from parcelstar.geography.zips import (
    compute_robust_centroids,
    get_most_frequent_place_names,
)
from parcelstar.sources.raw import RawTables
from parcelstar.warehouse.marts import open_marts
from parcelstar.warehouse.staging import observed_points


def clean_zip_centroids(
    spark: SparkSession, data_dir: str, max_km: float = 50.0
) -> DataFrame:
    """Compute the centroid of each zip code, excluding outliers."""
    return compute_robust_centroids(_load_geolocation_points(spark, data_dir), max_km)


def zip_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city and state for each zip code."""
    return get_most_frequent_place_names(_load_geolocation_points(spark, data_dir))


def late_delivery_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time and late orders per map grid cell."""
    marts = open_marts(spark, data_dir)
    return build_delivery_grid(marts.deliveries(), marts["dim_customers"])


def delivery_hub_sites(spark: SparkSession, data_dir: str, hubs: int = 12) -> DataFrame:
    """Select delivery hub sites by clustering order destinations."""
    marts = open_marts(spark, data_dir)
    return compute_hub_sites(marts.deliveries(), marts["dim_customers"], hubs)


def _load_geolocation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_points(RawTables(spark, data_dir)["raw_geolocations"])
