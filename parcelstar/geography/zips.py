"""Outlier-resistant centroids and canonical place names for zip codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from parcelstar.functions.geo import great_circle_km
from parcelstar.functions.text import fold_name
from parcelstar.operators.joins import materialize_for_join
from parcelstar.operators.quantiles import exact_quantiles

COORDINATE_COLUMNS = ("lat", "lng")


def compute_robust_centroids(points: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Compute each zip code's median position, outlier count and mean position without outliers.

    A point is an outlier if it is more than `max_km` from the median position. Unlike the mean,
    the median is robust to swapped or mistyped coordinates.
    """
    valid_points = points.select("zip_code", *COORDINATE_COLUMNS).dropna()
    coordinates = valid_points.unpivot(
        "zip_code", list(COORDINATE_COLUMNS), "axis", "degrees"
    )
    medians = (
        exact_quantiles(coordinates, ["zip_code", "axis"], "degrees", {"median": 0.5})
        .groupBy("zip_code")
        .agg(
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(f"median_{axis}")
                for axis in COORDINATE_COLUMNS
            )
        )
    )
    return (
        valid_points.join(materialize_for_join(medians), "zip_code")
        .withColumn(
            "is_stray",
            great_circle_km("lat", "lng", "median_lat", "median_lng") > max_km,
        )
        .groupBy("zip_code")
        .agg(
            count("*").alias("points"),
            *(
                F.max(f"median_{axis}").alias(f"median_{axis}")
                for axis in COORDINATE_COLUMNS
            ),
            count_if("is_stray").alias("stray_points"),
            *(
                avg(when(~col("is_stray"), col(axis))).alias(axis)
                for axis in COORDINATE_COLUMNS
            ),
        )
    )


def get_most_frequent_place_names(points: DataFrame) -> DataFrame:
    """Return the most frequent `city` and `state` for each zip code.

    `city_votes` is the top city's frequency and `city_names` is the number of distinct cities.
    Cities are normalized with `fold_name`; states are trimmed and uppercased. Ties go to the name
    that sorts first. Points are pre-aggregated by spelling, so each spelling is normalized only
    once per zip code.
    """
    raw_counts = (
        points.filter(isnotnull("zip_code"))
        .groupBy("zip_code", "city", "state")
        .count()
    )
    name_counts = (
        raw_counts.withColumns(
            {"city": fold_name("city"), "state": upper(trim("state"))}
        )
        .unpivot(["zip_code", "count"], ["city", "state"], "kind", "name")
        .groupBy("zip_code", "kind", "name")
        .agg(F.sum("count").alias("votes"))
    )
    has_name = col("name") != ""
    is_city, is_state = (has_name & (col("kind") == kind) for kind in ("city", "state"))
    sort_key = struct((-col("votes")).alias("fewer_votes"), "name")
    return name_counts.groupBy("zip_code").agg(
        F.min(when(is_city, sort_key))["name"].alias("city"),
        F.min(when(is_state, sort_key))["name"].alias("state"),
        zeroifnull(F.max(when(is_city, col("votes")))).alias("city_votes"),
        count_if(is_city).alias("city_names"),
    )
