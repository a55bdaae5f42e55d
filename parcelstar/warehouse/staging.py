"""Staging models that map the raw tables to the warehouse's column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from parcelstar.operators.joins import materialize_for_join
from parcelstar.sources.raw import RawTables
from parcelstar.sources.schemas import RAW_SCHEMAS

PRODUCT_MEASURES = ("weight_g", "length_cm", "height_cm", "width_cm")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select("*")


def stage_order_items(raw_order_items: DataFrame) -> DataFrame:
    return raw_order_items.drop("shipping_limit_date")


def stage_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    return raw_order_payments.select(*RAW_SCHEMAS["raw_order_payments"].names)


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.withColumnsRenamed(_address_column_mapping("customer"))


def stage_sellers(raw_sellers: DataFrame) -> DataFrame:
    return raw_sellers.withColumnsRenamed(_address_column_mapping("seller"))


def stage_products(raw_products: DataFrame) -> DataFrame:
    columns = ("category_name", *PRODUCT_MEASURES)
    return raw_products.withColumnsRenamed(
        {f"product_{name}": name for name in columns}
    )


def stage_category(raw_category_translation: DataFrame) -> DataFrame:
    return raw_category_translation.withColumnsRenamed(
        {
            "product_category_name": "category_native",
            "product_category_name_english": "category_english",
        }
    )


def stage_geolocation(raw_geolocations: DataFrame) -> DataFrame:
    """Return one row per zip code, with its centroid and lexicographically first city and state."""
    return (
        observed_points(raw_geolocations)
        .groupBy("zip_code", "city", "state")
        # min() on strings forces a sort aggregate, so pre-aggregate by city and state spelling.
        .agg(
            *(F.sum(axis).alias(f"{axis}_sum") for axis in ("lat", "lng")),
            *(count(axis).alias(f"{axis}_count") for axis in ("lat", "lng")),
        )
        .groupBy("zip_code")
        .agg(
            _pooled_mean("lat"),
            _pooled_mean("lng"),
            F.min("city").alias("city"),
            F.min("state").alias("state"),
        )
    )


def observed_points(raw_geolocations: DataFrame) -> DataFrame:
    """Rename the geolocation columns to `zip_code`, `lat`, `lng`, `city` and `state`."""
    coordinate_mapping = {"geolocation_lat": "lat", "geolocation_lng": "lng"}
    return raw_geolocations.withColumnsRenamed(
        _address_column_mapping("geolocation") | coordinate_mapping
    )


def zip_positions(raw_geolocations: DataFrame) -> DataFrame:
    """Return `zip_code`, `lat` and `lng` as in `stage_geolocation`, materialized for joins."""
    return materialize_for_join(
        observed_points(raw_geolocations)
        .groupBy("zip_code")
        .agg(avg("lat").alias("lat"), avg("lng").alias("lng"))
    )


def _address_column_mapping(prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_zip_code_prefix": "zip_code",
        f"{prefix}_city": "city",
        f"{prefix}_state": "state",
    }


def _pooled_mean(axis: str) -> Column:
    return try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(axis)


# Maps each staging view to its raw source table and transform function.
STAGING_VIEWS = {
    "stg_orders": ("raw_orders", stage_orders),
    "stg_order_items": ("raw_order_items", stage_order_items),
    "stg_order_payments": ("raw_order_payments", stage_order_payments),
    "stg_customers": ("raw_customers", stage_customers),
    "stg_sellers": ("raw_sellers", stage_sellers),
    "stg_products": ("raw_products", stage_products),
    "stg_category": ("raw_category_translation", stage_category),
    "stg_geolocation": ("raw_geolocations", stage_geolocation),
}


def read_staging_view(raw: RawTables, view: str) -> DataFrame:
    """Read a staging view. `stg_orders` also passes through columns not in the declared schema."""
    source, transform = STAGING_VIEWS[view]
    return transform(
        raw.with_undeclared(source) if view == "stg_orders" else raw[source]
    )


def register_staging_views(raw: RawTables) -> None:
    """Register the staging views as temporary SQL views in this session."""
    for view in STAGING_VIEWS:
        read_staging_view(raw, view).createOrReplaceTempView(view)
