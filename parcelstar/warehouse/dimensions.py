"""The customer, product and calendar dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, dayofweek, lit, month, year

from parcelstar.warehouse.staging import PRODUCT_MEASURES

# Inclusive date range and peak-season months of the calendar dimension.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2019, 12, 31)
PEAK_MONTHS = (11, 12, 1)

UNKNOWN_CATEGORY = "unknown"

CUSTOMER_ATTRIBUTES = (
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "zip_code",
)
PRODUCT_ATTRIBUTES = ("category_name", *PRODUCT_MEASURES)


def customer_attributes(stg_customers: DataFrame) -> DataFrame:
    """Select `customer_id` and the `CUSTOMER_ATTRIBUTES` from the staged customers."""
    column_mapping = {"city": "customer_city", "state": "customer_state"}
    return stg_customers.withColumnsRenamed(column_mapping).select(
        "customer_id", *CUSTOMER_ATTRIBUTES
    )


def build_dim_customers(
    stg_customers: DataFrame, zip_centroids: DataFrame
) -> DataFrame:
    """Build one row per customer, with their zip code's centroid where available."""
    return (
        customer_attributes(stg_customers)
        .join(zip_centroids, "zip_code", "left")
        .select("customer_id", *CUSTOMER_ATTRIBUTES, "lat", "lng")
    )


def translate_categories(stg_products: DataFrame, stg_category: DataFrame) -> DataFrame:
    """Translate `category_name` to English where possible; null categories become 'unknown'."""
    translations = stg_category.withColumnRenamed("category_native", "category_name")
    display_name = coalesce("category_english", "category_name", lit(UNKNOWN_CATEGORY))
    return (
        stg_products.join(translations, "category_name", "left")
        .withColumn("category_name", display_name)
        .drop("category_english")
    )


def build_dim_products(stg_products: DataFrame, stg_category: DataFrame) -> DataFrame:
    """Build one row per product, with its category, weight and size."""
    return translate_categories(stg_products, stg_category).select(
        "product_id", *PRODUCT_ATTRIBUTES
    )


def build_dim_time(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from `start` to `end`, inclusive. `day_of_week` is 0 for Sunday."""
    day = date_add(lit(start), col("id").cast("int"))
    return spark.range(0, (end - start).days + 1, numPartitions=1).select(
        day.alias("date_id"),
        year(day).alias("year"),
        month(day).alias("month"),
        F.day(day).alias("day"),
        (dayofweek(day) - 1).alias("day_of_week"),
        month(day).isin(*PEAK_MONTHS).alias("is_peak_season"),
    )
