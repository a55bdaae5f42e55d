"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The five order timestamps. Raw tables store them as strings, exactly as exported.
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS)

# Schemas of the nine tables exported by the shop, with columns in file order.
RAW_SCHEMAS = {
    "raw_orders": _build_schema(**dict.fromkeys(ORDER_COLUMNS, TEXT)),
    "raw_order_items": _build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "raw_order_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    "raw_order_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "raw_customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=BIGINT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "raw_products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "raw_sellers": _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=BIGINT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "raw_geolocations": _build_schema(
        geolocation_zip_code_prefix=BIGINT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "raw_category_translation": _build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}

# Primary keys of the raw tables that are unique on a single column.
RAW_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
    "raw_category_translation": "product_category_name",
}

# Schemas of the incremental feeds that arrive after the initial export.
FEED_SCHEMAS = {
    "order_updates": _build_schema(
        update_id=BIGINT,
        updated_at=TIMESTAMP,
        received_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        **dict.fromkeys(ORDER_COLUMNS, TEXT),
    ),
    "prediction_requests": _build_schema(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        customer_state=TEXT,
        category_name=TEXT,
        weight_g=DOUBLE,
        total_freight=DOUBLE,
    ),
    "landing_files": _build_schema(
        file_id=BIGINT,
        table_name=TEXT,
        received_at=TIMESTAMP,
        content=TEXT,
    ),
}

SCHEMAS = RAW_SCHEMAS | FEED_SCHEMAS


def raw_schemas(*table_names: str) -> dict[str, StructType]:
    """Return the schemas of the given raw tables, keyed by table name."""
    return {name: RAW_SCHEMAS[name] for name in table_names}
