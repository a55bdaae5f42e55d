"""Incremental loads for the customer dimension (SCD Type 1) and product history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from parcelstar.changes.merging import merge_changes
from parcelstar.functions.times import parse_timestamp, utc_instant
from parcelstar.ingest.checked import checked_records
from parcelstar.ingest.load import latest_records
from parcelstar.operators.joins import filter_by_keys
from parcelstar.operators.relational import latest_per_key
from parcelstar.operators.runs import collapse_runs
from parcelstar.session import materialize_to_parquet
from parcelstar.sources.csv_exports import CsvExports
from parcelstar.sources.schemas import RAW_SCHEMAS, raw_schemas
from parcelstar.warehouse.dimensions import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    build_dim_customers,
    translate_categories,
)
from parcelstar.warehouse.marts import Warehouse
from parcelstar.warehouse.staging import stage_customers, stage_products


def upsert_customers(
    warehouse: Warehouse, exports: CsvExports, zip_positions: DataFrame
) -> DataFrame:
    """Upsert the latest exported record for each customer into `dim_customers`.

    Insert-only batches are appended. Updates can fall anywhere in the ID range, so a batch with
    updates triggers one full rewrite. Invalid records are written to `rejected_customers`. Returns
    the full dimension with each row's `change_type`: 'insert', 'update' or 'none'.
    """
    dimension = warehouse.table("dim_customers")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    existing = dimension.read().select("customer_id", attributes.alias("stored"))
    with checked_records(exports, raw_schemas("raw_customers")) as records:
        warehouse.table("rejected_customers").replace(records.rejected())
        latest = latest_records(records, "raw_customers").select(
            RAW_SCHEMAS["raw_customers"].names
        )
        matched = filter_by_keys(
            existing, records.loaded("raw_customers"), "customer_id"
        )
        changes = materialize_to_parquet(
            build_dim_customers(stage_customers(latest), zip_positions)
            .join(matched, "customer_id", "left")
            .filter(~attributes.eqNullSafe(col("stored")))
            .withColumn(
                "change_type", when(isnull("stored"), "insert").otherwise("update")
            )
            .drop("stored"),
            "changes",
        )
    change_types = changes.agg(collect_set("change_type")).first()[0]
    if "update" in change_types:
        merge_changes(dimension, changes, "customer_id")
    elif change_types:
        dimension.append(changes.drop("change_type"))
    return (
        dimension.read()
        .join(changes.select("customer_id", "change_type"), "customer_id", "left")
        .fillna({"change_type": "none"})
    )


def record_product_history(
    warehouse: Warehouse,
    exports: CsvExports,
    initial_products: DataFrame,
    stg_category: DataFrame,
) -> DataFrame:
    """Merge exported products into the SCD Type 2 table `product_history` and return it.

    Each version is valid over [`valid_from`, `valid_to`); a null bound is open-ended.
    History is seeded with the dimension rows in `initial_products`. All later states are retained
    in `product_states`, so files can arrive out of order and already processed files are skipped.
    Versions are recomputed only for products in new files. Invalid records are written to
    `rejected_products`.
    """
    with checked_records(exports, raw_schemas("raw_products")) as records:
        warehouse.table("rejected_products").replace(records.rejected())
        valid = records.loaded("raw_products").select(
            *RAW_SCHEMAS["raw_products"].names, "arrival"
        )
        incoming = stage_products(valid).filter(isnotnull("product_id"))
        incoming = translate_categories(incoming, stg_category)
        states = warehouse.table("product_states").create_if_missing(incoming.limit(0))
        file_key = struct("arrival.file_id", "arrival.received_at").alias("file")
        loaded_files = states.read().select(file_key).distinct()
        new_states = (
            incoming.select("*", file_key)
            .join(loaded_files, "file", "anti")
            .drop("file")
        )
        new_states = materialize_to_parquet(new_states, "states")

    initial_versions = initial_products.select(
        "product_id",
        lit(1).alias("version"),
        *PRODUCT_ATTRIBUTES,
        *(
            lit(None).cast("timestamp").alias(bound)
            for bound in ("valid_from", "valid_to")
        ),
    )
    history = warehouse.table("product_history").create_if_missing(initial_versions)
    if not new_states.isEmpty():
        initial_states = filter_by_keys(initial_products, new_states, "product_id")
        existing_states = filter_by_keys(states.read(), new_states, "product_id")
        versions = materialize_to_parquet(
            build_product_versions(
                initial_states, existing_states.unionByName(new_states)
            ),
            "versions",
        )
        merge_changes(history, versions, "product_id")
        # Append last so that a run that fails earlier reprocesses these files on retry.
        states.append(new_states)
    return history.read()


def build_product_versions(initial_products: DataFrame, states: DataFrame) -> DataFrame:
    """Build a numbered version per product state change. The latest arrival wins timestamp ties."""
    deduplicated = latest_per_key(
        states.select(
            "product_id", "arrival.received_at", *PRODUCT_ATTRIBUTES, "arrival"
        ),
        ["product_id", "received_at"],
        ["arrival"],
    )
    events = deduplicated.unionByName(initial_products, allowMissingColumns=True)
    return (
        collapse_runs(events, "product_id", "received_at", PRODUCT_ATTRIBUTES)
        .withColumnsRenamed(
            {
                "run_number": "version",
                "started_at": "valid_from",
                "ended_at": "valid_to",
            }
        )
        .drop("events")
    )


def get_versions_at_purchase(
    orders: DataFrame, order_items: DataFrame, history: DataFrame
) -> DataFrame:
    """Return `units` per order and product, joined to the product version as of purchase time.

    A version is `outdated` if a later one exists. Version columns are null if the purchase time
    cannot be parsed or no version matches. A product has at most one version per batch of files.
    """
    purchased_at = utc_instant(parse_timestamp("order_purchase_timestamp")).alias(
        "bought"
    )
    order_products = (
        order_items.filter(isnotnull("product_id"))
        .groupBy("order_id", col("product_id").alias("ordered_id"))
        .agg(count("*").alias("units"))
        .join(orders.select("order_id", purchased_at), "order_id")
    )
    is_valid = (coalesce("valid_from", "bought") <= col("bought")) & (
        isnull("valid_to") | (col("bought") < col("valid_to"))
    )
    join_condition = (col("ordered_id") == col("product_id")) & is_valid
    return order_products.join(history, join_condition, "left").select(
        "order_id",
        col("ordered_id").alias("product_id"),
        "units",
        "version",
        "category_name",
        "weight_g",
        when(isnotnull("version"), isnotnull("valid_to")).alias("outdated"),
    )
