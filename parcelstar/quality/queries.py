"""Entry points for data quality checks and audits, each run on the source tables in `data_dir`.

Tables are written to `output_dir`, which defaults to the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.quality.categories import translation_coverage
from parcelstar.quality.columns import audit_column_rules, profile_columns
from parcelstar.quality.keys import (
    TablesUnderTest,
    audit_foreign_keys,
    audit_primary_keys,
)
from parcelstar.quality.orders import (
    compute_attrition,
    reconcile_payments,
    find_timeline_faults,
)
from parcelstar.session import materialize
from parcelstar.sources.raw import RawTables
from parcelstar.sources.tables import Table
from parcelstar.warehouse.marts import open_marts
from parcelstar.warehouse.staging import read_staging_view


def check_primary_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that primary keys are unique and non-null, and store the violations."""
    tables = TablesUnderTest(RawTables(spark, data_dir), open_marts(spark, data_dir))
    return audit_primary_keys(tables, Table.at(spark, output_dir, "offending_keys"))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and store foreign key values that have no matching parent row."""
    marts = open_marts(spark, data_dir)
    tables = TablesUnderTest(RawTables(spark, data_dir), marts)
    # No check needs customer coordinates. Materialize the fact table because three checks read it.
    tables["dim_customers"] = marts.customers()
    tables["fact_orders"] = materialize(
        tables["fact_orders"].select("customer_id", "product_id", "date_id")
    )
    return audit_foreign_keys(tables, Table.at(spark, output_dir, "orphan_values"))


def check_column_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check important raw columns for nulls and invalid values, and store the failing rows."""
    failures_table = Table.at(spark, output_dir, "failing_rows")
    return audit_column_rules(RawTables(spark, data_dir), failures_table)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each raw column."""
    return profile_columns(RawTables(spark, data_dir))


def category_translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories lack an English translation and how many products are affected."""
    raw = RawTables(spark, data_dir)
    return translation_coverage(
        read_staging_view(raw, "stg_products"), read_staging_view(raw, "stg_category")
    )


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status and timestamps are inconsistent."""
    return find_timeline_faults(
        read_staging_view(RawTables(spark, data_dir), "stg_orders")
    )


def order_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order attrition from the source export to the model input, by month and reason."""
    raw = RawTables(spark, data_dir)
    views = ("stg_orders", "stg_order_items", "stg_customers", "stg_products")
    return compute_attrition(*(read_staging_view(raw, view) for view in views))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's billed amount against its payments."""
    raw = RawTables(spark, data_dir)
    views = ("stg_orders", "stg_order_items", "stg_order_payments")
    return reconcile_payments(*(read_staging_view(raw, view) for view in views))
