"""Column-level validation and profiling for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    isnull,
    lit,
    struct,
    to_json,
)

from parcelstar.functions.columns import is_true
from parcelstar.functions.sketches import distinct_sketch
from parcelstar.operators.relational import aggregate_to_rows, union_all
from parcelstar.sources.raw import RawTables
from parcelstar.sources.schemas import RAW_SCHEMAS
from parcelstar.sources.tables import Table
from parcelstar.warehouse.orders import ORDER_STATUSES

# Maps each column that reports and models depend on to the SQL predicate its values must satisfy.
COLUMN_RULES = {
    "raw_orders.order_status": f"IN {ORDER_STATUSES}",
    "raw_customers.customer_state": r"RLIKE r'\A[A-Z]{2}\z'",
    "raw_order_items.price": "> 0",
    "raw_order_items.freight_value": ">= 0",
    "raw_products.product_weight_g": "> 0",
    "raw_order_payments.payment_value": ">= 0",
    "raw_order_payments.payment_installments": ">= 1",
    "raw_order_reviews.review_score": "BETWEEN 1 AND 5",
}


def audit_column_rules(
    raw: RawTables, failures_table: Table, rules: Mapping[str, str] = COLUMN_RULES
) -> DataFrame:
    """Write rows with null or invalid values to `failures_table` and return counts per column."""
    tables = {
        table: raw[table]
        for table in {qualified_col.split(".")[0] for qualified_col in rules}
    }
    failure_dfs, row_count_dfs = [], []
    for qualified_col, rule in rules.items():
        table, column = qualified_col.split(".")
        condition = f"{column} {rule}"
        label = lit(qualified_col).alias("column_name")
        row_count_dfs.append(tables[table].agg(label, count("*").alias("row_count")))
        failure_dfs.append(
            tables[table]
            .filter(~is_true(expr(condition)))
            .select(
                label,
                lit(condition).alias("rule"),
                isnull(column).alias("is_null"),
                to_json(struct("*")).alias("failing_row"),
            )
        )
    failure_counts = (
        failures_table.replace(union_all(failure_dfs))
        .read()
        .groupBy("column_name")
        .agg(
            count_if("is_null").alias("null_rows"),
            count_if(~col("is_null")).alias("invalid_rows"),
        )
    )
    return (
        union_all(row_count_dfs)
        .join(failure_counts, "column_name", "left")
        .fillna(0)
        .withColumn("passed", col("null_rows") + col("invalid_rows") == 0)
    )


def profile_columns(raw: RawTables) -> DataFrame:
    """Return row, null and approximate distinct counts per raw column, in one scan per table."""
    return union_all(_profile_table(table, raw[table]) for table in RAW_SCHEMAS)


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    row_count = count("*")
    profiles = (
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(column)).alias("null_rows"),
            hll_sketch_estimate(distinct_sketch(column)).alias("distinct_values"),
        )
        for column in df.columns
    )
    return aggregate_to_rows(df, profiles)
