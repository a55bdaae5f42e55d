"""Infer column types from values to detect schema drift in exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, posexplode, when

from parcelstar.ingest.records import PLAIN_NUMBER, WHOLE_NUMBER, ParsedRecords
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.sources.csv_exports import CsvExports
from parcelstar.sources.schemas import RAW_SCHEMAS

VALUE_COUNT_COLUMNS = ("null_values", "whole_values", "decimal_values", "text_values")


def infer_column_types(exports: CsvExports) -> DataFrame:
    """Return the inferred type and `VALUE_COUNT_COLUMNS` for each column of each table with files.

    All records with the expected field count are included. As in a schemaless load, any text
    value makes a column 'string', and integer columns are 'bigint' only if they have no nulls.
    """
    parsed = ParsedRecords(exports.records(RAW_SCHEMAS), RAW_SCHEMAS)
    value = col("value")
    kind = (
        when(value.isNull(), "null_values")
        .when(value.rlike(WHOLE_NUMBER), "whole_values")
        .when(value.rlike(PLAIN_NUMBER), "decimal_values")
        .otherwise("text_values")
    )
    # Avoid a filter here: predicate pushdown would cause records to be parsed twice.
    values = posexplode(when(col("surplus_fields") == 0, col("fields")))
    counts = (
        parsed.rows.select("table_name", "header", values.alias("index", "value"))
        .withColumns({"kind": kind, "column_name": get(parsed.field_names(), "index")})
        .groupBy("table_name", "column_name")
        .agg(
            *(count_if(col("kind") == name).alias(name) for name in VALUE_COUNT_COLUMNS)
        )
    )
    # Start from the file listing to retain the columns of tables with header-only files.
    names = [
        (table, name)
        for table, schema in parsed.schemas.items()
        for name in schema.names
    ]
    schema_df = create_small_dataframe(
        exports.spark, names, "table_name string, column_name string"
    )
    columns_df = schema_df.join(
        exports.files().select("table_name").distinct(), "table_name"
    )
    is_integer = (col("whole_values") > 0) & (
        col("null_values") + col("decimal_values") == 0
    )
    inferred_type = (
        when(col("text_values") > 0, "string")
        .when(is_integer, "bigint")
        .otherwise("double")
    )
    return (
        columns_df.join(counts, ["table_name", "column_name"], "left")
        .fillna(0)
        .select(
            "table_name",
            "column_name",
            inferred_type.alias("inferred_type"),
            *VALUE_COUNT_COLUMNS,
        )
    )
