"""Pipeline entry points, each run on the source tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from parcelstar.plans.plain_tables import PlainTables
from parcelstar.session import new_scratch_path
from parcelstar.sources.raw import RawTables
from parcelstar.warehouse.marts import Warehouse, open_marts
from parcelstar.warehouse.orders import EXPORT_DATE


def publish_plain_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish raw tables and marts as `<table>.parquet` for external tools and return a summary."""
    tables = PlainTables(spark, output_dir or new_scratch_path(spark, "plain"))
    return tables.publish(
        RawTables(spark, data_dir), open_marts(spark, data_dir)
    ).describe()
