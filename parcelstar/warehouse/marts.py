"""The four mart tables, computed on demand from the raw tables or read from a warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from parcelstar.functions.times import truncate_to_month
from parcelstar.session import apply_scale_settings, new_scratch_path
from parcelstar.sources.raw import RawTables
from parcelstar.sources.tables import Table
from parcelstar.warehouse.dimensions import (
    build_dim_customers,
    build_dim_products,
    build_dim_time,
    customer_attributes,
)
from parcelstar.warehouse.orders import (
    DELIVERY_COLUMNS,
    build_fact_orders,
    delivered_orders,
)
from parcelstar.warehouse.staging import read_staging_view, zip_positions

MART_NAMES = ("dim_customers", "dim_products", "dim_time", "fact_orders")

# Partition column added to the fact table when it is stored.
FACT_PARTITION = "purchase_month"


class Marts(ABC):
    """Star schema interface that lets reports and models use either live or stored marts."""

    spark: SparkSession

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return a mart listed in `MART_NAMES`, e.g. `marts["fact_orders"]`."""

    def deliveries(self) -> DataFrame:
        """Return `fact_orders` without the columns derived from order items."""
        return self["fact_orders"].select(*DELIVERY_COLUMNS)

    def customers(self) -> DataFrame:
        """Return `dim_customers` without the coordinates."""
        return self["dim_customers"].drop("lat", "lng")


class LiveMarts(Marts):
    """Marts computed lazily from the raw tables. Each reads only the tables it needs."""

    def __init__(self, raw: RawTables):
        self.spark = raw.spark
        self._raw = raw

    def __getitem__(self, name: str) -> DataFrame:
        raw = self._raw
        match name:
            case "dim_customers":
                centroids = zip_positions(raw["raw_geolocations"])
                return build_dim_customers(
                    read_staging_view(raw, "stg_customers"), centroids
                )
            case "dim_products":
                return build_dim_products(
                    read_staging_view(raw, "stg_products"),
                    read_staging_view(raw, "stg_category"),
                )
            case "dim_time":
                return build_dim_time(self.spark)
            case "fact_orders":
                return build_fact_orders(
                    raw["raw_orders"], read_staging_view(raw, "stg_order_items")
                )
        raise KeyError(name)

    def deliveries(self) -> DataFrame:
        return delivered_orders(self._raw["raw_orders"]).select(*DELIVERY_COLUMNS)

    def customers(self) -> DataFrame:
        return customer_attributes(read_staging_view(self._raw, "stg_customers"))


class Warehouse(Marts):
    """Marts stored as tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        apply_scale_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at `root`, or by default an empty one in the scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> DataFrame:
        df = self.table(name).read()
        return df.drop(FACT_PARTITION) if name == "fact_orders" else df

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def store(self, name: str, marts: Marts) -> Table:
        """Overwrite an entire mart table with `marts[name]`."""
        if name == "fact_orders":
            df = with_fact_partition(marts[name])
            return self.table(name).replace(df, partition_by=FACT_PARTITION)
        return self.table(name).replace(marts[name])

    def store_if_missing(self, name: str, marts: Marts) -> Table:
        """Return the stored mart table, creating it from `marts` if it does not exist."""
        table = self.table(name)
        return table if table.exists() else self.store(name, marts)


def open_marts(spark: SparkSession, data_dir: str) -> Marts:
    """Return the stored marts if they all exist in `data_dir`, otherwise live marts."""
    warehouse = Warehouse(spark, data_dir)
    if all(warehouse.table(name).exists() for name in MART_NAMES):
        return warehouse
    return LiveMarts(RawTables(spark, data_dir))


def with_fact_partition(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumn(FACT_PARTITION, truncate_to_month("date_id"))
