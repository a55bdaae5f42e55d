"""Publish the raw tables and marts as plain Parquet at stable paths for external tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelstar.operators.relational import size_summary, union_all
from parcelstar.session import map_concurrently
from parcelstar.sources.files import Folder, working_folder
from parcelstar.sources.raw import RawTables
from parcelstar.sources.schemas import RAW_SCHEMAS
from parcelstar.warehouse.marts import MART_NAMES, Marts

PLAIN_TABLES = (*RAW_SCHEMAS, *MART_NAMES)


class PlainTables:
    """Parquet exports at `<root>/<table>.parquet`, each containing only the table's data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def publish(self, raw: RawTables, marts: Marts) -> PlainTables:
        """Write all tables to a staging directory, then move each to its final path.

        Previous versions move to `<root>/_replaced` for a retention job to delete. If interrupted,
        each path holds the old table, the new one or nothing; rerunning completes the publish.
        """
        root = self._root.path
        with working_folder(self.spark, root, "publish") as staging_dir:

            def stage_table(name: str) -> None:
                df = marts[name] if name in MART_NAMES else raw.with_undeclared(name)
                df.write.parquet(f"{staging_dir}/{name}")

            map_concurrently(self.spark, stage_table, PLAIN_TABLES)
            archive_dir = f"{root}/_replaced/{uuid.uuid4().hex}"
            for name in PLAIN_TABLES:
                if self._root.has(f"{name}.parquet"):
                    Folder(self.spark, f"{root}/{name}.parquet").move_to(
                        f"{archive_dir}/{name}"
                    )
                Folder(self.spark, f"{staging_dir}/{name}").move_to(
                    f"{root}/{name}.parquet"
                )
        return self

    def describe(self) -> DataFrame:
        """Return the path, column names, row count and null count of each published table."""

        def describe_table(name: str) -> DataFrame:
            df = self.spark.read.parquet(f"{self._root.path}/{name}.parquet")
            return size_summary(df).select(
                lit(name).alias("table_name"),
                lit(f"{name}.parquet").alias("path"),
                lit(",".join(sorted(df.columns))).alias("column_names"),
                "*",
            )

        return union_all(map_concurrently(self.spark, describe_table, PLAIN_TABLES))
