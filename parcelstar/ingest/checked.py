"""Single-pass validation that stages every record as Parquet, partitioned by load outcome."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnull, when
from pyspark.sql.types import StructType

from parcelstar.functions.columns import named
from parcelstar.ingest.records import ParsedRecords
from parcelstar.operators.relational import union_all
from parcelstar.session import map_concurrently, get_shared_dir, unless_set
from parcelstar.sources.csv_exports import CsvExports
from parcelstar.sources.files import Folder, working_folder
from parcelstar.sources.schemas import RAW_SCHEMAS
from parcelstar.sources.tables import StagedParquet

_REJECTED = "rejected"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class LoadCounts(NamedTuple):
    """Per-table counts of distinct headers, loaded and rejected rows, and nulls in loaded rows."""

    headers: int
    rows_loaded: int
    rows_rejected: int
    null_fields: int


class _Scan:
    """One parsing pass over a group of tables, with a partition per table and one for rejects."""

    def __init__(
        self, exports: CsvExports, declared: Mapping[str, StructType], path: str
    ):
        self._exports = exports
        self._folder = Folder(exports.spark, path)
        records = exports.records(declared)
        parsed = ParsedRecords(records, declared)
        self.schemas = parsed.schemas
        df = parsed.checked()
        self.row_type = df.schema

        is_valid, metrics = isnull("load_fault"), []
        for table in declared:
            in_table = col("load_table") == table
            non_null_count = when(in_table & is_valid, col("load_filled"))
            counts = array(
                count_if(in_table), count(non_null_count), F.sum(non_null_count)
            )
            metrics.append(counts.alias(table))

        observation = Observation()
        outcome = when(is_valid, col("load_table")).otherwise(_REJECTED)
        df = df.observe(observation, *metrics).withColumn("load_outcome", outcome)
        df.write.parquet(path, partitionBy="load_outcome")

        header_counts = Counter(header.table for header in set(records.headers))
        self.counts = {}
        for table, (total, loaded, non_null_count) in observation.get.items():
            nulls = loaded * len(self.schemas[table]) - (non_null_count or 0)
            self.counts[table] = LoadCounts(
                header_counts[table], loaded, total - loaded, nulls
            )

    def folders(self, outcome: str) -> list[str]:
        return [
            f"{self._folder.path}/{n}"
            for n in self._folder.names(f"load_outcome={outcome}")
        ]

    def read(self, outcome: str) -> DataFrame:
        return self._exports.spark.read.schema(self.row_type).parquet(
            *self.folders(outcome)
        )

    def rejected(self) -> DataFrame:
        rejects = self.read(_REJECTED).select("arrival.*", "load_table", "load_fault")
        if self._exports.splits_files and self.folders(_REJECTED):
            # A large invalid file skews this join. Spark only splits the skewed partition if the
            # other side has just been shuffled, hence the rebalance hint.
            rejects = rejects.join(
                self._block_offsets().hint("rebalance"), ["file_id", "block"]
            )
            rejects = rejects.withColumn("place", col("place") + col("offset"))
        return rejects.select(
            "file_id",
            col("place").cast("long").alias("record_number"),
            col("load_table").alias("table_name"),
            "load_fault.*",
        )

    def _block_offsets(self) -> DataFrame:
        """Compute per-block offsets that convert `place` to a record number within the file.

        Only three small columns of the staged data are read.
        """
        positions = self.read("*").select("arrival.*")
        blocks = positions.groupBy("file_id", "block").agg(
            count("*").alias("records"), F.max("place").alias("last_place")
        )
        cumulative_count = F.sum("records").over(
            Window.partitionBy("file_id").orderBy("block")
        )
        offset = (cumulative_count - col("last_place")).alias("offset")
        return blocks.select("file_id", "block", offset)


class ValidatedRecords:
    """Valid and rejected records for a set of tables, with per-table `counts`."""

    def __init__(self, scans: list[_Scan]):
        self._scans = scans
        self._scan_of = {table: scan for scan in scans for table in scan.schemas}
        self.counts = {
            table: scan.counts[table] for table, scan in self._scan_of.items()
        }

    def loaded(self, table: str) -> DataFrame:
        """Return a table's valid records as `file_id`, the typed data columns and `arrival`."""
        scan = self._scan_of[table]
        return scan.read(table).select(
            "file_id", *map(named, scan.schemas[table].names), "arrival"
        )

    def hand_over(self, table: str) -> DataFrame | StagedParquet:
        """Return the `loaded` records without `arrival`, ready to commit to a table as is.

        Consume `rejected` before calling this.
        """
        df = self.loaded(table).drop("arrival")
        folders = self._scan_of[table].folders(table)
        return StagedParquet(folders[0], df.schema) if folders else df

    def rejected(self) -> DataFrame:
        """Return rejected records with their reason, raw text and 1-based number in the file."""
        return union_all(scan.rejected() for scan in self._scans)


@contextmanager
def checked_records(
    exports: CsvExports,
    declared: Mapping[str, StructType] = RAW_SCHEMAS,
    beside: str | None = None,
) -> Iterator[ValidatedRecords]:
    """Parse and validate the `declared` tables' files once, for use within the `with` block.

    Nothing is cached. To use `hand_over`, set `beside` so that records are staged under the same
    root as their target tables.
    """
    spark = exports.spark
    with working_folder(spark, beside or get_shared_dir(spark), "load") as staging_dir:

        def scan_tables(tables: tuple[str, ...]) -> _Scan:
            return _Scan(
                exports, {t: declared[t] for t in tables}, f"{staging_dir}/{tables[0]}"
            )

        # One open writer per table plus one for rejects lets a task write without buffering and
        # sorting its records. Spark falls back to sorting as soon as this limit is reached.
        with unless_set(spark, _MAX_WRITERS_CONF, str(len(declared) + 2)):
            scans = map_concurrently(spark, scan_tables, exports.scans(declared))
        yield ValidatedRecords(scans)
