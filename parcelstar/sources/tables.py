"""Parquet tables with atomic commits and snapshot reads.

Each write goes to a new directory under `data`, then an entry in `_commits` lists the directories
that make up the table. Reads simply scan those directories. Files are immutable and never deleted,
so an interrupted job cannot corrupt the table and a job can read the table it is writing to.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelstar.functions.columns import is_in_null_safe, named
from parcelstar.session import map_concurrently, new_scratch_path
from parcelstar.sources.files import Folder, CommitLog

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class BatchId(NamedTuple):
    """Idempotency key that ensures a retried write is committed to a table only once.

    Batch numbers must be strictly increasing for each source.
    """

    source: str
    number: int


class StagedParquet(NamedTuple):
    """Data already written as Parquet, which a table commits by moving its directory."""

    folder: str
    schema: StructType


@dataclass
class _Commit:
    version: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def has(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class Table:
    """A versioned Parquet table. Write methods return `self` so that `.read()` can be chained."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = Folder(spark, f"{self.path}/data")
        self._commits = CommitLog(spark, f"{self.path}/_commits")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, name: str) -> Table:
        """Return the table at `<root>/<name>`, or a new scratch table if no root is given."""
        return cls(spark, f"{root}/{name}" if root else new_scratch_path(spark, name))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().version

    @property
    def partition_by(self) -> str | None:
        return self._existing().partition_by

    def exists(self) -> bool:
        return self.version > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        commit = self._existing()
        schema = StructType.fromJson(commit.schema)
        options = (
            {"basePath": self._data.path}
            if commit.partition_by and commit.folders
            else {}
        )
        df = (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*self._locations(commit))
        )
        return df.select(*map(named, schema.names))

    def create_if_missing(
        self, rows: DataFrame, *, partition_by: str | None = None
    ) -> Table:
        """Create the table from `rows` if it does not already exist."""
        return self if self.exists() else self.replace(rows, partition_by=partition_by)

    def replace(
        self,
        rows: DataFrame | StagedParquet,
        *,
        partition_by: str | None = None,
        batch: BatchId | None = None,
    ) -> Table:
        """Overwrite the entire table with `rows`."""
        latest = self._latest()
        empty_commit = _Commit(
            latest.version, partition_by=partition_by, batches=latest.batches
        )
        return self._add(rows, empty_commit, batch)

    def append(
        self, rows: DataFrame | StagedParquet, *, batch: BatchId | None = None
    ) -> Table:
        """Append `rows`, creating the table if needed. Columns missing on either side are null."""
        return self._add(rows, self._latest(), batch)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[object],
        *,
        batch: BatchId | None = None,
    ) -> Table:
        """Overwrite the given partitions with the matching `rows`, leaving the rest untouched."""
        commit = self._existing()
        if commit.partition_by is None:
            raise ValueError(f"The table at {self.path} is not partitioned")
        if not partitions:
            return self
        names = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        commit.folders = [
            f for f in commit.folders if unquote(f.rpartition("=")[2]) not in names
        ]
        subset_df = rows.filter(is_in_null_safe(commit.partition_by, partitions))
        return self._add(
            subset_df.select(*StructType.fromJson(commit.schema).names), commit, batch
        )

    def compact(self) -> Table:
        """Rewrite the table to merge the small files left by repeated appends."""
        df = self.read() if self.partition_by else self.read().hint("rebalance")
        return self.replace(df, partition_by=self.partition_by)

    def folders(self) -> list[str]:
        """List the active data directories: one per write, or one per partition of each write."""
        return self._locations(self._existing())

    def obsolete_folders(self) -> list[str]:
        """List directories of overwritten or uncommitted data, for a retention job to delete.

        In-progress writes are also listed, so call this only when no write is running.
        """
        commit = self._existing()
        subdirs = (
            subdir
            for name in self._data.names("*")
            for subdir in self._parts(name, commit)
        )
        return [
            f"{self._data.path}/{subdir}"
            for subdir in subdirs
            if subdir not in commit.folders
        ]

    def _latest(self) -> _Commit:
        return _Commit(**self._commits.latest()[1])

    def _existing(self) -> _Commit:
        commit = self._latest()
        if not commit.version:
            raise MissingTableError(f"No table has been written at {self.path}")
        return commit

    def _add(
        self, rows: DataFrame | StagedParquet, commit: _Commit, batch: BatchId | None
    ) -> Table:
        if commit.has(batch):
            return self
        # A Hive-style directory name lets Spark discover the nested partitions in a single scan.
        write_dir = f"write=w{uuid.uuid4().hex}"
        if isinstance(rows, StagedParquet):
            Folder(self.spark, rows.folder).move_to(f"{self._data.path}/{write_dir}")
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = (
                rows.hint("rebalance", commit.partition_by)
                if commit.partition_by
                else rows
            )
            output_df.write.parquet(
                f"{self._data.path}/{write_dir}", partitionBy=commit.partition_by
            )

        table_schema = StructType.fromJson(commit.schema)
        merged_fields = [
            *table_schema,
            *(f for f in rows.schema if f.name not in table_schema.names),
        ]
        commit.schema = StructType(merged_fields).jsonValue()
        commit.folders += self._parts(write_dir, commit)
        commit.version += 1
        if batch is not None:
            commit.batches[batch.source] = batch.number
        self._commits.write(commit.version, asdict(commit))
        log.info("Wrote version %d of %s", commit.version, self.path)
        return self

    def _parts(self, write_dir: str, commit: _Commit) -> list[str]:
        if commit.partition_by is None:
            return [write_dir]
        return [f"{write_dir}/{name}" for name in self._data.names(f"{write_dir}/*=*")]

    def _locations(self, commit: _Commit) -> list[str]:
        return [f"{self._data.path}/{folder}" for folder in commit.folders]


def store_tables(
    root: str | None, dataframes: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Overwrite one table per DataFrame concurrently, resolving paths with `Table.at`."""
    spark = next(iter(dataframes.values())).sparkSession
    tables = {name: Table.at(spark, root, name) for name in dataframes}
    map_concurrently(
        spark, lambda name: tables[name].replace(dataframes[name]), dataframes
    )
    return tables
