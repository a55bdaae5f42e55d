"""Read and validate the source tables under a root path."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelstar.functions.columns import named
from parcelstar.session import apply_scale_settings, map_concurrently
from parcelstar.sources.files import Folder
from parcelstar.sources.schemas import SCHEMAS, SchemaMismatchError
from parcelstar.sources.tables import MissingTableError, Table

# Approximate micro-batch size when processing a backlog; limits the work lost on interruption.
BYTES_PER_BATCH = 64 * 2**30


class RawTables:
    """Access source tables by name, e.g. `raw["raw_orders"]`.

    A table is either plain Parquet at `<root>/<name>.parquet` (a file or directory), or the output
    of the CSV load at `<root>/<name>`. The root can be any path Spark can read. Opening a table
    raises a descriptive error if a declared column is missing or has the wrong type.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_scale_settings(spark)
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._plain: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return self._is_plain(name) or Table.at(self.spark, self.root, name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self._checked(name).select(*SCHEMAS[name].names)

    def with_undeclared(self, name: str) -> DataFrame:
        """Read a table's declared columns, followed by any extra columns from its export."""
        df = self._checked(name)
        declared_cols = SCHEMAS[name].names
        extra_cols = (
            named(column)
            for column in df.columns
            if column.lower() not in declared_cols
        )
        return df.select(*declared_cols, *extra_cols)

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a plain Parquet table as a stream of its existing and newly added files."""
        if not self._is_plain(name):
            raise MissingTableError(
                f"There is no {name}.parquet in {self.root} to stream from"
            )
        try:
            self._checked(name)
        except AnalysisException as error:
            # A stream may start before its first file arrives.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        # Use a glob so the source can be a single file; a literal path must be a directory.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.root}/{{{name}.parquet}}")

    def require(self, names: Iterable[str]) -> None:
        """Validate the tables concurrently so that a job fails before writing any output."""
        map_concurrently(self.spark, self._checked, names)

    def _checked(self, name: str) -> DataFrame:
        if name not in self._plain and self._is_plain(name):
            self._plain[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        df = self._plain[name] if name in self._plain else self._stored(name)
        actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
        for field in SCHEMAS[name]:
            expected = field.dataType.simpleString()
            if field.name not in actual_types:
                raise SchemaMismatchError(f"{name} has no column {field.name}")
            if actual_types[field.name] != expected:
                raise SchemaMismatchError(
                    f"{name}.{field.name} is {actual_types[field.name]}, but should be {expected}"
                )
        return df

    def _is_plain(self, name: str) -> bool:
        return self._folder.has(f"{name}.parquet")

    def _stored(self, name: str) -> DataFrame:
        table = Table.at(self.spark, self.root, name)
        if not table.exists():
            raise MissingTableError(f"There is no table {name} in {self.root}")
        return table.read().drop(*{"file_id"} - set(SCHEMAS[name].names))
