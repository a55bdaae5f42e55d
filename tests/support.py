"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from parcelstar.definitions import sql_definition
from parcelstar.sources.files import Folder
from parcelstar.sources.raw import RawTables
from parcelstar.sources.schemas import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table: str) -> Iterator[None]:
    """Simulate a crash after a table's data files are written but before they are committed."""
    original_create_text = Folder.create_text

    def crash_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.split("/")[-2] == table:
            raise SimulatedCrash(table)
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", crash_on_commit):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def order(order_id: str = "o1", **overrides: object) -> dict:
    """An order that was delivered after four days, in time, unless `changes` say otherwise."""
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2018-10-01 09:00:00",
        "order_delivered_customer_date": "2018-10-05 15:00:00",
        "order_estimated_delivery_date": "2018-10-10 00:00:00",
    } | overrides


def update(
    update_id: int, timestamp: str, order_id: str = "o1", **overrides: object
) -> dict:
    """Build a change feed record that sets an order to `order(order_id, **overrides)`."""
    metadata = {
        "update_id": update_id,
        "updated_at": utc(timestamp),
        "received_at": utc(timestamp),
    }
    return metadata | {"is_deleted": False} | order(order_id, **overrides)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_source_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def write_exports(directory: Path, landing_files: Iterable[Mapping]) -> str:
    """Write the content of each landing table row to `<table>/<file_id>.csv`."""
    for file in landing_files:
        path = directory / file["table_name"] / f"{file['file_id']}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
    return str(directory)


class Feed:
    """A directory of source tables with one streaming source, to which each `send` adds a file."""

    def __init__(
        self, directory: Path, name: str, tables: Mapping[str, list[dict]] | None = None
    ):
        self.data_dir = str(directory)
        self._name = name
        self._files = directory / f"{name}.parquet"
        self._files.mkdir(parents=True)
        for table_name, rows in (tables or {}).items():
            if table_name != name:
                pq.write_table(
                    arrow_table(table_name, rows), directory / f"{table_name}.parquet"
                )

    def send(self, rows: Iterable[Mapping]) -> None:
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        temp_path = self._files / ".draft"
        pq.write_table(arrow_table(self._name, rows), temp_path)
        temp_path.rename(self._files / f"{uuid4().hex}.parquet")

    def stream(self, spark: SparkSession) -> DataFrame:
        return RawTables(spark, self.data_dir).stream(self._name)


def source(name: str, data_dir: str) -> pd.DataFrame:
    """Read a source table into a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference SQL query and return the result as a pandas DataFrame."""
    return run_sql(sql_definition(name), data_dir).to_pandas()


def reference_model_rows(data_dir: str) -> pd.DataFrame:
    """Return the delivery model's reference SQL rows with `bucket`, `split` and timestamps."""
    features_pdf = run_reference_sql("training_features", data_dir).merge(
        run_reference_sql("train_test_split", data_dir)
    )
    return features_pdf.merge(run_reference_sql("order_timelines", data_dir))


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [_to_utc(column).to_pylist() for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: str
) -> None:
    assert_frames_equal(actual, run_sql(sql_definition(query_name), data_dir))


def _to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(name, str(_to_utc(table[name]).type)) for name in table.column_names]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (False, 0) if isinstance(v, float) or v is None else (True, v) for v in row
    ]
    return non_float_key, [
        round(v, 6) if isinstance(v, float) else -math.inf for v in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
