"""Tests for atomic table commits and idempotent batch writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from parcelstar.changes.merging import merge_changes
from parcelstar.operators.relational import create_small_dataframe
from parcelstar.sources.files import CommitLog
from parcelstar.sources.tables import BatchId, MissingTableError, Table
from tests.support import SimulatedCrash, collect_sorted_rows, stopping_before_commit


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "stock"))


@pytest.fixture
def stock(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "item string, units int")


def test_missing_table_error_includes_path(table):
    with pytest.raises(MissingTableError, match="stock"):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(table, stock):
    snapshot_df = table.replace(stock(("a", 1))).read()
    table.replace(snapshot_df.withColumn("units", col("units") + 1))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_crash_before_commit_preserves_existing_rows(table, stock):
    table.replace(stock(("a", 1)))
    with stopping_before_commit("stock"), pytest.raises(SimulatedCrash):
        table.replace(stock(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert len(table.obsolete_folders()) == 1


def test_batch_append_is_idempotent_per_source(table, stock):
    for source, batch_number in [("x", 0), ("x", 0), ("x", 1), ("x", 0), ("y", 0)]:
        table.append(stock((source, batch_number)), batch=BatchId(source, batch_number))
    assert collect_sorted_rows(table.read()) == [("x", 0), ("x", 1), ("y", 0)]


def test_append_supports_schema_evolution_and_compaction_preserves_rows(table, stock):
    table.append(stock(("a", 1))).append(
        stock(("b", 2)).withColumn("a.note", lit("new"))
    )
    (folder,) = table.compact().folders()
    assert collect_sorted_rows(table.spark.read.parquet(folder)) == [
        ("a", 1, None),
        ("b", 2, "new"),
    ]


def test_merge_applies_upserts_and_deletes(table, stock):
    expected = {"a": 1, "b": 2, "kept": 3, None: 4}
    table.replace(stock(*expected.items()))
    for changes in [
        {"a": 5, "c": 6},
        {"b": 0, None: 7},
        {"c": 0},
        {"b": 8, "never": 0},
    ]:
        merge_changes(
            table, stock(*changes.items()), "item", remove_if=col("units") == 0
        )
        expected = {
            item: units for item, units in (expected | changes).items() if units
        }
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            stock(*expected.items())
        )

    (folder,) = table.folders()
    assert collect_sorted_rows(table.spark.read.parquet(folder)) == collect_sorted_rows(
        stock(*expected.items())
    )


def test_replace_partitions_does_not_rewrite_existing_files(table, stock):
    table.replace(stock(("a", 1), ("b", 2), ("c", 3), (None, 4)), partition_by="item")
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(table.path).rglob("*.parquet")
    }
    table.replace_partitions(stock(("a", 10), ("c", 30)), ["a", "b"])
    assert collect_sorted_rows(table.read()) == [(None, 4), ("a", 10), ("c", 3)]
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())
    assert len(table.obsolete_folders()) == 2

    assert (
        collect_sorted_rows(table.replace_partitions(stock(), ["a", "c", None]).read())
        == []
    )


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        commit_log.write(1, {"writer": "second"})
    assert commit_log.latest() == (1, {"writer": "first"})

    CommitLog(spark, str(tmp_path)).append({"writer": "later"})
    assert commit_log.latest() == (2, {"writer": "later"})
