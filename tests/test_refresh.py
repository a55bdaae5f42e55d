"""Tests for the pipeline from CSV exports to the dashboard."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from parcelstar.plans.queries import publish_plain_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_frames_equal,
    write_tables,
)

AS_OF = date(2019, 1, 1)


def test_latest_tables_are_published_as_plain_parquet_at_stable_paths(
    spark, tmp_path, odd_dir
):
    output_dir = tmp_path / "plain"
    for data_dir in (write_tables(tmp_path / "empty"), odd_dir):
        report = publish_plain_tables(spark, data_dir, str(output_dir)).collect()
        assert len(report) == 13
        for name, path, column_names, row_count, null_count in report:
            table = pq.read_table(output_dir / path)
            assert column_names == ",".join(sorted(table.column_names))
            assert row_count == table.num_rows
            assert null_count == sum(column.null_count for column in table.columns)
            if name.startswith("raw_"):
                assert_frames_equal(table, pq.read_table(f"{data_dir}/{name}.parquet"))
            else:
                assert_matches_reference_sql(table, name, data_dir)
