"""Tests that data quality checks store violations and column profiles are within tolerance."""

from __future__ import annotations

import json

import pytest

from parcelstar.operators.relational import create_small_dataframe
from parcelstar.quality import queries
from parcelstar.quality.columns import audit_column_rules
from parcelstar.quality.keys import audit_foreign_keys, audit_primary_keys
from parcelstar.quality.orders import find_timeline_faults
from parcelstar.sources.raw import RawTables
from parcelstar.sources.schemas import RAW_SCHEMAS
from parcelstar.sources.tables import Table
from tests.support import (
    make_source_df,
    order,
    collect_sorted_rows,
    source,
    write_tables,
)


@pytest.fixture
def findings(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "findings"))


def test_primary_key_audit_distinguishes_duplicates_from_conflicts_and_fails_null_keys(
    spark, findings
):
    schema = "id int, a string, b string"
    duplicates = [(1, "x", None)] * 2
    conflicts = [(2, "x", None), (2, None, "x")]
    tables = {
        "dirty": create_small_dataframe(
            spark, [*duplicates, *conflicts, (3, "x", "y")], schema
        ),
        "keyless": create_small_dataframe(spark, [(None, "x", "y")], schema),
        "sound": create_small_dataframe(spark, [(1, "x", "y")], schema),
    }
    summary_df = audit_primary_keys(tables, findings, dict.fromkeys(tables, ("id",)))
    assert collect_sorted_rows(summary_df) == [
        ("dirty", 5, 3, 2, 1, False),
        ("keyless", 1, 1, 0, 0, False),
        ("sound", 1, 1, 0, 0, True),
    ]
    assert collect_sorted_rows(findings.read()) == [
        ("dirty", '{"id":1}', 2, False),
        ("dirty", '{"id":2}', 2, True),
        ("keyless", '{"id":null}', 1, False),
    ]


def test_foreign_key_audit_stores_orphans_and_ignores_duplicate_parent_keys(
    spark, findings
):
    tables = {
        "child": create_small_dataframe(
            spark, [("a",), ("A",), ("A",), (None,)], "parent_id string"
        ),
        "parent": create_small_dataframe(spark, [("a",), ("a",), (None,)], "id string"),
    }
    summary_df = audit_foreign_keys(tables, findings, {"child.parent_id": "parent.id"})
    assert collect_sorted_rows(summary_df) == [("child.parent_id", 4, 1, 2, 1)]
    assert collect_sorted_rows(findings.read()) == [("child.parent_id", "A", 2)]


def test_column_audit_stores_failing_rows_with_violated_rule(spark, tmp_path, findings):
    states = {"good": "SP", "padded": "SP\n", "missing": None}
    customers = [
        {"customer_id": customer_id, "customer_state": state}
        for customer_id, state in states.items()
    ]
    audit_column_rules(
        RawTables(spark, write_tables(tmp_path, raw_customers=customers)), findings
    )

    failures = findings.read().collect()
    is_null_by_customer = {
        json.loads(row.failing_row)["customer_id"]: row.is_null for row in failures
    }
    assert is_null_by_customer == {"padded": False, "missing": True}
    assert all(row.rule.startswith("customer_state RLIKE") for row in failures)


def test_detects_out_of_order_steps_across_null_timestamp(spark):
    orders = [order("sound"), order("early", order_approved_at="2018-10-06 00:00:00")]
    violations_df = find_timeline_faults(make_source_df(spark, "raw_orders", orders))
    assert collect_sorted_rows(violations_df) == [("early", "steps_out_of_order")]


def test_profiles_have_exact_null_counts_and_approximate_distinct_counts(
    spark, any_dir
):
    tables = {name: source(name, any_dir) for name in RAW_SCHEMAS}
    profiles = queries.profile_raw_columns(spark, any_dir).collect()
    assert len(profiles) == sum(map(len, RAW_SCHEMAS.values()))
    for table, column, row_count, null_count, distinct_count in profiles:
        values = tables[table][column]
        assert (row_count, null_count) == (len(values), values.isna().sum())
        assert distinct_count == pytest.approx(values.nunique(), rel=0.03, abs=1)


def test_empty_or_all_null_column_has_zero_distinct_count(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_sellers=[{"seller_id": ""}])
    profiles_df = queries.profile_raw_columns(spark, data_dir).filter(
        "NOT distinct_values <=> 0"
    )
    assert collect_sorted_rows(profiles_df) == [("raw_sellers", "seller_id", 1, 0, 1)]
