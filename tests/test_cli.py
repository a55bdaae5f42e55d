"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from parcelstar.catalog import (
    PARAMETER_PARSERS,
    discover_queries,
    parameters,
    parse_query_arguments,
)
from parcelstar.cli import main
from tests.support import reference_model_rows, write_exports


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that asserts the exit status and returns stdout (stderr if nonzero)."""

    def run_command(*arguments: object, status: int = 0) -> str:
        assert main([str(argument) for argument in arguments]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_commands_run_pipeline_from_csv_exports_to_dashboard(run, tmp_path, odd_tables):
    exports_dir = write_exports(tmp_path / "exports", odd_tables["landing_files"])
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"
    statement = "SELECT DISTINCT o.order_status FROM fact_orders JOIN stg_orders o USING (order_id)"

    assert "rows_rejected" in run("load", exports_dir, raw_dir)
    assert "1461" in run("build", raw_dir, warehouse_dir)
    assert "Lost" in run(
        "publish", warehouse_dir, tmp_path / "dashboard", "--as-of", "2019-01-01"
    )
    assert "delivered" in run("sql", raw_dir, warehouse_dir, statement)
    assert run("compact", raw_dir / "raw_orders").startswith(
        f"current {raw_dir}/raw_orders/data/"
    )


def test_predict_prints_estimate_and_rejects_unknown_state(run, trained, sample):
    sample_row = reference_model_rows(sample).iloc[0]
    base_args = [
        "predict",
        trained.store.root,
        "--category",
        sample_row.category_name,
        "--state",
    ]
    assert run(*base_args, sample_row.customer_state).endswith(" days\n")
    assert "unknown_state" in run(*base_args, "nowhere", status=1)


def test_named_query_accepts_parameters_and_writes_output(
    spark, run, tmp_path, odd_dir
):
    output_dir = tmp_path / "best"
    run(
        "--output",
        output_dir,
        "query",
        "top_products_by_state",
        odd_dir,
        "--set",
        "count=2",
    )
    assert {row.position for row in spark.read.parquet(str(output_dir)).collect()} == {
        1,
        2,
    }


def test_all_queries_are_listed_documented_and_have_parameter_parsers(run):
    listing, queries = run("list"), discover_queries()
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in queries.items():
        assert f"{name}(" in listing and f"`{name}`" in query_docs
        assert set(parameters(query).values()) <= set(PARAMETER_PARSERS)
    assert parse_query_arguments(
        queries["backfill_fact_months"], {"months": "2018-01-01,2018-03-01"}
    ) == {"months": [date(2018, 1, 1), date(2018, 3, 1)]}
