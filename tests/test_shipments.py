"""Tests that order lines are shuffled once and aggregate identically with or without skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from parcelstar.operators import joins
from parcelstar.reports.queries import seller_scorecard
from tests.support import (
    assert_matches_reference_sql,
    order,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain()
        return re.sub(r"#\d+", "", capsys.readouterr().out)

    return explain


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan))


def line(
    order_id: str | None, seller_id: str | None, price: float | None, ship_by: str = ""
) -> dict:
    keys = {"order_id": order_id, "order_item_id": 1, "seller_id": seller_id}
    return keys | {"price": price, "shipping_limit_date": ship_by or None}


def test_scorecard_shuffles_and_sorts_each_join_side_once(spark, odd_dir, plan_of):
    plan = plan_of(seller_scorecard(spark, odd_dir))
    assert shuffle_keys(plan) == ["order_id", "order_id", "seller_id", "seller_id"]
    assert (plan.count("Sort ["), plan.count("HashAggregate")) == (4, 2)
    assert "Broadcast" not in plan


def test_skewed_order_lines_are_preaggregated_before_shuffle(spark, tmp_path, plan_of):
    skewed_lines = [line("o0", f"s{n % 3}", 0.01) for n in range(12_000)]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order(f"o{n}") for n in range(50)],
        raw_order_items=skewed_lines + [line(f"o{n}", "s1", 2.5) for n in range(50)],
        raw_sellers=[{"seller_id": f"s{n}"} for n in range(3)],
    )
    scorecard = seller_scorecard(spark, data_dir)
    assert "order_id, seller_id" in shuffle_keys(plan_of(scorecard))
    assert_matches_reference_sql(scorecard, "seller_scorecard", data_dir)


def test_only_hot_key_partition_is_flagged_as_skewed(spark):
    df = spark.range(100_000).selectExpr("if(id % 5 = 0, 'hot', string(id)) AS key")
    skewed_df = df.filter(joins.in_skewed_partition(df, "key"))
    assert skewed_df.filter("key = 'hot'").count() == 20_000
    assert skewed_df.count() < 35_000
    assert df.filter(joins.in_skewed_partition(df.limit(0), "key")).isEmpty()


@pytest.mark.parametrize("all_crowded", [False, True])
def test_null_and_duplicate_keys_aggregate_identically_with_and_without_skew(
    spark, tmp_path, monkeypatch, all_crowded
):
    if all_crowded:
        monkeypatch.setattr(joins, "CROWDING_FACTOR", 0)
        monkeypatch.setattr(joins, "MIN_CROWDED_ROWS", 0)
    carrier_handoff = {"order_delivered_carrier_date": "2018-10-03 00:00:00"}
    late_order = order("twice", order_estimated_delivery_date="2018-10-02 00:00:00")
    # The invalid shipping deadline (February 30) is synthetic test data.
    lines = [
        *[line("o1", "s1", 0.1, "2018-10-04 00:00:00")] * 2,
        line("o1", "s1", None, "2018-10-02 00:00:00"),
        line("o1", "s2", None, "2018-02-30 00:00:00"),
        line("twice", "s3", 5.0),
        *(
            line(*ids, 9.0)
            for ids in [("o1", None), (None, "s1"), ("o1", "s9"), ("o9", "s4")]
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            order("o1", **carrier_handoff),
            late_order,
            late_order,
            order(None),
        ],
        raw_order_items=lines,
        raw_sellers=[
            {"seller_id": seller_id} for seller_id in ("s1", "s2", "s3", "s4", None)
        ],
    )
    assert collect_sorted_rows(
        seller_scorecard(spark, data_dir).drop("seller_state")
    ) == [
        (None, 0, 0, 0, None, None),
        ("s1", 1, 0, 1, 4.0, 0.2),
        ("s2", 1, 0, 0, 4.0, None),
        ("s3", 2, 2, 0, 4.0, 10.0),
        ("s4", 0, 0, 0, None, None),
    ]
