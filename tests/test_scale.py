"""Tests for physical plan properties that matter only at scale."""

from __future__ import annotations

import re
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from parcelstar.changes.queries import merge_fact_orders
from parcelstar.ml.features import get_orders_with_all_features
from parcelstar.operators.joins import materialize_for_join
from parcelstar.reports.queries import shipping_lanes
from parcelstar.warehouse.marts import open_marts
from tests.support import Feed, order, settings, update

# Disable auto-broadcast and lower AQE thresholds so Spark plans test data as it would terabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_hot_customer_product_and_seller_keys_trigger_skew_joins(
    spark, tmp_path, plan_of
):
    key_by_order = {uuid4().hex: "hot" if i % 3 == 0 else str(i) for i in range(6_000)}
    join_keys = set(key_by_order.values())
    base_item = {"order_item_id": 1, "price": 9.0}
    other_tables = {
        "raw_order_items": [
            base_item
            | {
                "order_id": order_id,
                "product_id": key,
                "seller_id": key,
                "freight_value": i / 100,
            }
            for i, (order_id, key) in enumerate(key_by_order.items())
        ],
        "raw_customers": [
            {"customer_id": key, "customer_state": "SP"} for key in join_keys
        ],
        "raw_products": [
            {"product_id": key, "product_weight_g": 5.0} for key in join_keys
        ],
        "raw_sellers": [{"seller_id": key, "seller_state": "RJ"} for key in join_keys],
        "raw_geolocations": [],
        "raw_category_translation": [],
    }
    feed = Feed(tmp_path, "raw_orders", other_tables)
    for start in range(4):
        feed.send(
            order(order_id, customer_id=key_by_order[order_id])
            for order_id in list(key_by_order)[start::4]
        )
    data_dir = feed.data_dir
    with settings(spark, LARGE_DATA_SETTINGS):
        features_df = get_orders_with_all_features(open_marts(spark, data_dir))
        lanes_df = shipping_lanes(spark, data_dir)
        assert (len(features_df.collect()), len(lanes_df.collect())) == (6_000, 1)
        for df in (features_df, lanes_df):
            assert (
                len(re.findall(r"^\(\d+\) SortMergeJoin\(skew=true", plan_of(df), re.M))
                >= 2
            )


def test_skewed_join_key_is_split_across_partitions(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = skewed_df.join(
            materialize_for_join(skewed_df.groupBy("key").count()), "key"
        )
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id()).toPandas().task
        )
    assert len(partition_ids) == 90_000
    assert partition_ids.value_counts(normalize=True).max() < 0.2
