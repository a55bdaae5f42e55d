"""Features, label encoding and the train/test split for the delivery model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, conv, md5, row_number, substring, when

from parcelstar.functions.columns import all_not_null
from parcelstar.operators.joins import materialize_for_join
from parcelstar.session import materialize
from parcelstar.sources.tables import store_tables
from parcelstar.warehouse.marts import Marts
from parcelstar.warehouse.orders import with_timeline
from parcelstar.warehouse.star import with_customer, with_product

TARGET = "actual_delivery_days"
NUMERIC_FEATURES = ("total_freight", "weight_g")
# Maps each categorical feature to its label-encoded column.
CATEGORICAL_FEATURES = {
    "customer_state": "state_code",
    "category_name": "category_code",
}
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
MODEL_INPUTS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES.values())

# Orders are hashed into buckets by id, and the first buckets form the training set.
NUM_BUCKETS = 100
TRAIN_BUCKETS = 80


def get_labelled_orders(marts: Marts) -> DataFrame:
    """Return delivered orders with known target, state and category. Numeric features may be null."""
    orders = with_customer(marts["fact_orders"], marts.customers(), "customer_state")
    return (
        with_product(orders, marts["dim_products"], "weight_g", "category_name")
        .select("order_id", TARGET, "is_late_delivery", *FEATURES)
        .dropna(subset=[TARGET, *CATEGORICAL_FEATURES])
    )


def get_orders_with_all_features(marts: Marts) -> DataFrame:
    """Return the labelled orders with no null features, which models are trained on."""
    return get_labelled_orders(marts).filter(all_not_null(NUMERIC_FEATURES))


def with_order_times(df: DataFrame, orders: DataFrame, *time_cols: str) -> DataFrame:
    """Add order timeline columns, which the fact table doesn't store."""
    return df.join(with_timeline(orders).select("order_id", *time_cols), "order_id")


def fit_label_codes(df: DataFrame) -> DataFrame:
    """Assign each `label` a zero-based `code` within its `feature`, in code point order."""
    labels = df.unpivot([], list(CATEGORICAL_FEATURES), "feature", "label").distinct()
    label_window = Window.partitionBy("feature").orderBy("label")
    return labels.withColumn("code", row_number().over(label_window) - 1)


def with_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `state_code` and `category_code`, which are null for labels missing from `codes`."""
    encoded = df
    for feature, code_column in CATEGORICAL_FEATURES.items():
        feature_codes = codes.filter(col("feature") == feature).select("label", "code")
        encoded = encoded.join(
            feature_codes.toDF(feature, code_column), feature, "left"
        )
    return encoded.select(*df.columns, *CATEGORICAL_FEATURES.values())


def bucket() -> Column:
    """Return an order's hash bucket. Only the id is hashed, so splits stay stable as data grows."""
    id_hash = conv(substring(md5("order_id"), 1, 8), 16, 10).cast("bigint")
    return (id_hash % NUM_BUCKETS).cast("int")


def is_train() -> Column:
    return bucket() < TRAIN_BUCKETS


def split_assignments(df: DataFrame) -> DataFrame:
    """Return each `order_id` with its `bucket` and `split` ('train' or 'test')."""
    split = when(is_train(), "train").otherwise("test")
    return df.select("order_id", bucket().alias("bucket"), split.alias("split"))


@dataclass(frozen=True)
class TrainingData:
    """Label-encoded orders with no null features, and the label codes, fitted before any split."""

    rows: DataFrame
    codes: DataFrame

    @classmethod
    def from_marts(cls, marts: Marts) -> TrainingData:
        return cls.from_rows(get_orders_with_all_features(marts))

    @classmethod
    def from_rows(cls, df: DataFrame) -> TrainingData:
        """Build from the output of `get_orders_with_all_features`. Extra columns are allowed."""
        df = materialize(df)
        codes = materialize_for_join(fit_label_codes(df))
        return cls(with_codes(df, codes), codes)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(is_train())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~is_train())

    def store(self, root: str | None) -> TrainingData:
        """Write the `training_features` and `label_codes` tables and return the reloaded data."""
        tables = store_tables(
            root, {"training_features": self.rows, "label_codes": self.codes}
        )
        return TrainingData(
            tables["training_features"].read(), tables["label_codes"].read()
        )
