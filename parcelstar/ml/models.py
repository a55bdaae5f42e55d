"""Fitted models with their label codes, and a versioned model store."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from parcelstar.functions.columns import all_not_null
from parcelstar.ml.features import CATEGORICAL_FEATURES, MODEL_INPUTS, with_codes
from parcelstar.session import new_scratch_path
from parcelstar.sources.files import Folder, CommitLog
from parcelstar.sources.tables import Table


class MissingModelError(LookupError):
    """Raised when a required model has not been published."""


def with_prediction(
    df: DataFrame, pipeline: PipelineModel, output_col: str
) -> DataFrame:
    """Add a prediction column to label-encoded rows. It is null if any model input is null."""
    prediction = when(all_not_null(MODEL_INPUTS), col("prediction"))
    return pipeline.transform(df).select(*df.columns, prediction.alias(output_col))


@dataclass(frozen=True)
class Model:
    """A fitted pipeline and the label codes that it was trained with.

    The two must stay together: codes refitted on other data can shift, and the model would then
    silently predict for the wrong state or category. `notes` holds metadata such as error metrics.
    """

    name: str
    pipeline: PipelineModel
    codes: DataFrame
    notes: dict[str, Any] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str = "predicted_days") -> DataFrame:
        """Add a prediction column, null for rows with a missing feature or an unseen label."""
        unencoded = df.drop(*CATEGORICAL_FEATURES.values())
        predictions = with_prediction(
            with_codes(unencoded, self.codes), self.pipeline, output_col
        )
        return predictions.drop(*CATEGORICAL_FEATURES.values())


class ModelStore:
    """A registry of saved model versions, one of which is live.

    Versions are immutable and fully written before being referenced. An interrupted job therefore
    leaves the previous model live for scoring, and any version can be promoted again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/versions")
        self._promotions = CommitLog(spark, f"{self.root}/_promotions")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> ModelStore:
        """Open the store at `root` or, if unset, an empty one in the session's scratch folder."""
        return cls(spark, root or new_scratch_path(spark, "models"))

    def section(self, name: str) -> ModelStore:
        """Return a nested store for a different prediction task, with its own live version."""
        return ModelStore(self.spark, f"{self.root}/{name}")

    def save(self, model: Model) -> str:
        """Save a model as a new version without promoting it, and return the version id."""
        version = f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:8]}"
        folder = f"{self._versions.path}/{version}"
        model.pipeline.save(f"{folder}/stages")
        Table(self.spark, f"{folder}/label_codes").replace(model.codes)
        metadata = json.dumps({"name": model.name, "notes": model.notes})
        self._versions.create_text(f"{version}.json", metadata)
        return version

    def promote(self, version: str) -> None:
        """Make a saved version the live one."""
        if version not in self.versions():
            raise MissingModelError(f"{self.root} has no complete version {version}")
        self._promotions.append({"version": version})

    def publish(self, model: Model) -> str:
        """Save a model and make it live."""
        version = self.save(model)
        self.promote(version)
        return version

    def versions(self) -> list[str]:
        """List the fully saved versions, oldest first."""
        return [name.removesuffix(".json") for name in self._versions.names("*.json")]

    def has_live_model(self) -> bool:
        return self._promotions.latest()[0] > 0

    def live_version(self) -> str:
        _, promotion = self._promotions.latest()
        if not promotion:
            raise MissingModelError(
                f"No model has been published in {self.root}; train one first"
            )
        return promotion["version"]

    def load(self, version: str | None = None) -> Model:
        """Load a saved version, defaulting to the live one."""
        version = version or self.live_version()
        folder = f"{self._versions.path}/{version}"
        return Model(
            pipeline=PipelineModel.load(f"{folder}/stages"),
            codes=Table(self.spark, f"{folder}/label_codes").read(),
            **json.loads(self._versions.read_text(f"{version}.json")),
        )
