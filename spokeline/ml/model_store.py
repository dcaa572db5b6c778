"""Model registry that stores duration model versions and tracks the current one."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from spokeline import schemas
from spokeline.ml.duration import DurationModel, ScaledForest
from spokeline.ml.node_forest import NodeForest
from spokeline.sources.files import FileSystem

_VERSIONS = "versions/"


class ModelStore:
    """A directory of model versions with a sequentially numbered log of promotion decisions.

    The store is append-only, so a scoring job can start while a model is being saved.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark)
        self._decisions = f"{folder}/decisions"

    def save(self, model: ScaledForest) -> str:
        """Save a model as a new version without promoting it, and return its path."""
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{_VERSIONS}{version}"
        model.pipeline.write().session(self.spark).save(path)
        return path

    def decide(self, current: str, **metadata: Any) -> None:
        """Record the model at path ``current`` as the current model, with supporting metadata."""
        sequence_number = len(self._files.list(self._decisions)) + 1
        # Use relative paths for versions inside the store so that it can be moved or copied.
        if current.startswith(f"{self.folder}/{_VERSIONS}"):
            current = current.removeprefix(f"{self.folder}/")
        record = json.dumps({"current": current, **metadata}, indent=2)
        self._files.write_text(f"{self._decisions}/{sequence_number:06d}.json", record)

    def last_decision(self) -> dict[str, Any] | None:
        """Return the latest decision record, or None if the log is empty."""
        records = self._files.list(self._decisions)
        if not records:
            return None
        decision = json.loads(
            self._files.read_text(f"{self._decisions}/{records[-1].name}")
        )
        if decision["current"].startswith(_VERSIONS):
            decision["current"] = f"{self.folder}/{decision['current']}"
        return decision


def resolve_model(spark: SparkSession, path: str) -> str:
    """Resolve a store path to its current model's path; return any other path unchanged."""
    decision = ModelStore(spark, path).last_decision()
    return decision["current"] if decision else path


def load_model(spark: SparkSession, path: str) -> DurationModel:
    """Load a store's current model, a saved Spark ML pipeline, or a Parquet table of tree nodes."""
    path = resolve_model(spark, path)
    fs = FileSystem(spark)
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no saved model at {path}")
    if fs.exists(f"{path}/metadata"):
        return ScaledForest(PipelineModel.read().session(spark).load(path))
    return NodeForest(spark.read.schema(schemas.DURATION_MODEL).parquet(path))
