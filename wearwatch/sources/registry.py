"""A model registry and an append-only run-metrics table on plain Parquet.

Layout under a root folder::

    <root>/models/<name>/version=<N>/   saved PipelineModel
    <root>/model_versions/             one row per registered version
    <root>/run_metrics/                one row per recorded parameter or metric

A model is written before its version row, so a listed version can always be loaded.
Version numbers are integers, one more than the highest registered for the name. A number is claimed
before the model is saved, so jobs that register at the same time get different versions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.sources.files import append_rows, claim_number, create_new, read_appended

VERSIONS_SCHEMA = ("model_name string, version string, registered_at timestamp, "
                   "run_id string, description string")
METRICS_SCHEMA = "run_id string, kind string, name string, value double"


class UnknownModelVersion(LookupError):
    """Raised when a requested model version is not registered."""


class ModelRegistry:
    """Registered model versions stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions_path(self) -> str:
        return f"{self.root}/model_versions"

    def model_path(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/version={version}"

    def listing(self) -> DataFrame:
        """All registered versions, as the model_versions table."""
        return read_appended(self.spark, self._versions_path(), VERSIONS_SCHEMA)

    def _claim(self, name: str, version: int | None) -> int:
        """The given version if it is free, or the next one."""
        claims = f"{self.root}/models/{name}/_claims"
        if version is None:
            top = (self.listing().where(F.col("model_name") == name)
                   .agg(F.max(F.col("version").cast("int")).alias("v")).first().v)
            return claim_number(self.spark, claims, [top or 0])
        if self.is_registered(name, version) or not create_new(self.spark, f"{claims}/{version}"):
            raise ValueError(f"model {name} already has version {version}")
        return version

    def register(self, model: PipelineModel, name: str, run_id: str | None = None,
                 description: str | None = None, version: int | None = None) -> int:
        """Save ``model`` as the next version of ``name`` (or as ``version`` when given and
        not yet taken); returns the version."""
        version = self._claim(name, version)
        model.write().save(self.model_path(name, version))
        row = self.spark.createDataFrame(
            [(name, str(version), dt.datetime.now(dt.timezone.utc), run_id or new_run_id(),
              description)], VERSIONS_SCHEMA)
        append_rows(row, self._versions_path())
        return version

    def is_registered(self, name: str, version: int) -> bool:
        return self.listing().where((F.col("model_name") == name)
                                    & (F.col("version").cast("int") == int(version))).count() > 0

    def load(self, name: str, version: int) -> PipelineModel:
        """Load a registered version; an unregistered one raises UnknownModelVersion."""
        if not self.is_registered(name, version):
            raise UnknownModelVersion(f"model {name} has no registered version {version}")
        return PipelineModel.load(self.model_path(name, version))


def new_run_id() -> str:
    """A 32-hex-character run identifier."""
    return uuid.uuid4().hex


class RunMetrics:
    """Append-only table of run parameters and metrics under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/run_metrics"

    def record(self, run_id: str, params: dict, metrics: dict) -> None:
        """Append one row per parameter (kind 'param') and metric (kind 'metric')."""
        rows = [(run_id, "param", k, float(v)) for k, v in params.items()]
        rows += [(run_id, "metric", k, float(v)) for k, v in metrics.items()]
        append_rows(self.spark.createDataFrame(rows, METRICS_SCHEMA), self.path)

    def table(self) -> DataFrame:
        return read_appended(self.spark, self.path, METRICS_SCHEMA)
