"""Storage layout of the tables that the jobs read and write."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hazecast.schema import DEFAULT_HORIZON
from hazecast.sources.feature_store import CURRENT_VERSION, DEFAULT_PERIOD, FeatureTable
from hazecast.sources.folder import Folder
from hazecast.sources.registry import ModelRegistry
from hazecast.sources.scratch import create_scratch_folder
from hazecast.sources.series_table import BucketedSeriesTable
from hazecast.sources.tables import Quarantine, OverwriteTable
from hazecast.sources.training_set import TrainingSet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The standard layout of all stored tables under one root folder.

    ``period`` is the partition granularity used when creating a feature table.
    """

    spark: SparkSession
    root: str
    period: str = DEFAULT_PERIOD

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for testing a job on a bulk load. It lasts until the application exits."""
        root = create_scratch_folder(spark, "warehouse").path
        log.info("Scratch warehouse at %s", root)
        return cls(spark, root, "month")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def features(self, version: int = CURRENT_VERSION) -> FeatureTable:
        return FeatureTable(self.spark, self.path("features"), version, self.period)

    def table(self, name: str) -> OverwriteTable:
        return OverwriteTable(self.spark, self.path(name))

    def training_set(self, horizon: int = DEFAULT_HORIZON) -> TrainingSet:
        return TrainingSet(self.spark, self.path("training_sets"), horizon, self.period)

    @property
    def series(self) -> BucketedSeriesTable:
        return BucketedSeriesTable(self.spark, self.path("series"))

    @property
    def forecasters(self) -> Folder:
        return Folder(self.spark, self.path("models/forecasters"))

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path("registry"))

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.path("quarantine"))
