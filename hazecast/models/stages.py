"""Spark ML pipeline that bundles a forecaster with its feature stages and needs only stored feature rows as input.

A model saved on its own depends on whichever feature code runs at inference time, which risks training/serving skew.
Here the parameters of every stage are saved with the forest, and ``PipelineModel.load`` restores all of them.
"""

from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.models.serving import Forests
from hazecast.operators.features import FEATURES, INFLUENCE_HOURS, with_clock_features
from hazecast.operators.grid import FILL_LIMIT_HOURS, fill_gaps
from hazecast.operators.history import LAG_HOURS, ROLLING_HOURS, with_history
from hazecast.schema import READING_COLUMNS, TREE_NODE_SCHEMA


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _ConfigurableStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base transformer whose parameters are passed as keyword arguments and persisted with the stage."""

    def __init__(self, **settings):
        super().__init__()
        self._set(**settings)

    def settings(self) -> dict:
        return {param.name: value for param, value in self.extractParamMap().items()}


class FillGaps(_ConfigurableStage):
    """Resamples stored rows to an hourly grid and fills gaps. ``current_aqi`` keeps the original, unfilled AQI."""

    columns = _make_param("columns", "the columns to fill")
    limit = _make_param("limit", "the hours that are filled after a value")
    longest_gap = _make_param(
        "longest_gap", "the most rows that a run of unobserved hours gets"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        return fill_gaps(
            df.withColumn("current_aqi", F.col("aqi")),
            unfilled=["current_aqi"],
            **self.settings(),
        )


class AddHistory(_ConfigurableStage):
    """Adds AQI lag features and rolling window statistics."""

    lags = _make_param("lags", "the hours to look back")
    windows = _make_param("windows", "the lengths of the trailing windows in hours")

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_history(df, **self.settings())


class AddClock(_ConfigurableStage):
    """Adds hour-of-day and day-of-week features."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_clock_features(df)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.nodes.write.parquet(f"{path}/nodes")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> "ApplyForest":
        return (
            super()
            .load(path)
            .with_nodes(
                self.sparkSession.read.schema(TREE_NODE_SCHEMA).parquet(f"{path}/nodes")
            )
        )


class ApplyForest(_ConfigurableStage):
    """Issues one forecast per hour with a stored AQI, falling back to that AQI if a feature or the forest is missing."""

    horizon = _make_param("horizon", "the hours ahead that the forest predicts")
    version = _make_param("version", "the forest's version in the registry")
    features = _make_param("features", "the columns that a forecast needs")

    nodes: DataFrame

    def with_nodes(self, nodes: DataFrame) -> Self:
        self.nodes = nodes.select(*TREE_NODE_SCHEMA.names)
        return self

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        horizon, version, features = map(
            self.getOrDefault, ("horizon", "version", "features")
        )
        is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in features))
        observed_df = df.dropna(subset="current_aqi")
        observed_df = observed_df.withColumns(
            {"horizon_hours": F.lit(horizon), "is_complete": is_complete}
        )
        forest = Forests(
            self.nodes.withColumn("horizon_hours", F.lit(horizon)), features=features
        )
        is_fallback = F.expr("NOT is_complete OR predicted_aqi IS NULL")
        return forest.predict(
            observed_df, ["city_name", "timestamp", "current_aqi", "is_complete"]
        ).select(
            "city_name",
            F.col("timestamp").alias("issued_at"),
            F.lit(horizon).alias("horizon_hours"),
            clock.add_hours("timestamp", horizon).alias("target_at"),
            "current_aqi",
            F.when(is_fallback, F.col("current_aqi"))
            .otherwise(F.col("predicted_aqi"))
            .alias("predicted_aqi"),
            F.when(~is_fallback, F.lit(version).cast("long")).alias("model_version"),
            is_fallback.alias("is_fallback"),
        )


def build_forecaster(
    nodes: DataFrame, horizon: int, version: int | None
) -> PipelineModel:
    """Build a pipeline that runs the feature stages used in training and then applies the forest."""
    return PipelineModel(
        [
            FillGaps(
                columns=list(READING_COLUMNS),
                limit=FILL_LIMIT_HOURS,
                longest_gap=INFLUENCE_HOURS,
            ),
            AddHistory(lags=list(LAG_HOURS), windows=list(ROLLING_HOURS)),
            AddClock(),
            ApplyForest(
                horizon=horizon, version=version, features=list(FEATURES)
            ).with_nodes(nodes),
        ]
    )


def get_feature_signature(model: PipelineModel) -> str:
    """Return a signature string that is identical for forecasters that compute the same features."""
    return repr(
        [
            (type(stage).__name__, sorted(stage.settings().items()))
            for stage in model.stages[:-1]
        ]
    )
