"""The model registry: a Parquet table with one row per model name and version.

Each row holds a model's trees and metrics, and publishing appends that single row. A version therefore
cannot exist without its model, and earlier versions are never rewritten. Assumes a single writer at a time.
Other model types are saved as Spark ML pipelines in the registry folder before the row that references them is written.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hazecast.operators.dedupe import keep_last
from hazecast.schema import MODEL_VERSIONS_SCHEMA, TREE_NODE_SCHEMA
from hazecast.sources.folder import Folder
from hazecast.sources.tables import create_empty_df

FOREST_NAME_FORMAT = "aqi_random_forest_%sh"
METRIC_COLUMNS = ("rmse", "mae", "r2")
ROW_COUNT_COLUMNS = ("n_train", "n_purged", "n_test", "n_refit")
# Fields that an AQI change model needs in addition to its trees; see ``hazecast.models.changes``.
_CHANGE_MODEL_FIELDS = [
    StructField("kind", StringType()),
    StructField("coefficients", ArrayType(DoubleType())),
    *[
        StructField(name, DoubleType())
        for name in ("intercept", "blend_weight", "rmse_persistence")
    ],
]
REGISTRY_SCHEMA = StructType(
    [
        *MODEL_VERSIONS_SCHEMA,
        *[StructField(name, LongType()) for name in ROW_COUNT_COLUMNS],
        *_CHANGE_MODEL_FIELDS,
    ]
)
REGISTRY_SCHEMA = REGISTRY_SCHEMA.add("artifact", StringType())


def get_forest_name(horizon: int) -> str:
    """Return the model name under which the random forest for ``horizon`` is served."""
    return FOREST_NAME_FORMAT % horizon


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def entries(self) -> DataFrame:
        if not self.folder.exists():
            return create_empty_df(self.spark, REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.folder.path)

    def add(self, entries_df: DataFrame) -> None:
        """Append entries that are already versioned, such as those from another registry."""
        entries_df.to(REGISTRY_SCHEMA).write.mode("append").parquet(self.folder.path)

    def publish(
        self,
        name: str,
        nodes_df: DataFrame,
        features: Sequence[str],
        metadata: Mapping[str, object],
    ) -> int:
        """Register a model under the next version of ``name`` and return that version.

        Args:
            nodes_df: The model's node table. Its size is bounded by the number and depth of the trees.
            metadata: Values for the other registry columns, such as horizon, metrics and description.
        """
        max_id_and_version = (
            self.entries()
            .agg(
                F.max("model_id"),
                F.max(F.when(F.col("name") == name, F.col("version"))),
            )
            .first()
        )
        model_id, version = (
            (current_max or 0) + 1 for current_max in max_id_and_version
        )
        values = {
            "model_id": model_id,
            "name": name,
            "version": version,
            "features": list(features),
            **metadata,
        }
        entry_df = nodes_df.agg(
            F.array_sort(F.collect_list(F.struct(*TREE_NODE_SCHEMA.names))).alias(
                "nodes"
            )
        )
        columns = {
            column: F.lit(value).cast(REGISTRY_SCHEMA[column].dataType)
            for column, value in values.items()
        }
        self.add(
            entry_df.withColumns({**columns, "registered_at": F.current_timestamp()})
        )
        return version

    def publish_transformer(
        self,
        name: str,
        model: Transformer,
        features: Sequence[str],
        metadata: Mapping[str, object],
    ) -> int:
        """Like ``publish``, but for any persistable Spark ML transformer."""
        # The leading underscore makes Spark skip this directory when reading the registry table.
        artifact_path = f"_artifacts/{uuid.uuid4().hex}"
        pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
        pipeline.save((self.folder / artifact_path).path)
        return self.publish(
            name,
            create_empty_df(self.spark, TREE_NODE_SCHEMA),
            features,
            {**metadata, "artifact": artifact_path},
        )

    def load_transformer(self, name: str, version: int | None = None) -> PipelineModel:
        """Load a model saved by ``publish_transformer``, defaulting to its latest version."""
        entries_df = (
            self.entries().filter(F.col("name") == name).dropna(subset="artifact")
        )
        if version is not None:
            entries_df = entries_df.filter(F.col("version") == version)
        [artifact_path] = entries_df.agg(F.max_by("artifact", "version")).first()
        if artifact_path is None:
            raise LookupError(
                f"The registry has no such version of a transformer named {name!r}"
            )
        return PipelineModel.load((self.folder / artifact_path).path)


def get_latest_versions(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry for each model name, with that name's entry count as ``n_versions``."""
    counted_df = entries_df.withColumn(
        "n_versions", F.count("*").over(Window.partitionBy("name"))
    )
    return keep_last(counted_df, ["name"], ["version"])


def stale_retrains(entries_df: DataFrame) -> DataFrame:
    """Flag versions whose metrics equal the previous version's, which indicates training on no new data."""
    version_window = "OVER (PARTITION BY name ORDER BY version)"
    metrics_unchanged = " AND ".join(
        f"nanvl({metric}, NULL) = lag({metric}) {version_window}"
        for metric in METRIC_COLUMNS
    )
    flagged_df = entries_df.selectExpr(
        "name",
        "version",
        f"lag(version) {version_window} AS previous_version",
        f"coalesce({metrics_unchanged}, false) AS is_stale",
        f"count(*) {version_window} AS position",
    )
    stale_streak = F.expr(
        f"position - max(IF(is_stale, NULL, position)) {version_window}"
    )
    return flagged_df.withColumn("stale_streak", stale_streak).drop("position")


def get_entries_by_horizon(
    entries_df: DataFrame, name_format: str, horizons: Sequence[int]
) -> DataFrame:
    """Return the entries named ``name_format % horizon``, with ``horizon_hours`` derived from the name."""
    horizon = F.coalesce(
        *[F.when(F.col("name") == name_format % hours, hours) for hours in horizons]
    )
    return entries_df.withColumn("horizon_hours", horizon).filter(
        "horizon_hours IS NOT NULL"
    )


def get_latest_entries(
    entries_df: DataFrame, name_format: str, horizons: Sequence[int]
) -> tuple[dict[int, int], DataFrame]:
    """Return the latest model version for each horizon and the corresponding registry entries."""
    matching_df = get_entries_by_horizon(entries_df, name_format, horizons)
    versions = dict(matching_df.groupBy("horizon_hours").max("version").collect())
    predicates = [
        f"horizon_hours = {horizon} AND version = {version}"
        for horizon, version in versions.items()
    ]
    return versions, matching_df.filter(" OR ".join(predicates) or "false")


def get_served_forests(
    entries_df: DataFrame, horizons: Sequence[int]
) -> tuple[dict[int, int], DataFrame]:
    """Return the latest forest version for each horizon and those forests' nodes, tagged with ``horizon_hours``."""
    versions, latest_df = get_latest_entries(entries_df, FOREST_NAME_FORMAT, horizons)
    return versions, latest_df.selectExpr("horizon_hours", "inline(nodes)")
