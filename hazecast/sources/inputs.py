"""Readers for the input tables in a data directory, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast import schema

SCHEMAS = {
    "hourly_features": schema.HOURLY_FEATURES_SCHEMA,
    "legacy_features": schema.LEGACY_FEATURES_SCHEMA,
    "feature_writes": schema.FEATURE_WRITES_SCHEMA,
    "live_polls": schema.LIVE_POLLS_SCHEMA,
    "backfill_requests": schema.BACKFILL_REQUESTS_SCHEMA,
    "pollution_archive": schema.ARCHIVE_SCHEMA,
    "weather_archive": schema.ARCHIVE_SCHEMA,
    "forecast_log": schema.FORECAST_LOG_SCHEMA,
    "model_versions": schema.MODEL_VERSIONS_SCHEMA,
}

_MAX_BROADCAST_IDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate archive responses by ``fetch_id``. Rows sharing an ID are identical, and only they need a shuffle."""
    duplicate_ids_df = (
        responses_df.groupBy("fetch_id").count().filter("count > 1").drop("count")
    )
    if (
        len(collected_ids := duplicate_ids_df.limit(_MAX_BROADCAST_IDS + 1).toArrow())
        <= _MAX_BROADCAST_IDS
    ):
        duplicate_ids_df = F.broadcast(
            responses_df.sparkSession.createDataFrame(collected_ids)
        )
    deduplicated_df = responses_df.join(
        duplicate_ids_df, "fetch_id", "left_semi"
    ).dropDuplicates(["fetch_id"])
    return responses_df.join(duplicate_ids_df, "fetch_id", "left_anti").unionByName(
        deduplicated_df
    )


def repartition_for_parsing(
    responses_df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition provider responses if their source table, ``source_df``, has too few input splits.

    JSON compresses so well that a file too small to split can still be slow to parse. A table with
    fewer splits than there are cores is therefore repartitioned first; a larger one is not shuffled.
    """
    parallelism = responses_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        responses_df if source_df is None else source_df
    ).rdd.getNumPartitions()
    return (
        responses_df.repartition(parallelism)
        if num_partitions < parallelism
        else responses_df
    )


def read_responses(
    spark: SparkSession, data_dir: str, name: str, distinct: bool = False
) -> DataFrame:
    """Read a table of provider responses, partitioned for parsing. ``distinct`` drops redelivered archive rows."""
    source_df = read_table(spark, data_dir, name)
    return repartition_for_parsing(
        deduplicate_responses(source_df) if distinct else source_df, source_df
    )
