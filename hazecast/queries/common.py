"""Shared helpers for the query modules."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import live
from hazecast.sources.inputs import read_responses, read_table
from hazecast.sources.scratch import materialize
from hazecast.sources.warehouse import Warehouse

_ZERO_TOLERANCE = 1e-9


def read_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_features")


def valid_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid polls in ``data_dir``, materialized so that they are parsed only once."""
    return materialize(
        live.valid_polls(
            live.check_polls(read_responses(spark, data_dir, "live_polls"))
        ),
        "polls",
    )


def create_warehouse_with_features(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the feature table in ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    features_df = read_stored_features(spark, data_dir)
    warehouse.features().create(
        features_df,
        in_place=2 * features_df.rdd.getNumPartitions()
        > spark.sparkContext.defaultParallelism,
    )
    return warehouse


def snap_to_zero(df: DataFrame) -> DataFrame:
    """Replace near-zero doubles with zero to remove floating-point error, such as the result of ``sin(pi)``."""
    select_exprs = [
        (
            f"IF(abs({name}) <= {_ZERO_TOLERANCE}D, 0D, {name}) AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*select_exprs)
