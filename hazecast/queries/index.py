"""Queries that compute the air quality index (AQI) from pollutant readings."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.health import category_columns
from hazecast.operators import scoring
from hazecast.queries.common import read_stored_features
from hazecast.schema import PRIMARY_KEY
from hazecast.sources import payloads
from hazecast.sources.inputs import read_responses

_READING_KEY = ("fetch_id", "entry_no")


def _read_valid_pollution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = read_responses(spark, data_dir, "pollution_archive", distinct=True)
    return payloads.filter_valid(payloads.pollution_history(responses_df))


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived concentrations to the units, range and precision of the AQI breakpoints."""
    return scoring.pollutant_scores(
        _read_valid_pollution_history(spark, data_dir),
        _READING_KEY,
        ("converted", "truncated"),
    )


def sub_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI sub-index for each pollutant in each archived reading."""
    scores_df = scoring.pollutant_scores(
        _read_valid_pollution_history(spark, data_dir), _READING_KEY, ("index",)
    )
    return scores_df.selectExpr(*_READING_KEY, "pollutant", "index AS sub_index")


def compute_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI, dominant pollutant and sub-indices for each archived reading."""
    aqi_df = scoring.with_aqi(_read_valid_pollution_history(spark, data_dir))
    return aqi_df.select(
        *_READING_KEY,
        *PRIMARY_KEY,
        "aqi",
        "dominant_pollutant",
        *scoring.SUB_INDEX_COLUMNS
    )


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived readings that are negative or above the AQI scale, per city and pollutant."""
    return scoring.out_of_range_readings(_read_valid_pollution_history(spark, data_dir))


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health category, alert severity and colour of each stored reading."""
    return (
        read_stored_features(spark, data_dir)
        .select(*PRIMARY_KEY, "aqi")
        .withColumns(category_columns())
    )


def averaged_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI over the official averaging periods alongside the hourly approximation."""
    return scoring.averaged_aqi(read_stored_features(spark, data_dir))
