"""Queries for data profiling and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import correlation, distribution, live, quality
from hazecast.operators.features import training_frame
from hazecast.operators.splits import purged_split
from hazecast.plans.ingest import previous_hours
from hazecast.plans.reports import run_profile
from hazecast.queries.common import read_stored_features, valid_polls, snap_to_zero
from hazecast.schema import PRIMARY_KEY
from hazecast.sources import payloads
from hazecast.sources.inputs import read_responses
from hazecast.sources.scratch import materialize
from hazecast.sources.warehouse import Warehouse


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return its per-city summary."""
    return run_profile(
        read_stored_features(spark, data_dir), Warehouse.scratch(spark).path("reports")
    )["summary"]


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per city and column."""
    return quality.null_counts(read_stored_features(spark, data_dir))


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each city's AQI."""
    return distribution.describe_series(read_stored_features(spark, data_dir))


def aqi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each city's AQI with 30 equal-width bins."""
    return distribution.aqi_histogram(read_stored_features(spark, data_dir))


def dominant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pollutant was the dominant pollutant in each city."""
    return distribution.dominant_pollutant_counts(read_stored_features(spark, data_dir))


def hourly_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI box plot statistics per city and hour of the day."""
    return distribution.hourly_boxplot(read_stored_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations between weather, pollutants and AQI for each city."""
    return snap_to_zero(
        correlation.correlation_matrix(read_stored_features(spark, data_dir))
    )


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measurement columns by their correlation with AQI across all cities."""
    return correlation.correlation_ranking(read_stored_features(spark, data_dir))


def regime_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year shift in each city's AQI."""
    return distribution.regime_shift(read_stored_features(spark, data_dir))


def split_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's AQI distribution between the train and test splits."""
    return distribution.split_shift(
        purged_split(training_frame(read_stored_features(spark, data_dir)))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly quartiles for each measurement column."""
    return distribution.approx_yearly_quantiles(read_stored_features(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of cities and city-hours per month."""
    return quality.approx_coverage(read_stored_features(spark, data_dir))


def alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hour-aligned and unaligned rows, and how many of them receive a label."""
    return quality.alignment_audit(read_stored_features(spark, data_dir))


def stuck_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more hours in which a city's AQI stayed constant."""
    return quality.stuck_stretches(read_stored_features(spark, data_dir))


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate timestamps in the pollution archive and how many of them have conflicting values."""
    responses_df = read_responses(spark, data_dir, "pollution_archive", distinct=True)
    return quality.duplicate_timestamps(
        payloads.filter_valid(payloads.pollution_history(responses_df))
    )


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing each stored feature with the same feature built from live polls."""
    valid_df = valid_polls(spark, data_dir)
    live_features_df = live.hourly_rows(
        valid_df,
        previous_hours(read_responses(spark, data_dir, "pollution_archive"), valid_df),
    )
    return quality.feature_skew(read_stored_features(spark, data_dir), live_features_df)


def ingest_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's rejected polls and the hours missing from the feature table."""
    checked_df = live.check_polls(read_responses(spark, data_dir, "live_polls"))
    poll_status_df = materialize(
        checked_df.select("poll_id", *PRIMARY_KEY, "problem"), "polls"
    )
    return quality.ingest_freshness(
        poll_status_df, read_stored_features(spark, data_dir)
    )
