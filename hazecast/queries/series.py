"""Queries that read the feature table as time series and turn it into training data."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import clock
from hazecast.operators import features, grid, history, lookup, ordering, splits
from hazecast.operators.features import FEATURES, LEVEL
from hazecast.plans import refresh, training
from hazecast.queries.common import (
    read_stored_features,
    create_warehouse_with_features,
    snap_to_zero,
)
from hazecast.schema import PRIMARY_KEY, READING_COLUMNS
from hazecast.sources.inputs import read_table
from hazecast.sources.training_set import TRAINING_SET_SCHEMA
from hazecast.sources.warehouse import Warehouse


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each poll, look up its city's stored AQI for the hour before the poll arrived."""
    lookup_at = clock.add_hours(clock.floor_to_hour("polled_at"), -1).alias("lookup_at")
    probes_df = (
        read_table(spark, data_dir, "live_polls")
        .select("poll_id", "city_name", lookup_at)
        .distinct()
    )
    features_df = lookup.prune_to_probe_days(
        read_stored_features(spark, data_dir).filter(clock.is_on_hour()),
        probes_df,
        "lookup_at",
    )
    return lookup.point_lookup(probes_df, features_df, "lookup_at")


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored row for each city."""
    return lookup.get_latest_rows(read_stored_features(spark, data_dir))


def series_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each city's readings in chronological order."""
    return ordering.series_timeline(read_stored_features(spark, data_dir))


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row with the AQI observed exactly 24, 48 and 72 hours later."""
    return ordering.horizon_targets(read_stored_features(spark, data_dir))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's AQI on a regular hourly grid."""
    return grid.hourly_grid(read_stored_features(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours missing from each city's time series."""
    return grid.find_missing_hours(read_stored_features(spark, data_dir))


def interpolate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly grid with the first six hours of each gap imputed in all measurement columns."""
    return snap_to_zero(
        grid.fill_gaps(read_stored_features(spark, data_dir)).select(
            *PRIMARY_KEY, *READING_COLUMNS, "is_imputed"
        )
    )


def continuous_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's AQI series with all gaps filled."""
    return grid.continuous_series(read_stored_features(spark, data_dir)).drop("slot")


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI lag features and rolling means and standard deviations."""
    filled_df = grid.fill_gaps(read_stored_features(spark, data_dir), ["aqi"])
    return snap_to_zero(
        history.with_history(filled_df).select(*PRIMARY_KEY, *features.HISTORY_FEATURES)
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: 33 features, labeled with the AQI 72 hours later."""
    output = Warehouse.scratch(spark).table("training_frame")
    return snap_to_zero(
        training.run_training_frame(read_stored_features(spark, data_dir), output)
    )


def bucketed_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set without a shuffle, from a copy of the feature table bucketed by city."""
    bucketed_df = Warehouse.scratch(spark).series.write(
        read_stored_features(spark, data_dir)
    )
    return snap_to_zero(
        features.training_frame(bucketed_df).select(*TRAINING_SET_SCHEMA.names)
    )


def refresh_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job on the pending writes and return the stored training set with each row's change type."""
    warehouse = create_warehouse_with_features(spark, data_dir)
    pending_df = read_table(spark, data_dir, "feature_writes")
    changes = refresh.run_refresh(
        pending_df, warehouse.features(), warehouse.training_set(), warehouse.quarantine
    )
    return snap_to_zero(
        refresh.with_change_types(warehouse.training_set().read(), changes)
    )


def future_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with the weather at their target hour, as a proxy for a weather forecast."""
    training_df = features.training_frame(
        read_stored_features(spark, data_dir), future_weather=True
    )
    return training_df.select(*PRIMARY_KEY, "aqi", LEVEL, *features.FUTURE_WEATHER)


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows as train, purged or test, splitting each city independently."""
    return training.assign_city_splits(read_stored_features(spark, data_dir))


def pooled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows as train, purged or test, using one cutoff time for all cities."""
    return training.assign_pooled_split(read_stored_features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 33 features using statistics from the pooled train split."""
    split_df = training.assign_pooled_split(
        read_stored_features(spark, data_dir), keep=FEATURES
    )
    return snap_to_zero(
        splits.standardize(split_df, FEATURES).select(*PRIMARY_KEY, "split", *FEATURES)
    )
