"""Queries for each ingestion stage, from raw provider responses to the feature table."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import backfill, live
from hazecast.plans import ingest
from hazecast.queries.common import (
    read_stored_features,
    valid_polls,
    create_warehouse_with_features,
)
from hazecast.sources import payloads
from hazecast.sources.feature_store import REPAIRED_VERSION
from hazecast.sources.inputs import read_responses, read_table
from hazecast.sources.scratch import create_scratch_folder
from hazecast.sources.warehouse import Warehouse


def _quarantine_invalid_rows(parsed_df: DataFrame, payload_type: str) -> DataFrame:
    spark = parsed_df.sparkSession
    return ingest.validate_payloads(
        parsed_df,
        payload_type,
        Warehouse.scratch(spark).quarantine,
        create_scratch_folder(spark, "parsed"),
    )


def _read_valid_archive_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pollution_df = payloads.pollution_history(
        read_responses(spark, data_dir, "pollution_archive")
    )
    weather_df = payloads.weather_history(
        read_responses(spark, data_dir, "weather_archive")
    )
    return payloads.filter_valid(pollution_df), payloads.filter_valid(weather_df)


def read_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each poll's weather response into typed columns."""
    polls_df = read_responses(spark, data_dir, "live_polls")
    return _quarantine_invalid_rows(
        payloads.parse_current_weather(polls_df), "current_weather"
    ).distinct()


def read_current_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight pollutant concentrations from each poll."""
    polls_df = read_responses(spark, data_dir, "live_polls")
    return _quarantine_invalid_rows(
        payloads.parse_current_pollution(polls_df), "current_pollution"
    ).distinct()


def read_pollution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pollution archive into one row per valid reading."""
    responses_df = read_responses(spark, data_dir, "pollution_archive", distinct=True)
    return _quarantine_invalid_rows(
        payloads.pollution_history(responses_df), "pollution_history"
    )


def read_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather archive into one row per valid hourly reading."""
    responses_df = read_responses(spark, data_dir, "weather_archive", distinct=True)
    return _quarantine_invalid_rows(
        payloads.weather_history(responses_df), "weather_history"
    )


def month_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each backfill request into the monthly chunks to fetch."""
    return backfill.month_ranges(read_table(spark, data_dir, "backfill_requests"))


def clean_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete weather row per request and hour, using the live feed's column names."""
    weather_df = payloads.weather_history(
        read_responses(spark, data_dir, "weather_archive")
    )
    return backfill.clean_weather_hours(payloads.filter_valid(weather_df))


def join_pollution_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request's pollution readings to the weather for the same hour."""
    return backfill.join_pollution_weather(
        *_read_valid_archive_readings(spark, data_dir)
    )


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each monthly chunk and which chunks an interrupted backfill still needs."""
    requests_df = read_table(spark, data_dir, "backfill_requests")
    return backfill.backfill_progress(
        requests_df, *_read_valid_archive_readings(spark, data_dir)
    )


def backfill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill job on a copy of the feature table and return the rows written."""
    warehouse = create_warehouse_with_features(spark, data_dir)
    requests_df = read_table(spark, data_dir, "backfill_requests")
    archive_dfs = [
        read_responses(spark, data_dir, name)
        for name in ("pollution_archive", "weather_archive")
    ]
    return ingest.run_backfill(
        requests_df, *archive_dfs, warehouse.features(), warehouse.quarantine
    )


def live_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row, including its AQI, per valid poll."""
    polls_df = read_responses(spark, data_dir, "live_polls")
    valid_df = ingest.validate_polls(
        polls_df,
        Warehouse.scratch(spark).quarantine,
        create_scratch_folder(spark, "parsed"),
    )
    return live.score_polls(valid_df.distinct()).drop("polled_at")


def rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that the hourly job would quarantine, with their rejection reasons."""
    rejected_df = live.rejected_polls(
        live.check_polls(read_responses(spark, data_dir, "live_polls"))
    )
    return rejected_df.select("poll_id", "city_name", "polled_at", "problem").distinct()


def previous_hour_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the previous hour's AQI in the archive for each polled city-hour."""
    valid_df = valid_polls(spark, data_dir)
    archive_df = read_responses(spark, data_dir, "pollution_archive")
    return live.previous_hour_aqi(valid_df, ingest.previous_hours(archive_df, valid_df))


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly ingest job on a copy of the feature table and return the rows written."""
    warehouse = create_warehouse_with_features(spark, data_dir)
    input_dfs = [
        read_responses(spark, data_dir, name)
        for name in ("live_polls", "pollution_archive")
    ]
    return ingest.run_hourly_ingest(
        *input_dfs, warehouse.features(), warehouse.quarantine
    )


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending writes that conform to the feature table schema, cast to its column types."""
    pending_df = read_table(spark, data_dir, "feature_writes")
    return ingest.validate_writes(
        pending_df, Warehouse.scratch(spark).quarantine
    ).distinct()


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending writes into a copy of the feature table and return the full updated table."""
    warehouse = create_warehouse_with_features(spark, data_dir)
    ingest.run_pending_writes(
        read_table(spark, data_dir, "feature_writes"),
        warehouse.features(),
        warehouse.quarantine,
    )
    return warehouse.features().read()


def feature_table_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy feature table to version 2 and return the stored result."""
    return ingest.run_upgrade(
        read_table(spark, data_dir, "legacy_features"),
        Warehouse.scratch(spark).features(2),
    )


def repair_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align feature rows to the hour, deduplicate them, write them as a new table version and return the result."""
    return ingest.run_repair(
        read_stored_features(spark, data_dir),
        Warehouse.scratch(spark).features(REPAIRED_VERSION),
    )
