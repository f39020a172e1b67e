"""Queries that replay the data directory's polls through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans.forecasting import Forecaster
from hazecast.queries.common import create_warehouse_with_features
from hazecast.sources.inputs import read_table, table_path
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming import day_state, features, hours, replay
from hazecast.streaming.polls import run_available_now, read_poll_stream

# The two input feeds of the recurring ingest job, mapped to the ID column that defines their arrival order.
_FEED_ID_COLUMNS = {"live_polls": "poll_id", "pollution_archive": "fetch_id"}


def _read_live_poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_poll_stream(spark, table_path(data_dir, "live_polls"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into an empty feature table and return it."""
    warehouse = Warehouse.scratch(spark)
    features.run_recurring_ingest(
        warehouse, *[table_path(data_dir, name) for name in _FEED_ID_COLUMNS]
    )
    return warehouse.features().read()


def stream_polls_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring ingest three times and return the feature table with each row's source poll and reading.

    Polls arrive oldest first and archive responses newest first. As a result, early polls are stored before their
    readings arrive, and readings already in use are replaced by late-arriving ones that were fetched earlier.
    """
    warehouse = Warehouse.scratch(spark)
    landing_paths = [warehouse.path(f"landing/{name}") for name in _FEED_ID_COLUMNS]
    poll_batches, archive_batches = (
        replay.split_into_batches(read_table(spark, data_dir, name), id_col, 3)
        for name, id_col in _FEED_ID_COLUMNS.items()
    )
    for batch_pair in zip(poll_batches, reversed(archive_batches)):
        for batch_df, landing_path in zip(batch_pair, landing_paths):
            replay.append_to_landing(batch_df, landing_path)
        features.run_recurring_ingest(warehouse, *landing_paths)
    return features.read_polled_hours(warehouse)


def stream_hourly_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the poll stream to one current reading per city and hour."""
    warehouse = Warehouse.scratch(spark)
    table = hours.open_readings_table(spark, warehouse.path("hourly_readings"))
    run_available_now(
        hours.write_hourly_readings(_read_live_poll_stream(spark, data_dir), table),
        warehouse.path("checkpoints/hourly_readings"),
    )
    return table.read()


def stream_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's hour-over-hour change using only the polls."""
    warehouse = Warehouse.scratch(spark)
    table = hours.open_changes_table(spark, warehouse.path("hourly_changes"))
    run_available_now(
        hours.write_hourly_changes(_read_live_poll_stream(spark, data_dir), table),
        warehouse.path("checkpoints/hourly_changes"),
    )
    return table.read().drop("poll_id")


def stateful_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-over-hour changes from streaming state keyed by city and day, without table lookups."""
    warehouse = Warehouse.scratch(spark)
    table = hours.open_changes_table(spark, warehouse.path("hourly_changes"))
    run_available_now(
        day_state.write_stateful_changes(
            _read_live_poll_stream(spark, data_dir), table
        ),
        warehouse.path("checkpoints/hourly_changes"),
    )
    return table.read().drop("poll_id")


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls into a copy of the feature table and return each polled city's forecast and alert."""
    warehouse = create_warehouse_with_features(spark, data_dir)
    forecaster = Forecaster(read_table(spark, data_dir, "model_versions"))
    forecasts_table = features.open_forecasts_table(
        spark, warehouse.path("live_forecasts")
    )
    previous_hour_index = features.update_previous_hours(
        warehouse, table_path(data_dir, "pollution_archive")
    )
    job = features.ingest_and_forecast(
        _read_live_poll_stream(spark, data_dir),
        previous_hour_index,
        warehouse.features(),
        warehouse.quarantine,
        forecaster,
        forecasts_table,
    )
    run_available_now(job, warehouse.path("checkpoints/live_forecasts"))
    return forecasts_table.read()
