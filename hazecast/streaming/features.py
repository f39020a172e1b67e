"""Streaming jobs that update the feature table and its downstream forecasts as polls arrive."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hazecast.functions import clock
from hazecast.operators import live
from hazecast.operators.alerts import with_alert_flag
from hazecast.operators.backfill import ARRIVAL
from hazecast.operators.dedupe import keep_first
from hazecast.operators.features import INFLUENCE_HOURS
from hazecast.parallel import run_concurrently
from hazecast.plans.forecasting import Forecaster
from hazecast.plans.ingest import validate_polls, validate_readings
from hazecast.schema import ARCHIVE_SCHEMA, PRIMARY_KEY, SERIES_KEY
from hazecast.sources.feature_store import (
    DEFAULT_PERIOD,
    FeatureTable,
    format_period,
    get_partition_period,
)
from hazecast.sources.inputs import repartition_for_parsing
from hazecast.sources.scratch import staged, temporary_folder
from hazecast.sources.tables import KeyedTable, Quarantine
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.polls import (
    run_available_now,
    foreach_valid_poll_batch,
    read_file_stream,
    read_poll_stream,
)

_PREVIOUS_HOURS_SCHEMA = "city_name string, timestamp timestamp, fetch_id bigint, entry_no int, previous_aqi bigint"
_FORECASTS_SCHEMA = """city_name string, issued_at timestamp, horizon_hours int, aqi bigint, category string, severity string,
                color string, model_version bigint, is_fallback boolean, is_alert boolean"""
_NUM_FORECAST_PARTITIONS = 8


def open_previous_hours_table(
    spark: SparkSession, path: str, period: str = DEFAULT_PERIOD
) -> KeyedTable:
    partition_col = format_period(period=get_partition_period(spark, path) or period)
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(_PREVIOUS_HOURS_SCHEMA),
        PRIMARY_KEY,
        partition_col,
    )


def open_forecasts_table(spark: SparkSession, path: str) -> KeyedTable:
    partition_col = F.pmod(F.xxhash64(*SERIES_KEY), _NUM_FORECAST_PARTITIONS)
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(_FORECASTS_SCHEMA),
        [*SERIES_KEY, "horizon_hours"],
        partition_col,
    )


def get_warehouse_previous_hours(warehouse: Warehouse) -> KeyedTable:
    return open_previous_hours_table(
        warehouse.spark, warehouse.path("previous_hours"), warehouse.period
    )


def _merge_archive_readings(
    readings: DataFrame, previous_hours: KeyedTable, feature_table: FeatureTable
) -> None:
    """Upsert archive readings into ``previous_hours`` and correct the polled rows that were stored before they arrived."""
    upserted_df = previous_hours.upsert(
        live.previous_hour_index(readings),
        lambda df: keep_first(df, PRIMARY_KEY, ARRIVAL),
    )
    if feature_table.has_rows():
        with staged(
            live.corrected_rows(
                feature_table.read_periods_of(upserted_df), upserted_df
            ),
            "corrections",
        ) as corrected_df:
            if not corrected_df.isEmpty():
                feature_table.upsert_polled(corrected_df)


def _upsert_valid_polls(
    valid_df: DataFrame, previous_hours: KeyedTable, feature_table: FeatureTable
) -> DataFrame:
    return feature_table.upsert_polled(
        live.hourly_rows(valid_df, previous_hours.read_parts_of(valid_df))
    )


def index_archive(
    responses: DataFrame,
    previous_hours: KeyedTable,
    feature_table: FeatureTable,
    quarantine: Quarantine,
) -> DataStreamWriter:
    """Update ``previous_hours`` and the change rates in ``feature_table`` from a stream of archive responses."""
    previous_hours.create_if_absent()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(
            responses.sparkSession, f"responses-{batch_id}"
        ) as temp_dir:
            _merge_archive_readings(
                validate_readings(
                    repartition_for_parsing(batch_df), quarantine, temp_dir
                ),
                previous_hours,
                feature_table,
            )

    return responses.writeStream.foreachBatch(merge_batch)


def update_previous_hours(warehouse: Warehouse, archive_path: str) -> KeyedTable:
    """Ingest the archive responses that have landed since the last call and return the updated previous-hours table."""
    previous_hours = get_warehouse_previous_hours(warehouse)
    responses = read_file_stream(warehouse.spark, archive_path, ARCHIVE_SCHEMA)
    writer = index_archive(
        responses, previous_hours, warehouse.features(), warehouse.quarantine
    )
    run_available_now(writer, warehouse.path("checkpoints/previous_hours"))
    return previous_hours


def ingest(
    polls: DataFrame,
    previous_hours: KeyedTable,
    feature_table: FeatureTable,
    quarantine: Quarantine,
) -> DataStreamWriter:
    """Run the hourly ingest job on each micro-batch, reading only the ``previous_hours`` partitions for the polled days."""
    feature_table.create_if_absent()
    return foreach_valid_poll_batch(
        polls,
        lambda valid_df: _upsert_valid_polls(valid_df, previous_hours, feature_table),
        quarantine,
    )


def ingest_with_archive(
    polls: DataFrame,
    responses: DataFrame,
    previous_hours: KeyedTable,
    feature_table: FeatureTable,
    quarantine: Quarantine,
) -> DataStreamWriter:
    """Join the poll and archive response streams, allowing either to lag arbitrarily behind the other.

    Each side is persisted for the other to look up. A poll is written immediately, with a change rate of 0 while its
    previous hour is unknown, and a late response corrects the rows already written. Both streams feed a single query
    because a table supports only one writer at a time.
    """
    spark = polls.sparkSession
    feature_table.create_if_absent()
    previous_hours.create_if_absent()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = repartition_for_parsing(batch_df)
        polls_df, responses_df = (
            batch_df.dropna(subset=source).select(f"{source}.*")
            for source in ("poll", "response")
        )
        with temporary_folder(spark, f"batch-{batch_id}") as temp_dir:
            valid_df, _ = run_concurrently(
                spark,
                lambda: validate_polls(polls_df, quarantine, temp_dir),
                lambda: _merge_archive_readings(
                    validate_readings(responses_df, quarantine, temp_dir),
                    previous_hours,
                    feature_table,
                ),
            )
            _upsert_valid_polls(valid_df, previous_hours, feature_table)

    combined_stream = polls.selectExpr("struct(*) AS poll").unionByName(
        responses.selectExpr("struct(*) AS response"), True
    )
    return combined_stream.writeStream.foreachBatch(merge_batch)


def run_recurring_ingest(
    warehouse: Warehouse, polls_path: str, archive_path: str
) -> None:
    """Update the warehouse's feature table with the polls and archive responses that have landed since the last run."""
    polls = read_poll_stream(warehouse.spark, polls_path)
    responses = read_file_stream(warehouse.spark, archive_path, ARCHIVE_SCHEMA)
    tables = (
        get_warehouse_previous_hours(warehouse),
        warehouse.features(),
        warehouse.quarantine,
    )
    run_available_now(
        ingest_with_archive(polls, responses, *tables),
        warehouse.path("checkpoints/polls_and_archive"),
    )


def read_polled_hours(warehouse: Warehouse) -> DataFrame:
    """Read the feature rows sourced from polls, with their ``poll_id`` and the previous-hour reading used for the change rate."""
    polled_df = warehouse.features().table.read().dropna(subset="poll_id")
    return polled_df.join(
        get_warehouse_previous_hours(warehouse)
        .read_parts_of(polled_df)
        .drop("entry_no"),
        list(PRIMARY_KEY),
        "left",
    )


def ingest_and_forecast(
    polls: DataFrame,
    previous_hours: KeyedTable,
    feature_table: FeatureTable,
    quarantine: Quarantine,
    forecaster: Forecaster,
    forecasts_table: KeyedTable,
) -> DataStreamWriter:
    """Ingest each micro-batch, then upsert new forecasts for the polled cities into ``forecasts_table``.

    An alert is a flag on one of a city's forecast rows, so replacing those rows also clears a stale alert.
    """
    feature_table.create_if_absent()
    forecasts_table.create_if_absent()

    def refresh_forecasts(valid_df: DataFrame) -> None:
        # A city's forecast is issued no earlier than its latest poll or its previous forecast, so a late poll
        # does not extend the range of history to read.
        issue_times_df = (
            forecasts_table.read()
            .filter("horizon_hours = 0")
            .select(*SERIES_KEY, "issued_at")
        )
        upserted_df = _upsert_valid_polls(valid_df, previous_hours, feature_table).join(
            issue_times_df, list(SERIES_KEY), "left"
        )
        latest_times_df = upserted_df.groupBy(*SERIES_KEY).agg(
            F.max(F.greatest("timestamp", "issued_at")).alias("newest")
        )
        with staged(latest_times_df, "cities") as polled_cities_df:
            [min_epoch_seconds] = polled_cities_df.agg(
                F.unix_seconds(F.min("newest"))
            ).first()
            if min_epoch_seconds is None:
                return
            history_start = datetime.datetime.fromtimestamp(
                min_epoch_seconds, datetime.UTC
            ) - datetime.timedelta(hours=INFLUENCE_HOURS)
            history_df = feature_table.read(history_start).join(
                polled_cities_df, list(SERIES_KEY)
            )
            history_df = history_df.filter(
                F.col("timestamp") >= clock.add_hours("newest", -INFLUENCE_HOURS)
            )
            with forecaster.forecast(history_df) as forecasts_df:
                forecasts_table.upsert(with_alert_flag(forecasts_df))

    return foreach_valid_poll_batch(polls, refresh_forecasts, quarantine)
