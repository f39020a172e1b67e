"""Streaming jobs that derive each city-hour's latest reading and hour-over-hour change from polls alone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hazecast.functions import clock
from hazecast.operators import live
from hazecast.operators.ordering import change_rate, with_shifted
from hazecast.operators.scoring import with_aqi
from hazecast.schema import PRIMARY_KEY
from hazecast.sources.feature_store import format_period
from hazecast.sources.scratch import staged
from hazecast.sources.tables import KeyedTable
from hazecast.streaming.polls import foreach_valid_poll_batch

_POLLED_HOUR_DDL = "city_name string, timestamp timestamp, poll_id bigint"
_READINGS_SCHEMA = f"{_POLLED_HOUR_DDL}, first_poll_id bigint, polled_at timestamp, aqi bigint, dominant_pollutant string"
_CHANGES_SCHEMA = (
    f"{_POLLED_HOUR_DDL}, aqi bigint, previous_aqi bigint, aqi_change_rate double"
)


def open_readings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(_READINGS_SCHEMA),
        PRIMARY_KEY,
        format_period(period="day"),
    )


def open_changes_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(_CHANGES_SCHEMA),
        PRIMARY_KEY,
        format_period(period="day"),
    )


def _latest_poll_aggregates(*columns: str) -> list[Column]:
    return [
        F.max("poll_id").alias("poll_id"),
        *[F.max_by(name, "poll_id").alias(name) for name in columns],
    ]


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    first_poll_id = F.min("first_poll_id").alias("first_poll_id")
    return readings.groupBy(*PRIMARY_KEY).agg(
        first_poll_id,
        *_latest_poll_aggregates("polled_at", "aqi", "dominant_pollutant"),
    )


def write_hourly_readings(polls: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert one row per city-hour into a readings table, with the latest poll's reading and the first poll's ID."""
    table.create_if_absent()

    def merge_batch(valid_df: DataFrame) -> None:
        readings = with_aqi(valid_df).withColumn("first_poll_id", F.col("poll_id"))
        table.upsert(_deduplicate_readings(readings), _deduplicate_readings)

    return foreach_valid_poll_batch(polls, merge_batch)


def get_recent_readings(polls: DataFrame, watermark_delay: str) -> DataFrame:
    """Return each city-hour's latest reading as an update-mode stream, for sinks that cannot wait for a table merge.

    State is held in the executors and evicted by a watermark, so a poll that arrives more than
    ``watermark_delay`` behind the latest observation may be dropped. ``write_hourly_readings`` has no such limit.
    """
    readings = with_aqi(live.valid_polls(live.check_polls(polls))).withWatermark(
        "timestamp", watermark_delay
    )
    return readings.groupBy(*PRIMARY_KEY).agg(
        *_latest_poll_aggregates("aqi", "dominant_pollutant")
    )


def _expand_to_adjacent_hours(hours_df: DataFrame) -> DataFrame:
    """Return the given hours and their adjacent hours. ``is_affected`` is false for rows needed only as a previous hour."""
    exploded_df = hours_df.selectExpr(
        *PRIMARY_KEY, "explode(array(-1L, 0L, 1L)) AS shift"
    )
    shifted_timestamp = clock.add_hours("timestamp", F.col("shift")).alias("timestamp")
    return exploded_df.groupBy("city_name", shifted_timestamp).agg(
        F.expr("max(shift) >= 0 AS is_affected")
    )


def write_hourly_changes(polls: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each city-hour's change from the previous hour into a changes table.

    A poll affects its own hour and the next one. Both are recomputed and written in one upsert.
    """
    table.create_if_absent()

    def merge_batch(valid_df: DataFrame) -> None:
        with staged(
            with_aqi(valid_df)
            .groupBy(*PRIMARY_KEY)
            .agg(*_latest_poll_aggregates("aqi")),
            "polled-hours",
        ) as polled_df:
            adjacent_df = _expand_to_adjacent_hours(polled_df)
            combined_df = polled_df.unionByName(
                table.read_parts_of(adjacent_df).select(*polled_df.columns)
            )
            latest_df = (
                combined_df.join(adjacent_df, list(PRIMARY_KEY))
                .groupBy(*PRIMARY_KEY, "is_affected")
                .agg(*_latest_poll_aggregates("aqi"))
            )
            changes_df = (
                with_shifted(latest_df, "aqi", {"previous_aqi": -1})
                .filter("is_affected")
                .drop("is_affected")
            )
            table.upsert(
                changes_df.withColumn(
                    "aqi_change_rate", change_rate(F.col("previous_aqi"))
                )
            )

    return foreach_valid_poll_batch(polls, merge_batch)
