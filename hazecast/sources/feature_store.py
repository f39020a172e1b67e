"""The versioned feature table: one row per city and timestamp, with a fixed schema per version."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hazecast.functions import clock
from hazecast.operators.dedupe import keep_last
from hazecast.schema import (
    HOURLY_FEATURES_SCHEMA,
    PRIMARY_KEY,
    LEGACY_FEATURES_SCHEMA,
    REPAIRED_FEATURES_SCHEMA,
)
from hazecast.sources.tables import KeyedTable, list_partitions

SCHEMAS_BY_VERSION = {
    1: LEGACY_FEATURES_SCHEMA,
    2: HOURLY_FEATURES_SCHEMA,
    3: REPAIRED_FEATURES_SCHEMA,
}
# Writes go to the current version. The repaired version is derived from it and read by training and forecasting.
CURRENT_VERSION, REPAIRED_VERSION = 2, 3

# Length of the ISO date prefix used as the partition value for each period.
PERIOD_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
DEFAULT_PERIOD = "day"


def format_period(time_col: str = "timestamp", period: str = DEFAULT_PERIOD) -> Column:
    """Format ``time_col`` as its UTC year, month or day. The resulting strings sort chronologically."""
    return F.substring(
        clock.utc_date(time_col).cast("string"), 1, PERIOD_PREFIX_LENGTHS[period]
    )


def get_partition_period(spark: SparkSession, path: str) -> str | None:
    """Return the period that the table at ``path`` is partitioned by, or None if it has no rows."""
    prefix_lengths = {len(partition) for partition in list_partitions(spark, path)}
    return next(
        (
            name
            for name, length in PERIOD_PREFIX_LENGTHS.items()
            if length in prefix_lengths
        ),
        None,
    )


class FeatureTable:
    """One version of the feature table under ``root``.

    Args:
        period: Partition granularity, and so the unit an upsert rewrites. Use ``day`` for hourly writers and
            ``month`` or ``year`` for bulk loads. A non-empty table keeps the period it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int = CURRENT_VERSION,
        period: str = DEFAULT_PERIOD,
    ):
        path = f"{root}/v{version}"
        self.period = get_partition_period(spark, path) or period
        # Store each row's source poll ID so that replaying an older poll cannot overwrite it.
        storage_schema = StructType(
            [*SCHEMAS_BY_VERSION[version], StructField("poll_id", LongType())]
        )
        self.table = KeyedTable(
            spark, path, storage_schema, PRIMARY_KEY, format_period(period=self.period)
        )

    def exists(self) -> bool:
        return self.table.exists()

    def read(
        self,
        since: datetime.datetime | None = None,
        until: datetime.datetime | None = None,
    ) -> DataFrame:
        """Read all rows, or those between ``since`` and ``until`` inclusive. Raises if the table does not exist."""

        def is_in_range(partition: str) -> bool:
            return (since is None or partition >= self._part(since)) and (
                until is None or partition <= self._part(until)
            )

        df = self.table.read(is_in_range).drop("poll_id")
        if since is not None:
            df = df.filter(F.col("timestamp") >= since)
        if until is not None:
            df = df.filter(F.col("timestamp") <= until)
        return df

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that cover the ``timestamp`` values in ``df``, including the ``poll_id`` column."""
        return self.table.read_parts_of(df)

    def has_rows(self) -> bool:
        return bool(list_partitions(self.table.spark, self.table.folder.path))

    def aqi_at(self, city_name: str, timestamp: datetime.datetime) -> int | None:
        """Return the AQI stored for this exact city and timestamp, or None if there is none."""
        row = (
            self.read(timestamp, timestamp)
            .filter(F.col("city_name") == city_name)
            .select("aqi")
            .first()
        )
        return row.aqi if row else None

    def create(self, df: DataFrame, in_place: bool = False) -> None:
        """Create the table with ``KeyedTable.create``. An existing table is never overwritten."""
        self.table.create(_with_null_poll_id(df), in_place)

    def create_if_absent(self) -> None:
        self.table.create_if_absent()

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace whole rows and return them as stored."""
        return self.table.upsert(_with_null_poll_id(df)).drop("poll_id")

    def upsert_polled(self, df: DataFrame) -> DataFrame:
        """Upsert rows that have a ``poll_id``, keeping the row from the latest poll on a key conflict."""
        return self.table.upsert(
            df,
            lambda candidates_df: keep_last(
                candidates_df, PRIMARY_KEY, ["poll_id", "_written"]
            ),
        ).drop("poll_id")

    def _part(self, timestamp: datetime.datetime) -> str:
        return (
            timestamp.astimezone(datetime.UTC)
            .date()
            .isoformat()[: PERIOD_PREFIX_LENGTHS[self.period]]
        )


def _with_null_poll_id(df: DataFrame) -> DataFrame:
    return df.withColumn("poll_id", F.expr("bigint(NULL)"))
