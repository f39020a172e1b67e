"""A copy of the feature table optimized for training reads: bucketed by city and sorted by time.

The feature table is partitioned by time to suit its writers, so every job that builds features must shuffle it by city.
This copy performs that shuffle once. The grid, features, labels, per-city splits and per-city models then run
without an exchange, which pays off as soon as two jobs read the same snapshot of the table.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import clock
from hazecast.operators.grid import mark_partitioned_by_series
from hazecast.schema import HOURLY_FEATURES_SCHEMA, PRIMARY_KEY, SERIES_KEY
from hazecast.sources.folder import Folder
from hazecast.sources.tables import RevisionSnapshot

_BUCKETS_FILE = "_BUCKETS"


def _get_catalog_table_name(revision: Folder) -> str:
    return f"hazecast_series_{hashlib.sha256(revision.path.encode()).hexdigest()[:16]}"


class BucketedSeriesTable:
    """The bucketed copy at ``path``, registered in the session catalog because Spark reads bucket metadata only from there."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(self, features: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Overwrite the bucketed copy and return the stored rows.

        Only rows on the hour are copied. Features use no other rows, and dropping them keeps a city from skewing its bucket.

        Args:
            num_buckets: The number of output files and read tasks. Defaults to the session's shuffle partitions.
        """
        num_buckets = num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        hourly_df = (
            features.filter(clock.is_on_hour())
            .select(*HOURLY_FEATURES_SCHEMA.names)
            .repartition(num_buckets, *SERIES_KEY)
        )
        with RevisionSnapshot(self.folder).add() as revision:
            writer = (
                hourly_df.write.format("parquet")
                .bucketBy(num_buckets, *SERIES_KEY)
                .sortBy(*PRIMARY_KEY)
            )
            writer.saveAsTable(_get_catalog_table_name(revision), path=revision.uri())
            revision.write_text(_BUCKETS_FILE, str(num_buckets))
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest revision, registering it in the session catalog if needed."""
        snapshot = RevisionSnapshot(self.folder)
        revision = snapshot[snapshot.newest]
        table_name = _get_catalog_table_name(revision)
        location = revision.uri().replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({HOURLY_FEATURES_SCHEMA.toDDL()}) USING parquet
            CLUSTERED BY ({", ".join(SERIES_KEY)}) SORTED BY ({", ".join(PRIMARY_KEY)})
            INTO {int(revision.read_text(_BUCKETS_FILE))} BUCKETS LOCATION '{location}'"""
        )
        return mark_partitioned_by_series(self.spark.table(table_name))
