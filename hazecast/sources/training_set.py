"""A persisted training set that is updated incrementally with row-level upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from hazecast.operators.features import DELTA, FEATURES, LEVEL
from hazecast.schema import DEFAULT_HORIZON, HOURLY_FEATURES_SCHEMA, PRIMARY_KEY
from hazecast.sources.feature_store import (
    DEFAULT_PERIOD,
    format_period,
    get_partition_period,
)
from hazecast.sources.tables import KeyedTable

_NUMERIC_FIELDS = [
    StructField(name, DoubleType()) for name in (*FEATURES, LEVEL, DELTA)
]
TRAINING_SET_SCHEMA = StructType(
    [*[HOURLY_FEATURES_SCHEMA[name] for name in PRIMARY_KEY], *_NUMERIC_FIELDS]
).add("is_imputed", "boolean")


class TrainingSet:
    """The labeled training rows for one forecast horizon, stored under ``root``.

    Deletes are written as tombstones (a key with null values), so a single upsert applies all changes atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        horizon: int = DEFAULT_HORIZON,
        period: str = DEFAULT_PERIOD,
    ):
        path, self.horizon = f"{root}/{horizon}h", horizon
        self.period = get_partition_period(spark, path) or period
        self.table = KeyedTable(
            spark,
            path,
            TRAINING_SET_SCHEMA,
            PRIMARY_KEY,
            format_period(period=self.period),
        )

    def exists(self) -> bool:
        return self.table.exists()

    def create(self, training_df: DataFrame) -> None:
        """Store the output of ``training_frame``. Skips the shuffle unless each task would write a file per day."""
        self.table.create(
            training_df.select(*TRAINING_SET_SCHEMA.names),
            in_place=self.period != "day",
        )

    def read(self, timestamps_df: DataFrame | None = None) -> DataFrame:
        """Read all rows except tombstones, optionally only from the partitions covering a ``timestamp`` in ``timestamps_df``."""
        df = (
            self.table.read()
            if timestamps_df is None
            else self.table.read_parts_of(timestamps_df)
        )
        return df.dropna(subset=LEVEL)

    def apply(self, changes_df: DataFrame) -> None:
        self.table.upsert(changes_df.select(*TRAINING_SET_SCHEMA.names))
