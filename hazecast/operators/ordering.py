"""Time ordering and time offsets over raw rows, which may be heavily skewed towards one series.

Outside the hourly grid the size of a series is unbounded, so no window over raw rows is partitioned by
series alone. Each operator sub-partitions the series in a way that keeps its result exact.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.schema import HORIZONS, SERIES_KEY

# The time span of one series that a single task sorts. Reduce it for series with very many rows per hour.
BUCKET_HOURS = 24


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_column: str, bucket: Column
) -> DataFrame:
    """Add ``row_no`` by ascending ``order_column``, the group's ``n_rows`` and the ``previous`` value of ``order_column``.

    ``bucket`` must be non-decreasing in ``order_column``. Rows are numbered within their bucket, and only
    one summary row per bucket goes through the window over the whole group.
    """
    rows = rows.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    bucket_offsets = (
        rows.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_size"), F.max(order_column).alias("_last"))
        .select(
            *keys,
            "_bucket",
            (F.sum("_size").over(group_window) - F.col("_size")).alias("_before"),
            F.sum("_size").over(Window.partitionBy(*keys)).alias("n_rows"),
            F.lag("_last").over(group_window).alias("_carried"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_column)
    return (
        rows.withColumns(
            {
                "row_no": F.row_number().over(bucket_window),
                "previous": F.lag(order_column).over(bucket_window),
            }
        )
        .join(bucket_offsets, [*keys, "_bucket"])
        .withColumns(
            {
                "row_no": F.expr("_before + row_no"),
                "previous": F.coalesce("previous", "_carried"),
            }
        )
        .drop("_bucket", "_before", "_carried")
    )


def number_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str = "timestamp",
    bucket_hours: int = BUCKET_HOURS,
) -> DataFrame:
    return number_rows(
        rows, keys, time_column, clock.to_time_bucket(time_column, bucket_hours)
    )


def series_timeline(
    features: DataFrame,
    column: str = "aqi",
    keys: Sequence[str] = SERIES_KEY,
    bucket_hours: int = BUCKET_HOURS,
) -> DataFrame:
    """Number each series' readings in time order and add the hours since the previous reading."""
    numbered_df = number_by_time(
        features.select(*keys, "timestamp", column), keys, bucket_hours=bucket_hours
    )
    hours_since_previous = clock.hours_between("previous", "timestamp").alias(
        "hours_since_previous"
    )
    return numbered_df.select(
        *keys, "timestamp", "row_no", column, hours_since_previous
    )


def with_shifted(
    rows: DataFrame,
    column: str,
    shifts: Mapping[str, int],
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add a column for each name in ``shifts``, holding the value of ``column`` exactly that many hours later.

    Rows are matched by timestamp, never by position; a negative shift looks back. Two rows can only be a
    whole number of steps apart if they have the same offset within the step, so the window is also
    partitioned by that offset. Each partition then holds at most one row per step, and all shifts share
    one shuffle, whereas self-joins would need one each.
    """
    step_hours = math.gcd(*shifts.values()) or 1
    offset = F.pmod(F.unix_micros("timestamp"), step_hours * clock.MICROS_PER_HOUR)
    offset_window = Window.partitionBy(*keys, "_offset").orderBy("_slot")
    shifted_columns = {
        name: F.max(column).over(offset_window.rangeBetween(hours, hours))
        for name, hours in shifts.items()
    }
    rows = rows.withColumns(
        {"_offset": offset, "_slot": clock.to_time_bucket("timestamp")}
    )
    return rows.withColumns(shifted_columns).drop("_offset", "_slot")


def horizon_targets(
    features: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return each stored row with the observed AQI at every horizon and its delta from the current AQI, without gap filling."""
    shifted_df = with_shifted(
        features.select(*keys, "timestamp", "aqi"),
        "aqi",
        {f"target_{h}": h for h in horizons},
        keys,
    )
    label_exprs = [
        label
        for h in horizons
        for label in (f"target_{h}", f"target_{h} - aqi AS delta_{h}")
    ]
    return shifted_df.selectExpr(*keys, "timestamp", "aqi", *label_exprs)


def change_rate(previous_aqi: Column) -> Column:
    """Return the AQI change from the previous hour, or 0 if either value is null, so that the feature is never null."""
    return F.coalesce(F.col("aqi").cast("double") - previous_aqi, F.lit(0.0))


def with_change_from_preceding_row(
    rows: DataFrame, keys: Sequence[str] = SERIES_KEY, bucket_hours: int = BUCKET_HOURS
) -> DataFrame:
    """Add ``aqi_change_rate`` relative to the preceding row, if that row is exactly one hour earlier.

    Series are partitioned into time buckets. Rows in a bucket's last hour are replicated into the next
    bucket, which is all the overlap that its first rows need.
    """
    current_bucket, next_hour_bucket = (
        clock.to_time_bucket(ts, bucket_hours)
        for ts in ("timestamp", clock.add_hours("timestamp", 1))
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("timestamp")
    is_adjacent = F.lag("timestamp").over(bucket_window) == clock.add_hours(
        "timestamp", -1
    )
    return (
        rows.withColumn(
            "_bucket", F.explode(F.sequence(current_bucket, next_hour_bucket))
        )
        .withColumn(
            "aqi_change_rate",
            change_rate(F.when(is_adjacent, F.lag("aqi").over(bucket_window))),
        )
        .filter(F.col("_bucket") == current_bucket)
        .drop("_bucket")
    )
