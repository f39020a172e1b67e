"""Resample series to a regular hourly grid and fill their gaps.

The grid only uses rows that fall exactly on the hour, and that filter runs before any shuffle. Timestamps
are unique within a series, so each series keeps at most 8,784 rows a year, however many rows the table
holds for it. This bound lets a series' grid fit in one window partition, so everything here, and the
features, labels and splits built on it, shares a single shuffle by series.

Missing hours are generated by exploding the next stored row rather than by joining to a calendar table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.schema import READING_COLUMNS, SERIES_KEY

FILL_LIMIT_HOURS = 6

_CHUNK_HOURS = 10_000
_IS_GROUPED = "is_grouped"


def series_window_sql(
    keys: Sequence[str], frame: str = "", direction: str = "ASC"
) -> str:
    """Return a SQL ``OVER`` clause partitioned by series and ordered by slot."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY slot {direction} {frame})"


def mark_partitioned_by_series(features: DataFrame) -> DataFrame:
    """Mark a DataFrame as already partitioned by series, so that ``fill_gaps`` skips its repartition."""
    return features.withMetadata(*SERIES_KEY, {_IS_GROUPED: True})


def on_hour_rows(features: DataFrame) -> DataFrame:
    """Keep rows that fall exactly on the hour and add their hourly ``slot``."""
    return features.filter(clock.is_on_hour()).withColumn(
        "slot", clock.to_time_bucket("timestamp")
    )


def _with_previous_slot(
    features: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return on_hour_rows(features).selectExpr(
        *keys, "slot", *columns, f"lag(slot) {series_window_sql(keys)} AS previous_slot"
    )


def _explode_range(
    df: DataFrame, start: str, end: str, is_bounded: bool = False
) -> DataFrame:
    """Explode each row into one row per ``_step`` from ``start`` to ``end``, inclusive.

    Unbounded ranges are exploded in chunks, so that an outlier timestamp never creates one huge array.
    """
    if not is_bounded:
        df = df.selectExpr(
            "*", f"explode(sequence({start}, {end}, {_CHUNK_HOURS})) AS _piece"
        )
        start = "_piece"
        end = f"least(_piece + {_CHUNK_HOURS - 1}, {end})"
    return df.selectExpr("*", f"explode(sequence({start}, {end})) AS _step")


def _explode_gaps(df: DataFrame, max_gap_rows: int | None = None) -> DataFrame:
    """Add a copy of each row for every missing hour since ``previous_slot``, or for the first ``max_gap_rows`` of them."""
    start = "coalesce(previous_slot + 1, slot)"
    end = "slot" if max_gap_rows is None else f"least(slot, {start} + {max_gap_rows})"
    passthrough_columns = [
        name for name in df.columns if name not in ("slot", "previous_slot")
    ]
    return _explode_range(
        df, start, end, is_bounded=max_gap_rows is not None
    ).selectExpr(
        *passthrough_columns,
        f"IF(_step = {end}, slot, _step) AS slot",
        f"_step = {end} AS is_observed",
    )


def _with_timestamp(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_key_columns = [name for name in grid.columns if name not in keys]
    return grid.withColumn(
        "timestamp", clock.hour_bucket_to_timestamp("slot")
    ).selectExpr(*keys, "timestamp", *non_key_columns)


def hourly_grid(
    features: DataFrame,
    columns: Sequence[str] = ("aqi",),
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return one row per hour from each series' first hour to its last; ``columns`` are null at unobserved hours."""
    grid = _with_timestamp(
        _explode_gaps(_with_previous_slot(features, columns, keys)), keys
    )
    value_exprs = [f"IF(is_observed, {name}, NULL) AS {name}" for name in columns]
    return grid.selectExpr(*keys, "timestamp", "is_observed", *value_exprs)


def find_gaps(features: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return one row per run of missing hours, with its ``gap_start`` and its length ``gap_hours``."""
    return (
        _with_previous_slot(features, (), keys)
        .withColumn(
            "gap_start", clock.hour_bucket_to_timestamp(F.expr("previous_slot + 1"))
        )
        .selectExpr(*keys, "gap_start", "slot - previous_slot - 1 AS gap_hours")
        .filter("gap_hours > 0")
    )


def find_missing_hours(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per missing hour in each series, with the gap it belongs to."""
    missing_hours = _explode_range(find_gaps(features, keys), "0", "gap_hours - 1")
    timestamp = clock.add_hours("gap_start", F.col("_step")).alias("timestamp")
    return missing_hours.select(*keys, timestamp, "gap_start", "gap_hours")


def fill_gaps(
    features: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    limit: int | None = FILL_LIMIT_HOURS,
    max_gap: int | None = None,
    longest_gap: int | None = None,
    keys: Sequence[str] = SERIES_KEY,
    unfilled: Sequence[str] = (),
) -> DataFrame:
    """Build the hourly grid and linearly interpolate each of ``columns``, as doubles.

    Unobserved hours, nulls and NaN are all treated as missing. A column's last value is forward-filled;
    nothing is backfilled before its first. Interpolated values depend on a later reading.

    Args:
        limit: Maximum number of hours to fill after a value; ``None`` fills every gap entirely.
        max_gap: Leave gaps longer than this many hours entirely unfilled.
        longest_gap: Maximum number of rows to generate per run of unobserved hours. For callers that
            never look further into a gap, so that an outage of years costs no more than one of days.
        unfilled: Additional columns to pass through unchanged; they are null at unobserved hours.

    Returns:
        The keys, ``timestamp``, ``slot`` and ``columns``; ``is_imputed`` at unobserved hours;
        ``is_complete`` where all ``columns`` have a value, and ``is_filled`` where some of those
        were interpolated.
    """
    # Each hour needs the previous value (v0 at slot t0) and the next value (v1 at slot t1). Both are running
    # aggregates, one in ascending and one in descending time order. Spark evaluates these in one frame for
    # all columns, at about half the cost of a LEAD ... IGNORE NULLS for each.
    desc_window = series_window_sql(keys, "ROWS UNBOUNDED PRECEDING", "DESC")
    asc_window = series_window_sql(keys, "ROWS UNBOUNDED PRECEDING")
    desc_exprs = [
        f"lead(slot) {series_window_sql(keys, direction='DESC')} AS previous_slot"
    ]
    asc_exprs = []
    fill_exprs = []
    fill_conditions = []
    for name in columns:
        v0, t0, v1, t1 = (f"{name}_{suffix}" for suffix in ("v0", "t0", "v1", "t1"))
        desc_exprs += [
            f"last({name}) IGNORE NULLS {desc_window} AS {v1}",
            f"min(nvl2({name}, double(slot), NULL)) {desc_window} AS {t1}",
        ]
        asc_exprs += [
            f"last(IF({t1} = slot, {v1}, NULL)) IGNORE NULLS {asc_window} AS {v0}",
            f"max(IF({t1} = slot, {t1}, NULL)) {asc_window} AS {t0}",
        ]
        can_fill = f"{t0} IS NOT NULL"
        if limit is not None:
            can_fill += f" AND slot - {t0} <= {limit}"
        if max_gap is not None:
            can_fill += f" AND coalesce({t1} - 1, slot) - {t0} <= {max_gap}"
        fill_conditions.append(can_fill)
        interpolated = f"({v1} - {v0}) / ({t1} - {t0}) * (slot - {t0}) + {v0}"
        fill_exprs.append(
            f"IF({can_fill}, IF({t1} > {t0}, {interpolated}, {v0}), NULL) AS {name}"
        )

    is_complete = " AND ".join(fill_conditions)
    any_missing = " OR ".join(f"{name}_t0 < slot" for name in columns)
    numeric_exprs = [f"nanvl(double({name}), NULL) AS {name}" for name in columns]
    observed_df = on_hour_rows(features).selectExpr(
        *keys, "slot", *numeric_exprs, *unfilled
    )
    if not any(features.schema[key].metadata.get(_IS_GROUPED) for key in keys):
        observed_df = observed_df.repartition(*keys)
    grid = (
        _explode_gaps(
            observed_df.selectExpr(*keys, "slot", *desc_exprs, *unfilled), longest_gap
        )
        .selectExpr("*", *asc_exprs)
        .selectExpr(
            *keys,
            "slot",
            *fill_exprs,
            *[f"IF(is_observed, {name}, NULL) AS {name}" for name in unfilled],
            "NOT is_observed AS is_imputed",
            f"{is_complete} AS is_complete",
            f"{is_complete} AND ({any_missing}) AS is_filled",
        )
    )
    return _with_timestamp(grid, keys)


def continuous_series(
    features: DataFrame, column: str = "aqi", keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build a continuous hourly series for one column, filling gaps of any length."""
    return fill_gaps(features, [column], limit=None, keys=keys).drop(
        "is_imputed", "is_complete"
    )
