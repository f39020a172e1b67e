"""DataFrame operators that compute the air quality index (AQI) from pollutant concentrations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import aqi
from hazecast.functions.aqi import POLLUTANT_SCALES
from hazecast.operators.grid import on_hour_rows, series_window_sql
from hazecast.schema import SERIES_KEY

SCORING_STEPS = ("converted", "truncated", "index")
SUB_INDEX_COLUMNS = tuple(f"{pollutant}_index" for pollutant in POLLUTANT_SCALES)


def _with_scoring_steps(readings: DataFrame) -> DataFrame:
    # Use one projection per step. A single nested expression would repeat each step in every branch of the next.
    return (
        readings.withColumns(
            {f"{name}_converted": aqi.convert_units(name) for name in POLLUTANT_SCALES}
        )
        .withColumns(
            {
                f"{name}_truncated": aqi.truncated(name, f"{name}_converted")
                for name in POLLUTANT_SCALES
            }
        )
        .withColumns(
            {
                f"{name}_index": aqi.compute_sub_index(name, f"{name}_truncated")
                for name in POLLUTANT_SCALES
            }
        )
    )


def with_aqi(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``aqi``, ``dominant_pollutant`` and one ``<pollutant>_index`` column per scored pollutant.

    A null or NaN concentration is skipped. A reading with nothing to score gets a null ``aqi``, or
    fails the job if ``strict``.
    """
    if strict:
        readings = readings.filter(
            F.assert_true(
                aqi.has_aqi_pollutant(), "A reading has no pollutant to score"
            ).isNull()
        )
    dominant_cases = " ".join(
        f"WHEN {name}_index THEN '{name}'" for name in POLLUTANT_SCALES
    )
    return (
        _with_scoring_steps(readings)
        .drop(
            *[
                f"{name}_{step}"
                for name in POLLUTANT_SCALES
                for step in ("converted", "truncated")
            ]
        )
        .withColumn("aqi", F.greatest(*SUB_INDEX_COLUMNS))
        .withColumn("dominant_pollutant", F.expr(f"CASE aqi {dominant_cases} END"))
    )


def pollutant_scores(
    readings: DataFrame, id_columns: Sequence[str], steps: Sequence[str] = SCORING_STEPS
) -> DataFrame:
    """Unpivot to one row per reading and measured ``pollutant``, with its ``unit`` and each scoring step's result."""
    stack_args = ", ".join(
        f"'{name}', '{scale.unit}', " + ", ".join(f"{name}_{step}" for step in steps)
        for name, scale in POLLUTANT_SCALES.items()
    )
    stack_expr = f"stack({len(POLLUTANT_SCALES)}, {stack_args}) AS (pollutant, unit, {', '.join(steps)})"
    return (
        _with_scoring_steps(readings)
        .selectExpr(*id_columns, stack_expr)
        .filter(f"{steps[0]} IS NOT NULL")
    )


def out_of_range_readings(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Count the readings that scoring clamps at either end of the scale, per series and pollutant."""
    upper_bound_cases = " ".join(
        f"WHEN '{name}' THEN {scale.top}D" for name, scale in POLLUTANT_SCALES.items()
    )
    return (
        pollutant_scores(readings, keys, ["converted"])
        .groupBy(*keys, "pollutant")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(converted < 0) AS n_negative"),
            F.expr(
                f"count_if(converted > CASE pollutant {upper_bound_cases} END) AS n_above_scale"
            ),
            F.min("converted").alias("min_converted"),
            F.max("converted").alias("max_converted"),
        )
    )


def averaged_aqi(features: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Recompute the AQI of on-hour rows from the rolling means that the breakpoints are defined for.

    Means are rounded to six decimals so that floating-point summation order cannot push one across a breakpoint.
    """
    mean_exprs = []
    for name, scale in POLLUTANT_SCALES.items():
        mean_expr = f"nanvl({name}, NULL)"
        if scale.averaging_hours > 1:
            mean_expr = f"avg({mean_expr}) {series_window_sql(keys, f'RANGE {scale.averaging_hours - 1} PRECEDING')}"
        mean_exprs.append(f"rint({mean_expr} * 1e6) / 1e6 AS {name}")
    scored_df = with_aqi(
        on_hour_rows(features).selectExpr(
            *keys, "timestamp", "aqi AS hourly_aqi", *mean_exprs
        )
    )
    return scored_df.selectExpr(
        *keys,
        "timestamp",
        "aqi AS averaged_aqi",
        "dominant_pollutant AS averaged_dominant",
        "hourly_aqi",
        "hourly_aqi - aqi AS difference",
    )
