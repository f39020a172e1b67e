"""Data quality checks: nulls, duplicates, coverage, stuck feeds and silent ingestion failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.functions.stats import sample_std
from hazecast.operators.distribution import dominant_pollutant_counts
from hazecast.operators.grid import on_hour_rows
from hazecast.operators.lookup import prune_to_probe_days, point_lookup
from hazecast.operators.ordering import horizon_targets
from hazecast.schema import (
    HORIZONS,
    PRIMARY_KEY,
    POLLUTANTS,
    READING_COLUMNS,
    SERIES_KEY,
)

STUCK_HOURS = 6

# 2 ** 14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def _missing_value_conditions(
    features: DataFrame, keys: Sequence[str]
) -> dict[str, str]:
    """Map each value column to a SQL predicate that is true when it is null or NaN."""
    return {
        name: (
            f"({name} IS NULL OR isnan({name}))"
            if dtype == "double"
            else f"({name} IS NULL)"
        )
        for name, dtype in features.dtypes
        if name not in (*keys, "timestamp")
    }


def null_counts(features: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Count total rows and null or NaN values per series and column."""
    count_exprs = ", ".join(
        f"'{name}', count_if{condition}"
        for name, condition in _missing_value_conditions(features, keys).items()
    )
    return (
        features.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), F.expr(f"map({count_exprs}) AS counts"))
        .selectExpr(*keys, "n_rows", "explode(counts) AS (column_name, n_null)")
        .select(*keys, "column_name", "n_rows", "n_null")
    )


def series_summary(features: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Summarize each series: time range, nulls, duplicate and missing hours, AQI statistics and top pollutant.

    Distinct hours are counted exactly, using one 64-bit bitmap per 64-hour block.
    """
    null_cells = " + ".join(
        f"int{condition}"
        for condition in _missing_value_conditions(features, keys).values()
    )
    # Output column -> (aggregate function, input expression). The same function merges the per-block results.
    aggregations = {
        "n_rows": ("sum", "1"),
        "first_at": ("min", "timestamp"),
        "last_at": ("max", "timestamp"),
        "null_cells": ("sum", null_cells),
        "off_hour_rows": ("sum", "int(NOT on_hour)"),
        "first_slot": ("min", "IF(on_hour, slot, NULL)"),
        "last_slot": ("max", "IF(on_hour, slot, NULL)"),
        "aqi_count": ("sum", "int(aqi IS NOT NULL)"),
        "aqi_sum": ("sum", "double(aqi)"),
        "max_aqi": ("max", "aqi"),
    }
    totals = (
        features.withColumns(
            {"slot": clock.to_time_bucket("timestamp"), "on_hour": clock.is_on_hour()}
        )
        .groupBy(*keys, F.expr("shiftright(slot, 6) AS block"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS hours_seen"),
            *[
                F.expr(f"{agg_func}({value}) AS {name}")
                for name, (agg_func, value) in aggregations.items()
            ],
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(bit_count(hours_seen)) AS clock_hours"),
            *[
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, (agg_func, _) in aggregations.items()
            ],
        )
        .withColumn("expected_hours", F.expr("coalesce(last_slot - first_slot + 1, 0)"))
    )
    top_pollutants = dominant_pollutant_counts(features, keys).filter(
        "frequency_rank = 1"
    )
    return totals.join(top_pollutants, list(keys), "left").selectExpr(
        *keys,
        "n_rows",
        "first_at",
        "last_at",
        "null_cells",
        "off_hour_rows",
        "n_rows - clock_hours AS extra_rows",
        "expected_hours",
        "expected_hours - (n_rows - off_hour_rows) AS missing_hours",
        "try_divide(aqi_sum, aqi_count) AS mean_aqi",
        "max_aqi",
        "dominant_pollutant AS top_pollutant",
    )


def approx_coverage(features: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts of cities and city-hours per UTC month."""

    def approx_distinct(*columns):
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    return features.groupBy(
        clock.utc_month_start("timestamp").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        approx_distinct("city_name").alias("approx_cities"),
        approx_distinct("city_name", clock.to_time_bucket("timestamp")).alias(
            "approx_city_hours"
        ),
    )


def duplicate_timestamps(
    readings: DataFrame,
    columns: Sequence[str] = POLLUTANTS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Count duplicate readings and timestamps with conflicting values per series."""
    conflict_condition = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in columns
    )
    return (
        readings.groupBy(*keys, "timestamp")
        .agg(F.count("*").alias("copies"), F.expr(f"{conflict_condition} AS differs"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("n_readings"),
            F.count("*").alias("n_timestamps"),
            F.expr("sum(copies - 1) AS n_duplicates"),
            F.count_if("differs").alias("n_conflicts"),
        )
    )


def alignment_audit(
    features: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Count on-hour and off-hour rows per series, and how many have a label at each horizon."""
    return (
        horizon_targets(features, horizons, keys)
        .groupBy(*keys, clock.is_on_hour().alias("on_hour"))
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count(f"target_{h}").alias(f"labelled_{h}") for h in horizons],
        )
    )


def stuck_stretches(
    features: DataFrame, min_hours: int = STUCK_HOURS, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with the same AQI."""
    # Gaps and islands: among rows with the same AQI, slot minus row number is constant only across consecutive hours.
    run_id = F.col("slot") - F.row_number().over(
        Window.partitionBy(*keys, "aqi").orderBy("slot")
    )
    return (
        on_hour_rows(features.filter("aqi IS NOT NULL"))
        .withColumn("stretch", run_id)
        .groupBy(*keys, "aqi", "stretch")
        .agg(
            F.min("timestamp").alias("start_at"),
            F.max("timestamp").alias("end_at"),
            F.count("*").alias("n_hours"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .select(*keys, "start_at", "end_at", "n_hours", "aqi")
    )


def feature_skew(
    stored_df: DataFrame,
    live_df: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Compare the mean and standard deviation of stored history and live rows per series and column."""

    def compute_stats(df: DataFrame, source: str) -> DataFrame:
        value_exprs = ", ".join(f"nanvl(double({name}), NULL)" for name in columns)
        return (
            df.selectExpr(
                *keys, f"posexplode(array({value_exprs})) AS (position, value)"
            )
            .groupBy(*keys, "position")
            .agg(
                F.count("value").alias(f"n_{source}"),
                F.avg("value").alias(f"mean_{source}"),
                sample_std("value").alias(f"std_{source}"),
            )
        )

    return (
        compute_stats(stored_df, "stored")
        .join(compute_stats(live_df, "live"), [*keys, "position"])
        .select(
            *keys,
            F.lit(list(columns))[F.col("position")].alias("column_name"),
            *[
                f"{metric}_{source}"
                for metric in ("n", "mean", "std")
                for source in ("stored", "live")
            ],
            F.try_divide("std_live", "std_stored").alias("std_ratio"),
        )
    )


def ingest_freshness(checked_polls: DataFrame, features: DataFrame) -> DataFrame:
    """Report rejected polls, valid hours missing from the feature table, and ingestion lag per polled city.

    ``checked_polls`` is read twice, so materialize it first to avoid parsing the payloads again.
    """
    polls = checked_polls.selectExpr(
        "poll_id", "city_name", "IF(problem IS NULL, timestamp, NULL) AS timestamp"
    )
    on_hour_df = features.filter(clock.is_on_hour())
    latest_stored = on_hour_df.groupBy("city_name").agg(
        F.max("timestamp").alias("newest_stored")
    )
    # Rejected polls are grouped under a null timestamp, which never matches in the lookup.
    hourly_poll_counts = (
        polls.distinct().groupBy(*PRIMARY_KEY).agg(F.count("*").alias("polls"))
    )
    return (
        point_lookup(
            hourly_poll_counts,
            prune_to_probe_days(on_hour_df, polls, "timestamp"),
            "timestamp",
        )
        .groupBy("city_name")
        .agg(
            F.sum("polls").alias("n_polls"),
            F.expr("sum(IF(timestamp IS NULL, polls, 0)) AS n_rejected"),
            F.count("timestamp").alias("polled_hours"),
            F.expr("count(timestamp) FILTER (WHERE NOT found) AS unstored_hours"),
            F.max("timestamp").alias("newest_polled"),
        )
        .join(latest_stored, "city_name", "left")
        .withColumn(
            "lag_hours",
            clock.to_time_bucket("newest_polled")
            - clock.to_time_bucket("newest_stored"),
        )
    )
