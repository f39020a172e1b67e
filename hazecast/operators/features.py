"""Feature and label definitions shared by training and forecasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators.grid import (
    FILL_LIMIT_HOURS,
    fill_gaps,
    on_hour_rows,
    series_window_sql,
)
from hazecast.operators.history import LAG_HOURS, ROLLING_HOURS, with_history
from hazecast.operators.lookup import prune_to_probe_series_days
from hazecast.schema import (
    DEFAULT_HORIZON,
    READING_COLUMNS,
    SERIES_KEY,
    WEATHER_COLUMNS,
)

LOOKBACK_HOURS = max(*LAG_HOURS, *ROLLING_HOURS)
# A row's features depend on its lookback window and on earlier readings used to fill gaps at the start of it.
INFLUENCE_HOURS = LOOKBACK_HOURS + FILL_LIMIT_HOURS

HISTORY_FEATURES = (
    *[f"aqi_lag_{hours}" for hours in LAG_HOURS],
    *[
        f"aqi_{statistic}_{hours}"
        for hours in ROLLING_HOURS
        for statistic in ("rmean", "rstd")
    ],
)
CLOCK_FEATURES = ("hour", "day_of_week", "hour_sin", "hour_cos")
FUTURE_WEATHER = tuple(f"future_{name}" for name in WEATHER_COLUMNS)

# The 33 model inputs, in the order that saved models expect. Day and month are stored but
# excluded, since they let a model memorise dates.
FEATURES = (
    "hour",
    "day_of_week",
    *READING_COLUMNS,
    *HISTORY_FEATURES,
    "hour_sin",
    "hour_cos",
)

LEVEL, DELTA = "aqi_target", "aqi_delta"


def target_column(horizon: int) -> str:
    return f"target_{horizon}"


def future_weather_columns(horizon: int) -> tuple[str, ...]:
    """Return the ``FUTURE_WEATHER`` column names suffixed with ``horizon``, for multi-horizon DataFrames."""
    return tuple(f"{name}_{horizon}" for name in FUTURE_WEATHER)


def with_clock_features(grid: DataFrame) -> DataFrame:
    """Add the UTC hour, its sine and cosine, and the weekday with Monday as 0 (slot 0 is a Thursday)."""
    hour = "double(pmod(slot, 24))"
    return grid.selectExpr(
        "*",
        f"{hour} AS hour",
        "double(pmod(floor(slot / 24) + 3, 7)) AS day_of_week",
        f"sin(2 * pi() * {hour} / 24) AS hour_sin",
        f"cos(2 * pi() * {hour} / 24) AS hour_cos",
    )


def build_feature_rows(
    features: DataFrame,
    horizons: Sequence[int] = (),
    future_weather_hours: int | Sequence[int] | None = None,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Build hourly grid rows with the 33 features and the gap-filled AQI at each horizon as ``target_<h>``.

    ``is_complete`` flags rows that have all features. If ``future_weather_hours`` is set, the weather that
    many hours ahead is added as ``future_<column>``, or as ``future_<column>_<h>`` when given a sequence of
    hours. Long gaps are truncated: the omitted hours have no values, and no lag or label of a complete
    row can span them.
    """
    if any(horizon < 1 for horizon in horizons):
        raise ValueError(
            f"Horizons must be at least one hour ahead, not {list(horizons)}"
        )
    leads = {target_column(horizon): ("aqi", horizon) for horizon in horizons}
    if isinstance(future_weather_hours, Sequence):
        for hours in future_weather_hours:
            leads.update(
                {
                    alias: (name, hours)
                    for alias, name in zip(
                        future_weather_columns(hours), WEATHER_COLUMNS
                    )
                }
            )
    elif future_weather_hours is not None:
        leads.update(
            {
                alias: (name, future_weather_hours)
                for alias, name in zip(FUTURE_WEATHER, WEATHER_COLUMNS)
            }
        )
    max_offset_hours = max([LOOKBACK_HOURS, *[hours for _, hours in leads.values()]])
    lead_exprs = [
        f"lead({source}, {hours}) {series_window_sql(keys)} AS {name}"
        for name, (source, hours) in leads.items()
    ]
    df = fill_gaps(features, longest_gap=FILL_LIMIT_HOURS + max_offset_hours, keys=keys)
    df = with_clock_features(with_history(df.selectExpr("*", *lead_exprs), keys=keys))
    # The longest rolling window covers every lag and every shorter window.
    is_complete = (
        f"is_complete AND aqi_rmean_{LOOKBACK_HOURS} IS NOT NULL AS is_complete"
    )
    return df.selectExpr(
        *keys, "timestamp", "slot", *FEATURES, *leads, "is_imputed", is_complete
    )


def labelled(df: DataFrame, horizon: int) -> DataFrame:
    """Keep rows with a label at ``horizon``, adding it as an absolute value and as a delta from the current AQI."""
    target = target_column(horizon)
    return df.filter(f"{target} IS NOT NULL").selectExpr(
        "*", f"{target} AS {LEVEL}", f"{target} - aqi AS {DELTA}"
    )


def training_frame(
    features: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    future_weather: bool = False,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Build the training set: every grid hour with all 33 features and a label ``horizon`` hours later.

    Imputed rows and labels are included; callers can filter on ``is_imputed`` to exclude unobserved hours.
    """
    df = build_feature_rows(
        features, [horizon], horizon if future_weather else None, keys
    )
    return labelled(df.filter("is_complete"), horizon).drop(
        "is_complete", target_column(horizon)
    )


def get_latest_issue_hours(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return each series' latest hour with a non-null AQI as ``issued_slot``, and its latest hour overall as ``last_slot``.

    ``current_aqi`` and ``dominant_pollutant`` are the values at the issue hour. Series with no AQI are dropped.
    """
    slot_with_aqi = F.expr("nvl2(aqi, slot, NULL)")
    latest_df = (
        on_hour_rows(features)
        .groupBy(*keys)
        .agg(
            F.max(slot_with_aqi).alias("issued_slot"),
            F.max("slot").alias("last_slot"),
            F.max_by("aqi", slot_with_aqi).alias("current_aqi"),
            F.max_by("dominant_pollutant", slot_with_aqi).alias("dominant_pollutant"),
        )
    )
    return latest_df.filter("issued_slot IS NOT NULL")


def build_features_at_issue(
    features: DataFrame, issue_hours: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build each series' feature row at its hour from ``get_latest_issue_hours``, timestamped as ``issued_at``.

    Only rows that can affect the result are shuffled and resampled: the lookback window, the hours that
    can fill gaps at the start of that window, and any later rows, which may be interpolation anchors.
    """
    day_range = F.expr(
        f"sequence(floor((issued_slot - {INFLUENCE_HOURS}) / 24), floor(last_slot / 24))"
    )
    required_days = issue_hours.withColumn("day", F.explode(day_range)).withColumn(
        "day", clock.hour_bucket_to_timestamp(F.col("day") * 24)
    )
    pruned_df = prune_to_probe_series_days(
        on_hour_rows(features), required_days, "day", keys
    )
    recent_df = pruned_df.join(issue_hours.select(*keys, "issued_slot"), list(keys))
    feature_rows = build_feature_rows(
        recent_df.filter(f"slot >= issued_slot - {INFLUENCE_HOURS}"), keys=keys
    )
    at_issue_df = feature_rows.join(
        issue_hours.withColumnRenamed("issued_slot", "slot").drop("last_slot"),
        [*keys, "slot"],
    )
    return at_issue_df.withColumnRenamed("timestamp", "issued_at")
