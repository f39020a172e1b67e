"""Evaluate logged forecasts against observed values, both as issued and blended with a persistence baseline.

A blend is ``current + weight * (predicted - current)``: weight 0 is persistence and 1 is the model.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock, stats
from hazecast.operators.lookup import prune_to_probe_series_days, point_lookup
from hazecast.operators.ordering import number_by_time

FORECAST_KEY = ("city_name", "model_name", "issued_at", "horizon_hours")
CITY_MODEL_KEY = ("city_name", "model_name", "horizon_hours")
MODEL_KEY = ("model_name", "horizon_hours")

BLEND_WEIGHT = 0.5

_PREDICTED_CHANGE = "(predicted_aqi - current_aqi)"
_ACTUAL_CHANGE = "(double(actual_aqi) - current_aqi)"


def _with_current_aqi(forecast_log: DataFrame, features: DataFrame) -> DataFrame:
    finite_prediction = "IF(abs(predicted_aqi) < double('inf'), predicted_aqi, NULL)"
    latest_df = forecast_log.groupBy(*FORECAST_KEY).agg(
        F.expr(f"max_by({finite_prediction}, forecast_id) AS predicted_aqi")
    )
    return point_lookup(latest_df, features, "issued_at", "current_aqi").drop("found")


def issued_forecasts(forecast_log: DataFrame, features: DataFrame) -> DataFrame:
    """Return the latest logged forecast per city, model, issue time and horizon, with the AQI at issue time."""
    return _with_current_aqi(
        forecast_log, prune_to_probe_series_days(features, forecast_log, "issued_at")
    )


def align_forecasts(forecast_log: DataFrame, features: DataFrame) -> DataFrame:
    """Join issued forecasts to the actual AQI at their target time; ``is_scored`` flags rows with no missing values."""
    target_at = clock.add_hours("issued_at", F.col("horizon_hours"))
    features = prune_to_probe_series_days(
        features,
        forecast_log.withColumn("at", F.explode(F.array("issued_at", target_at))),
        "at",
    )
    forecasts_df = _with_current_aqi(forecast_log, features).withColumn(
        "target_at", target_at
    )
    value_columns = ("predicted_aqi", "current_aqi", "actual_aqi")
    is_scored = " AND ".join(f"{name} IS NOT NULL" for name in value_columns)
    aligned_df = point_lookup(forecasts_df, features, "target_at", "actual_aqi")
    return aligned_df.selectExpr(
        *FORECAST_KEY, "target_at", *value_columns, f"{is_scored} AS is_scored"
    )


def scored_forecasts(forecast_log: DataFrame, features: DataFrame) -> DataFrame:
    """Return the aligned forecasts that can be scored. This is the ``scored_df`` input of the functions below."""
    return align_forecasts(forecast_log, features).filter("is_scored").drop("is_scored")


def regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R squared per city, model and horizon."""
    return scored_df.groupBy(*CITY_MODEL_KEY).agg(
        F.count("*").alias("n"), *stats.regression_scores("actual_aqi", "predicted_aqi")
    )


def best_model_per_horizon(scored_df: DataFrame) -> DataFrame:
    """Select the model with the highest R squared per city and horizon, and compare it to persistence on the same rows."""
    rank_window = Window.partitionBy("city_name", "horizon_hours").orderBy(
        F.desc("r2"), "model_name"
    )
    return (
        scored_df.groupBy("city_name", "horizon_hours", "model_name")
        .agg(
            F.count("*").alias("n"),
            stats.r2("actual_aqi", "predicted_aqi").alias("r2"),
            stats.r2("actual_aqi", "current_aqi").alias("persistence_r2"),
        )
        .filter("r2 IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
        .withColumn("beats_persistence", F.expr("r2 > persistence_r2"))
    )


def _with_half_labels(scored_df: DataFrame) -> DataFrame:
    """Split each city, model and horizon in half by issue time, with labels in ``actual_first`` and ``actual_second``."""
    numbered_df = number_by_time(scored_df, CITY_MODEL_KEY, "issued_at").selectExpr(
        "*", "2 * row_no <= n_rows + 1 AS is_first"
    )
    return numbered_df.selectExpr(
        "*",
        "IF(is_first, actual_aqi, NULL) AS actual_first",
        "IF(is_first, NULL, actual_aqi) AS actual_second",
    )


def error_drift(scored_df: DataFrame) -> DataFrame:
    """Compute the mean signed error, and the RMSE of the earlier and later halves, per city, model and horizon."""
    return (
        _with_half_labels(scored_df)
        .groupBy(*CITY_MODEL_KEY)
        .agg(
            F.count("*").alias("n"),
            F.expr("avg(predicted_aqi - actual_aqi) AS bias"),
            stats.rmse("actual_first", "predicted_aqi").alias("rmse_first"),
            stats.rmse("actual_second", "predicted_aqi").alias("rmse_second"),
        )
    )


def blend_sql(
    weight: float | str = BLEND_WEIGHT, current_column: str = "current_aqi"
) -> str:
    """Return SQL that blends ``predicted_aqi`` with persistence, using a fixed weight or a weight column."""
    return f"{current_column} + double({weight}) * (predicted_aqi - {current_column})"


def blend_fixed(scored_df: DataFrame, weight: float = BLEND_WEIGHT) -> DataFrame:
    """Compute RMSE and R squared for persistence, the model and their blend on the same rows, per model and horizon."""
    predictions = {
        "persistence": "current_aqi",
        "model": "predicted_aqi",
        "blend": blend_sql(weight),
    }
    metric_aggs = [
        metric("actual_aqi", prediction).alias(f"{metric.__name__}_{name}")
        for metric in (stats.rmse, stats.r2)
        for name, prediction in predictions.items()
    ]
    return scored_df.groupBy(*MODEL_KEY).agg(F.count("*").alias("n"), *metric_aggs)


def _sum_product_sql(left: str, right: str, condition: str) -> str:
    return f"sum({left} * {right}) FILTER (WHERE {condition})"


def _optimal_blend_weight(condition: str = "true") -> Column:
    """Return an aggregate for the least-squares blend weight clipped to [0, 1], or the default if no change is predicted."""
    numerator = _sum_product_sql(_PREDICTED_CHANGE, _ACTUAL_CHANGE, condition)
    denominator = _sum_product_sql(_PREDICTED_CHANGE, _PREDICTED_CHANGE, condition)
    return F.expr(
        f"IF({denominator} > 0, greatest(0D, least(1D, {numerator} / {denominator})), {BLEND_WEIGHT}D)"
    )


def monthly_weights(scored_df: DataFrame) -> DataFrame:
    """Fit a blend weight per model, horizon and ``month`` on the previous month's forecasts.

    Only forecasts whose target time also falls in the previous month are used, which prevents leakage
    from the month the weight applies to.
    """
    issue_month = clock.utc_month_start("issued_at")
    return (
        scored_df.filter(clock.utc_month_start("target_at") == issue_month)
        .groupBy(*MODEL_KEY, F.add_months(issue_month, 1).alias("month"))
        .agg(F.count("*").alias("n_evidence"), _optimal_blend_weight().alias("weight"))
    )


def blend_adaptive(scored_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Blend each forecast using its month's weight from ``monthly_weights``, falling back to the default weight."""
    return (
        scored_df.withColumn("month", clock.utc_month_start("issued_at"))
        .join(weights_df, [*MODEL_KEY, "month"], "left")
        .fillna({"n_evidence": 0, "weight": BLEND_WEIGHT})
        .select(*scored_df.columns, "n_evidence", "weight")
        .withColumn("blended_aqi", F.expr(blend_sql("weight")))
    )


def blend_validation(scored_df: DataFrame) -> DataFrame:
    """Fit a blend weight on the earlier half and evaluate it on the later half, per city, model and horizon.

    The blend error is a weighted sum of the model and persistence errors, so its sum of squares can be
    derived from three aggregates without a second pass once the weight is known.
    """
    model_error = "(predicted_aqi - actual_aqi)"
    persistence_error = f"(-{_ACTUAL_CHANGE})"
    error_pairs = {
        "model": (model_error, model_error),
        "mixed": (model_error, persistence_error),
        "persistence": (persistence_error, persistence_error),
    }
    blend_sse = "pow(weight, 2) * model + 2 * weight * (1 - weight) * mixed + pow(1 - weight, 2) * persistence"
    return (
        _with_half_labels(scored_df)
        .groupBy(*CITY_MODEL_KEY)
        .agg(
            F.count("actual_first").alias("n_validation"),
            F.count("actual_second").alias("n_test"),
            _optimal_blend_weight("is_first").alias("weight"),
            _optimal_blend_weight("NOT is_first").alias("test_weight"),
            *[
                F.expr(_sum_product_sql(*errors, "NOT is_first")).alias(name)
                for name, errors in error_pairs.items()
            ],
        )
        .filter("n_test > 0")
        .withColumn("rmse_blend", F.expr(f"sqrt(greatest({blend_sse}, 0D) / n_test)"))
        .withColumn("rmse_persistence", F.expr("sqrt(persistence / n_test)"))
        .drop(*error_pairs)
    )
