"""Queries that generate forecasts and alerts and evaluate logged forecasts."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import alerts, evaluation
from hazecast.plans import bulk_scoring, forecasting, promotion, system
from hazecast.queries.common import read_stored_features, create_warehouse_with_features
from hazecast.sources.inputs import read_responses, read_table
from hazecast.sources.scratch import materialize
from hazecast.sources.warehouse import Warehouse


def _read_log_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecast_log"), read_stored_features(
        spark, data_dir
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scored_forecasts(*_read_log_and_features(spark, data_dir))


def forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return each city's current AQI and three-day forecast."""
    registry_df = read_table(spark, data_dir, "model_versions")
    output_table = Warehouse.scratch(spark).table("forecasts")
    return forecasting.run_forecast(
        read_stored_features(spark, data_dir), registry_df, output_table
    )


def forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return at most one health alert per city."""
    return forecasting.run_alerts(
        forecast_latest(spark, data_dir), Warehouse.scratch(spark).table("alerts")
    )


def forecast_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of the forecasts, with labels, the dominant pollutant and model metrics."""
    registry_df = read_table(spark, data_dir, "model_versions")
    output_table = Warehouse.scratch(spark).table("dashboard")
    return forecasting.run_dashboard(
        read_stored_features(spark, data_dir), registry_df, output_table
    )


def score_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest forests with their feature pipelines, reload them and batch-score every stored hour."""
    features_df = read_stored_features(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    bulk_scoring.save_forecasters(
        read_table(spark, data_dir, "model_versions"), warehouse.forecasters
    )
    return bulk_scoring.run_bulk_scoring(
        features_df, warehouse.forecasters, warehouse.table("hourly_forecasts")
    )


def _run_serving_job(
    features_df: DataFrame, warehouse: Warehouse, model_name_template: str
) -> DataFrame:
    output_tables = warehouse.table("forecasts"), warehouse.table("alerts")
    return promotion.run_serving(
        features_df, warehouse.registry.entries(), model_name_template, *output_tables
    )


def blended_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted AQI delta models, then forecast using half of the predicted delta."""
    features_df = read_stored_features(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    promotion.run_blend_training(features_df, warehouse.registry)
    value_columns = ("current_aqi", "predicted_delta", "aqi", "category", "is_fallback")
    return _run_serving_job(features_df, warehouse, promotion.BLEND_NAME).select(
        "city_name", "horizon_hours", "issued_at", *value_columns
    )


def serve_blend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the blend, serve it from the registry and return each city's three forecasts and any alert."""
    features_df = read_stored_features(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    promotion.run_blend_training(features_df, warehouse.registry)
    return promotion.city_outlook(
        _run_serving_job(features_df, warehouse, promotion.BLEND_NAME),
        warehouse.table("alerts").read(),
    )


def promote_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each horizon's backtest winner in a copy of the registry and return their forecasts for every city."""
    features_df = read_stored_features(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.registry.add(read_table(spark, data_dir, "model_versions"))
    promotion.run_promotion(
        features_df, warehouse.registry, warehouse.table("reports/bakeoff")
    )
    return _run_serving_job(features_df, warehouse, promotion.WINNER_NAME).drop(
        "predicted_delta"
    )


def payloads_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on copies of the feature table and registry, and return its forecasts."""
    warehouse = create_warehouse_with_features(spark, data_dir)
    warehouse.registry.add(read_table(spark, data_dir, "model_versions"))
    requests_df = read_table(spark, data_dir, "backfill_requests")
    source_names = ("pollution_archive", "weather_archive", "live_polls")
    return system.run_all(
        requests_df,
        *[read_responses(spark, data_dir, name) for name in source_names],
        warehouse
    )


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged forecast to the observed AQI at its issue time and target time."""
    return evaluation.align_forecasts(*_read_log_and_features(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the logged forecasts per city, model and horizon."""
    return evaluation.regression_metrics(_load_scored_forecasts(spark, data_dir))


def best_model_per_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged model per city and horizon, and whether it beats the persistence baseline."""
    return evaluation.best_model_per_horizon(_load_scored_forecasts(spark, data_dir))


def error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias and error drift of the logged forecasts."""
    return evaluation.error_drift(
        materialize(_load_scored_forecasts(spark, data_dir), "scored")
    )


def blend_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model, the persistence baseline and their equal-weight blend."""
    return evaluation.blend_fixed(_load_scored_forecasts(spark, data_dir))


def blend_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each logged forecast with persistence using a weight estimated from the previous month."""
    scored_df = materialize(_load_scored_forecasts(spark, data_dir), "scored")
    blended_df = evaluation.blend_adaptive(
        scored_df, materialize(evaluation.monthly_weights(scored_df), "weights")
    )
    return blended_df.select(
        *evaluation.FORECAST_KEY, "n_evidence", "weight", "blended_aqi"
    )


def blend_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a blend weight on earlier forecasts and validate it on later ones."""
    return evaluation.blend_validation(
        materialize(_load_scored_forecasts(spark, data_dir), "scored")
    )


def worst_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert that each logged forecast would have raised."""
    return alerts.replay_alerts(
        evaluation.issued_forecasts(*_read_log_and_features(spark, data_dir))
    )


def alert_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged forecasts' hits, misses, false alarms and correctly predicted onsets at each severity."""
    return alerts.verify_alerts(_load_scored_forecasts(spark, data_dir))
