"""Queries that fit, compare, publish and explain models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.models import ensembles, per_city, serving
from hazecast.models.ridge import ridge
from hazecast.models.trials import Model, supervised_set
from hazecast.operators.features import LEVEL, training_frame
from hazecast.operators.grid import continuous_series
from hazecast.operators.splits import purged_split
from hazecast.plans import city_trials, reports, training, tree_exports, user_models
from hazecast.queries import learners
from hazecast.queries.common import read_stored_features, snap_to_zero
from hazecast.schema import DEFAULT_HORIZON, HORIZONS, PRIMARY_KEY
from hazecast.sources import registry
from hazecast.sources.inputs import read_table
from hazecast.sources.scratch import materialize
from hazecast.sources.warehouse import Warehouse

_PREDICTION_COLUMNS = (*PRIMARY_KEY, LEVEL, "predicted_aqi")
_CANDIDATES = {"train_mean": per_city.train_mean, "hour_median": per_city.hour_median}


def _get_pooled_predictions(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    with supervised_set(
        read_stored_features(spark, data_dir), [DEFAULT_HORIZON]
    ) as dataset:
        return materialize(
            model(dataset.rows, dataset.holdouts()).select(*_PREDICTION_COLUMNS),
            "predictions",
        )


def _get_city_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return purged_split(training_frame(read_stored_features(spark, data_dir)))


def _retrain(spark: SparkSession, data_dir: str, horizons: Sequence[int]) -> DataFrame:
    scratch_registry = Warehouse.scratch(spark).registry
    scratch_registry.add(read_table(spark, data_dir, "model_versions"))
    published_df = training.run_retraining(
        read_stored_features(spark, data_dir), scratch_registry, horizons
    )
    return published_df.select(
        "name",
        "version",
        "horizon_hours",
        *registry.ROW_COUNT_COLUMNS,
        *registry.METRIC_COLUMNS
    )


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the persistence baseline's metrics per city and horizon."""
    return city_trials.persistence_scores(read_stored_features(spark, data_dir))


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 72-hour holdout predictions from a ridge regression pooled across all cities."""
    return _get_pooled_predictions(spark, data_dir, ridge)


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 72-hour holdout predictions from a random forest pooled across all cities."""
    return _get_pooled_predictions(spark, data_dir, ensembles.random_forest)


def gradient_boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 72-hour holdout predictions from gradient-boosted trees pooled across all cities."""
    return _get_pooled_predictions(spark, data_dir, ensembles.gradient_boosting)


def export_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and return the nodes of 300 regularised boosted trees that predict the 72-hour AQI delta."""
    output_table = Warehouse.scratch(spark).table("models/boosted_trees")
    return tree_exports.run_boosted_export(
        read_stored_features(spark, data_dir), output_table
    )


def grow_full_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the 72-hour forest with no depth limit, and return each tree's size and the error by tree count."""
    warehouse = Warehouse.scratch(spark)
    output_tables = warehouse.table("models/full_forest"), warehouse.table(
        "reports/full_forest"
    )
    return tree_exports.run_full_forest(
        read_stored_features(spark, data_dir), *output_tables
    )


def city_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 72-hour holdout predictions from one ridge regression per city."""
    return per_city.city_ridge(_get_city_splits(spark, data_dir)).select(
        *_PREDICTION_COLUMNS, "is_fallback"
    )


def mlp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 72-hour holdout predictions from one small neural network per city."""
    return per_city.city_network(_get_city_splits(spark, data_dir)).select(
        *_PREDICTION_COLUMNS, "epochs", "is_fallback"
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 72-hour holdout predictions from one univariate ARIMA(2,1,2) model per city."""
    series_df = continuous_series(read_stored_features(spark, data_dir))
    predictions_df = per_city.city_arima(_get_city_splits(spark, data_dir), series_df)
    return predictions_df.select(
        *_PREDICTION_COLUMNS, "origin_at", "steps_ahead", "is_fallback"
    )


def arima_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(2,1,2) per city by exact maximum likelihood and return its coefficients, likelihood and 72-hour forecast."""
    return per_city.arima_report(
        _get_city_splits(spark, data_dir),
        continuous_series(read_stored_features(spark, data_dir)),
    )


def custom_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city metrics for two custom candidate models defined as plain functions."""
    return city_trials.candidate_scores(_get_city_splits(spark, data_dir), _CANDIDATES)


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the leaderboard job to rank the two custom candidates against ridge and persistence across all cities."""
    output_table = Warehouse.scratch(spark).table("reports/leaderboard")
    return training.run_leaderboard(
        read_stored_features(spark, data_dir),
        output_table,
        ["Ridge", "Persistence"],
        _CANDIDATES,
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comparison job to evaluate four models against the persistence baseline at the 72-hour horizon."""
    output_table = Warehouse.scratch(spark).table("reports/comparison")
    return training.run_comparison(read_stored_features(spark, data_dir), output_table)


def train_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new 72-hour forest to a copy of the registry and return its entry."""
    return _retrain(spark, data_dir, [DEFAULT_HORIZON])


def multi_horizon_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new forest for each horizon to a copy of the registry and return their entries."""
    return _retrain(spark, data_dir, HORIZONS)


def publish_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two user-defined learners across all cities and publish the better one to a copy of the registry."""
    warehouse = Warehouse.scratch(spark)
    warehouse.registry.add(read_table(spark, data_dir, "model_versions"))
    outputs = warehouse.registry, warehouse.table("reports/user_models")
    custom_learners = {
        "short_ridge": learners.short_ridge,
        "weekly_change": learners.weekly_change,
    }
    return user_models.run_user_models(
        read_stored_features(spark, data_dir), *outputs, custom_learners
    )


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each registered model."""
    latest_df = registry.get_latest_versions(
        read_table(spark, data_dir, "model_versions").drop("nodes")
    )
    return latest_df.select(
        "name",
        "model_id",
        "version",
        "n_versions",
        "registered_at",
        *registry.METRIC_COLUMNS
    )


def stale_retrains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag registered model versions whose metrics are unchanged from the previous version."""
    return registry.stale_retrains(read_table(spark, data_dir, "model_versions"))


def audit_served_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job to compare each registered forest's actual serving error with its registered metrics."""
    registry_df = read_table(spark, data_dir, "model_versions")
    output_table = Warehouse.scratch(spark).table("reports/audit")
    return reports.run_audit(
        read_stored_features(spark, data_dir), registry_df, output_table
    )


def explain_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explanation job to fit the 72-hour forest and rank its features by importance."""
    output_table = Warehouse.scratch(spark).table("reports/feature_importance")
    return training.run_explanation(read_stored_features(spark, data_dir), output_table)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for each holdout prediction of the registered 72-hour forest."""
    with supervised_set(
        read_stored_features(spark, data_dir), [DEFAULT_HORIZON]
    ) as dataset:
        attributions_df = training.explain_registered(
            dataset, read_table(spark, data_dir, "model_versions")
        )
        return materialize(snap_to_zero(attributions_df), "attributions")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the registered 72-hour forest by mean absolute SHAP value."""
    with supervised_set(
        read_stored_features(spark, data_dir), [DEFAULT_HORIZON]
    ) as dataset:
        attributions_df = training.explain_registered(
            dataset, read_table(spark, data_dir, "model_versions")
        )
        return materialize(serving.feature_importance(attributions_df), "importance")
