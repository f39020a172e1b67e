"""Wrap random forests, boosted trees and MLlib regressors as experiment models, fitted on all cities together."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.models.boosting import BoostingSettings, fit_boosting
from hazecast.models.forest import ForestSettings, fit_forests
from hazecast.models.serving import Forests
from hazecast.models.trials import (
    HELD_OUT_COLUMNS,
    Model,
    Trial,
    get_trial_features,
    held_out,
    persistence,
)
from hazecast.parallel import parallel_map
from hazecast.schema import TREE_NODE_SCHEMA
from hazecast.sources.scratch import create_scratch_folder

TreeSettings = ForestSettings | BoostingSettings


def rescale_to_tree_mean(boosted_nodes: DataFrame, by: str = "trial") -> DataFrame:
    """Rescale leaf values so that each boosted model predicts the mean of its trees, like a random forest."""
    n_trees = F.max("tree_no").over(Window.partitionBy(by)) + 1
    rescaled_df = boosted_nodes.withColumn(
        "leaf_value", F.col("base_value") + n_trees * F.col("leaf_value")
    )
    return rescaled_df.select(by, *TREE_NODE_SCHEMA.names)


def fit(settings: TreeSettings, rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Fit one model per trial and return its nodes in the registry schema. All trials share each pass over the rows."""
    if isinstance(settings, BoostingSettings):
        return rescale_to_tree_mean(fit_boosting(rows, trials, settings))
    return fit_forests(rows, trials, settings).select("trial", *TREE_NODE_SCHEMA.names)


def predict(nodes: DataFrame, rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Score each trial's test rows with its fitted model."""
    if not trials:
        return persistence(rows, trials)
    scored_df = Forests(nodes, by="trial", features=get_trial_features(trials)).predict(
        held_out(rows, trials), HELD_OUT_COLUMNS
    )
    anchor_sql = f"get(array({', '.join(trial.anchor for trial in trials)}), trial)"
    return scored_df.selectExpr(
        *HELD_OUT_COLUMNS, f"{anchor_sql} + predicted_aqi AS predicted_aqi"
    )


def make_tree_model(settings: TreeSettings) -> Model:
    def fit_predict(rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        return predict(fit(settings, rows, trials), rows, trials)

    return fit_predict


random_forest = make_tree_model(ForestSettings())
gradient_boosting = make_tree_model(BoostingSettings())


def make_mllib_model(make_estimator: Callable[[], Estimator]) -> Model:
    """Wrap an MLlib regressor as an experiment model. Each trial is fitted separately."""

    def fit_predict(rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        empty_df = persistence(rows, [])
        if not trials:
            return empty_df
        scratch_dir = create_scratch_folder(rows.sparkSession, "predictions")

        # Write predictions per trial, so that downstream tasks do not have to deserialize every fitted model.
        def run_trial(trial_id: int) -> str:
            trial = trials[trial_id]
            path = (scratch_dir / str(trial_id)).path
            features_df = rows.withColumn(
                "features", array_to_vector(F.array(*trial.features))
            )
            train_df = features_df.filter(trial.is_train).selectExpr(
                "features", f"{trial.label_value} AS label"
            )
            scored_df = (
                make_estimator().fit(train_df).transform(held_out(features_df, [trial]))
            )
            trial_df = scored_df.withColumn("trial", F.lit(trial_id))
            trial_df.selectExpr(
                *HELD_OUT_COLUMNS, f"{trial.anchor} + prediction AS predicted_aqi"
            ).write.parquet(path)
            return path

        paths = parallel_map(rows.sparkSession, run_trial, range(len(trials)))
        return rows.sparkSession.read.schema(empty_df.schema).parquet(*paths)

    return fit_predict
