"""Evaluate each registered forest model over the period in which it was being served."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import stats
from hazecast.models.serving import Forests
from hazecast.models.trials import SupervisedSet
from hazecast.operators.features import LEVEL, target_column
from hazecast.schema import PRIMARY_KEY
from hazecast.sources.registry import FOREST_NAME_FORMAT, get_entries_by_horizon
from hazecast.sources.scratch import materialize_lookup_table


def _get_serving_periods(forests_df: DataFrame) -> DataFrame:
    """Return each model's serving period, from its registration until a higher version of that name is registered."""
    higher_versions = (
        Window.partitionBy("name")
        .orderBy(F.desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replaced_at = F.min("registered_at").over(higher_versions).alias("replaced_at")
    return forests_df.select("model_id", "horizon_hours", "registered_at", replaced_at)


def _unpivot_horizons(df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    stack_args = ", ".join(
        f"{horizon}, {target_column(horizon)}" for horizon in horizons
    )
    return df.selectExpr(
        "*", f"stack({len(horizons)}, {stack_args}) AS (horizon_hours, {LEVEL})"
    ).dropna(subset=LEVEL)


def audit_served_models(
    dataset: SupervisedSet, registry_entries: DataFrame
) -> DataFrame:
    """Return each registered forest's metrics on the rows it served, with its registered and persistence baseline RMSE.

    A forest without nodes falls back to predicting the current AQI. A forest that served no rows has ``n`` = 0 and
    null metrics.
    """
    forests_df = get_entries_by_horizon(
        registry_entries, FOREST_NAME_FORMAT, dataset.horizons
    )
    labeled_df = _unpivot_horizons(dataset.rows, dataset.horizons)
    # Evaluate the range condition on the distinct hours only, so that the full dataset can use an equi-join.
    hours_df = (
        labeled_df.select("horizon_hours", "timestamp")
        .distinct()
        .join(_get_serving_periods(forests_df), "horizon_hours")
    )
    active_df = hours_df.filter(
        "timestamp >= registered_at AND (timestamp < replaced_at OR replaced_at IS NULL)"
    )
    schedule_df = materialize_lookup_table(
        active_df.select("horizon_hours", "timestamp", "model_id"), "serving-schedule"
    )

    nodes_df = forests_df.join(schedule_df, "model_id", "left_semi").selectExpr(
        "model_id", "inline(nodes)"
    )
    served_df = labeled_df.join(schedule_df, ["horizon_hours", "timestamp"])
    metrics_df = (
        Forests(nodes_df, by="model_id")
        .predict(served_df, [*PRIMARY_KEY, "model_id", "aqi", LEVEL])
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n"),
            *stats.regression_scores(LEVEL, "coalesce(predicted_aqi, aqi)"),
            stats.rmse(LEVEL, "aqi").alias("rmse_persistence"),
        )
    )
    registry_columns = (
        "model_id",
        "name",
        "version",
        "horizon_hours",
        "registered_at",
        "rmse AS registered_rmse",
    )
    return (
        forests_df.selectExpr(*registry_columns)
        .join(metrics_df, "model_id", "left")
        .fillna({"n": 0})
        .drop("model_id")
    )
