"""Experiments that split, fit and score each city independently."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import stats
from hazecast.models import per_city
from hazecast.operators.features import LEVEL, build_feature_rows, target_column
from hazecast.operators.splits import series_split_sql, split_column
from hazecast.schema import HORIZONS, SERIES_KEY

_CITY_HORIZON_KEY = (*SERIES_KEY, "horizon_hours")


def _build_city_splits(features: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Stack the labelled rows of all horizons, splitting each city and horizon independently."""
    horizon_structs = ", ".join(
        f"struct({h} AS horizon_hours, {target_column(h)} AS {LEVEL}, {series_split_sql(target_column(h), h)} AS split)"
        for h in horizons
    )
    complete_df = build_feature_rows(features, horizons).filter("is_complete")
    stacked_df = complete_df.selectExpr(
        "*", f"array({horizon_structs}) AS frames"
    ).selectExpr(*complete_df.columns, "inline(frames)")
    return stacked_df.filter(f"{LEVEL} IS NOT NULL")


def persistence_scores(
    features: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Score the persistence baseline (no change in AQI) on the test rows per city and horizon."""
    test_df = _build_city_splits(features, horizons).filter("split = 'test'")
    return test_df.groupBy(*_CITY_HORIZON_KEY).agg(
        F.count("*").alias("n_test"), *stats.regression_scores(LEVEL, "aqi")
    )


def delta_target_trial(
    features: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compare the RMSE of a level target, a delta target and persistence per city and horizon."""
    prediction_columns = {
        "level": "predicted_aqi",
        "delta": "predicted_via_delta",
        "persistence": "aqi",
    }
    rmse_columns = [
        stats.rmse(LEVEL, prediction).alias(f"rmse_{method}")
        for method, prediction in prediction_columns.items()
    ]
    labels = {horizon: target_column(horizon) for horizon in horizons}
    split_exprs = [
        f"nvl2({label}, {series_split_sql(label, h)}, NULL) AS {split_column(h)}"
        for h, label in labels.items()
    ]
    # The rows are already grouped by city. Duplicating them per horizon would re-sort them with all feature columns.
    split_df = (
        build_feature_rows(features, horizons)
        .filter("is_complete")
        .selectExpr("*", *split_exprs)
    )
    return (
        per_city.city_ridge(split_df, horizons=list(labels))
        .filter("n_train > 0")
        .groupBy(*_CITY_HORIZON_KEY, "n_train")
        .agg(F.count("*").alias("n_test"), *rmse_columns)
    )


def candidate_scores(
    split_df: DataFrame, candidates: Mapping[str, per_city.Candidate]
) -> DataFrame:
    """Compute test scores of each user-supplied forecasting function for every city with training rows."""
    return (
        per_city.city_candidates(split_df, candidates)
        .filter("NOT is_fallback")
        .groupBy(*SERIES_KEY, "candidate", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            *stats.regression_scores(LEVEL, "predicted_aqi"),
        )
    )
