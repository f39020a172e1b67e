"""Backtests that estimate a model's production performance and the factors that affect it.

Each takes a ``SupervisedSet`` and any model that follows the interface in ``hazecast.models.trials``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock, stats
from hazecast.models.changes import ModelSettings
from hazecast.models.ridge import ridge
from hazecast.models.trials import (
    Model,
    SupervisedSet,
    Trial,
    with_trial_metadata,
    persistence,
    run_models,
    score_trials,
    union_predictions,
)
from hazecast.operators import evaluation
from hazecast.operators.features import (
    CLOCK_FEATURES,
    DELTA,
    FEATURES,
    FUTURE_WEATHER,
    HISTORY_FEATURES,
    LEVEL,
    future_weather_columns,
    target_column,
)
from hazecast.operators.ordering import number_rows
from hazecast.operators.splits import SplitCutoff, count_labels_by_hour
from hazecast.parallel import parallel_map
from hazecast.schema import POLLUTANTS, SERIES_KEY, WEATHER_COLUMNS
from hazecast.sources.scratch import materialize_lookup_table, materialize, staged

FOLDS = 12
TRAILING_MONTHS = (3, 6, 12, 24, 48)
TRAINING_SHARES = (
    ("oldest", 25),
    ("oldest", 50),
    ("oldest", 75),
    ("oldest", 100),
    ("newest", 10),
)

RIDGE_AND_BASELINE: Mapping[str, Model] = {"Ridge": ridge, "Persistence": persistence}
ALL_MODELS: Mapping[str, Model] = ModelSettings().models()


def _features_without(excluded: Sequence[str]) -> tuple[str, ...]:
    return tuple(name for name in FEATURES if name not in excluded)


FEATURE_VARIANTS = {
    "no_weather": _features_without(WEATHER_COLUMNS),
    "no_pollutants": _features_without(POLLUTANTS),
    "no_history": _features_without(HISTORY_FEATURES),
    "no_clock": _features_without(CLOCK_FEATURES),
    "with_calendar": (*FEATURES, "day", "month"),
}


def _slot_to_timestamp(slot: int) -> pd.Timestamp:
    return pd.Timestamp(slot * clock.SECONDS_PER_HOUR, unit="s", tz="UTC")


def _timestamp_to_slot(timestamp: pd.Timestamp) -> int:
    return int(timestamp.timestamp()) // clock.SECONDS_PER_HOUR


def _score_model(
    df: DataFrame, trials: Sequence[Trial], model: Model, **tag_types: str
) -> DataFrame:
    return score_trials({"": model(df, trials)}, trials, **tag_types).drop("model")


def _r2_gain_over(baseline_condition: str) -> Column:
    """Return the R-squared gain over the row of the same horizon that matches the SQL ``baseline_condition``."""
    return F.expr(
        f"r2 - max(IF({baseline_condition}, r2, NULL)) OVER (PARTITION BY horizon_hours)"
    )


def monthly_folds(data: SupervisedSet, folds: int = FOLDS) -> list[Trial]:
    """Build a trial for each horizon's last ``folds`` calendar months, trained on all data known at month start."""
    trials = []
    for cutoff in data.cuts:
        last_month = _slot_to_timestamp(cutoff.last_slot).replace(day=1, hour=0)
        for month in (
            last_month - pd.DateOffset(months=offset)
            for offset in reversed(range(folds))
        ):
            start = _timestamp_to_slot(month)
            end = _timestamp_to_slot(month + pd.DateOffset(months=1))
            train_filter = f"slot < {start - cutoff.horizon}"
            test_filter = f"slot >= {start} AND slot < {end}"
            trials.append(
                Trial(
                    cutoff.horizon,
                    train_filter,
                    test_filter,
                    DELTA,
                    tags={"fold_start": month.isoformat()},
                )
            )
    return data.sized(trials)


def walk_forward(
    data: SupervisedSet,
    models: Mapping[str, Model] = RIDGE_AND_BASELINE,
    folds: int = FOLDS,
) -> DataFrame:
    """Run walk-forward validation with monthly retraining and return the scores for each month.

    A single fixed split mostly measures robustness to years of drift, which a regularly retrained
    production model never encounters.
    """
    trials = monthly_folds(data, folds)
    scores = score_trials(
        run_models(data.rows, trials, models), trials, fold_start="timestamp"
    )
    return scores.select(
        "horizon_hours", "fold_start", "model", "n_train", "n_test", "rmse", "mae", "r2"
    )


def walk_forward_comparison(
    data: SupervisedSet,
    models: Mapping[str, Model] = ALL_MODELS,
    blend_model_name: str = "GradientBoosting",
    weight: float = evaluation.BLEND_WEIGHT,
    folds: int = FOLDS,
) -> DataFrame:
    """Score each model, plus a blend of ``blend_model_name`` with persistence, pooled over all monthly folds."""
    trials = monthly_folds(data, folds)
    predictions = run_models(data.rows, trials, models)
    predictions["Blend"] = predictions[blend_model_name].withColumn(
        "predicted_aqi", F.expr(evaluation.blend_sql(weight, "aqi"))
    )
    return (
        with_trial_metadata(union_predictions(predictions), trials)
        .groupBy("horizon_hours", "model")
        .agg(
            F.count_distinct("trial").cast("int").alias("n_folds"),
            F.count("*").alias("n_test"),
            *stats.regression_scores(LEVEL, "predicted_aqi"),
        )
    )


def walk_forward_blends(
    data: SupervisedSet, model: Model = ridge, folds: int = FOLDS
) -> DataFrame:
    """Compare a monthly retrained model, persistence, and their fixed and adaptive blends per horizon.

    The fixed blend is 50/50, and the adaptive blend uses the previous month's best weight. If they score
    about the same, the gain does not come from tuning the weight.
    """
    trials = monthly_folds(data, folds)
    # Materialize the predictions because they are read twice: to fit the weights and to apply them.
    predictions = materialize(model(data.rows, trials).drop(*SERIES_KEY), "predictions")
    scored_df = (
        with_trial_metadata(predictions, trials)
        .withColumnsRenamed(
            {"timestamp": "issued_at", "aqi": "current_aqi", LEVEL: "actual_aqi"}
        )
        .withColumns(
            {
                "model_name": F.lit("model"),
                "target_at": clock.add_hours("issued_at", F.col("horizon_hours")),
            }
        )
    )
    methods = {
        "persistence": "current_aqi",
        "model": "predicted_aqi",
        "fixed_blend": evaluation.blend_sql(),
        "adaptive_blend": "blended_aqi",
    }
    stack_args = ", ".join(
        f"'{name}', {forecast}" for name, forecast in methods.items()
    )
    return (
        evaluation.blend_adaptive(
            scored_df,
            materialize_lookup_table(evaluation.monthly_weights(scored_df), "weights"),
        )
        .selectExpr(
            "horizon_hours",
            "actual_aqi",
            f"stack({len(methods)}, {stack_args}) AS (method, forecast)",
        )
        .groupBy("horizon_hours", "method")
        .agg(
            F.count("*").alias("n_test"),
            *stats.regression_scores("actual_aqi", "forecast"),
        )
    )


def compare_models_by_horizon(
    data: SupervisedSet, models: Mapping[str, Model] = ALL_MODELS
) -> DataFrame:
    """Score every model on each horizon's holdout, adding its gain over persistence and flagging the best model."""
    trials = data.holdouts()
    rank_window = Window.partitionBy("horizon_hours").orderBy(F.desc("r2"), "model")
    return (
        score_trials(run_models(data.rows, trials, models), trials)
        .select("horizon_hours", "model", "n_train", "n_test", "rmse", "mae", "r2")
        .withColumns(
            {
                "r2_gain": _r2_gain_over("model = 'Persistence'"),
                "is_best": F.row_number().over(rank_window) == 1,
            }
        )
    )


def window_trial(cutoff: SplitCutoff, months: int) -> Trial:
    """Build a delta-target trial trained on the last ``months`` before the test period; 0 means all history."""
    start_slot = _timestamp_to_slot(
        _slot_to_timestamp(cutoff.test_slot) - pd.DateOffset(months=months)
    )
    train_filter = (
        f"{cutoff.train} AND slot >= {start_slot}" if months else cutoff.train
    )
    return Trial.of(
        cutoff, train=train_filter, label=DELTA, tags={"window_months": months}
    )


def trailing_window_sweep(
    data: SupervisedSet, model: Model = ridge, windows: Sequence[int] = TRAILING_MONTHS
) -> DataFrame:
    """Score the model trained on only the last ``window_months`` before the test period; 0 means all history."""
    trials = [
        window_trial(cutoff, months) for cutoff in data.cuts for months in (0, *windows)
    ]
    return _score_model(data.rows, data.sized(trials), model, window_months="int")


def _rank_cutoff_predicates(
    df: DataFrame, horizon: int, ranks: set[int]
) -> dict[int, str]:
    """Map each rank N to a SQL predicate that selects the first N labelled rows, ordered by time and then city.

    Cumulative hourly counts identify the hour containing each rank, so only the cities in those hours are sorted.
    """
    label = target_column(horizon)
    hourly_counts = count_labels_by_hour(df, {horizon: label}).withColumn(
        "rank", F.explode(F.lit(sorted(ranks)))
    )
    rank_positions = (
        hourly_counts.where("rank > upto - n AND rank <= upto")
        .selectExpr("rank", "slot", "rank - upto + n")
        .collect()
    )
    boundary_hours_df = df.where(
        F.isnotnull(label) & F.col("slot").isin([slot for _, slot, _ in rank_positions])
    )
    # Range partition boundaries are sampled and can change on recomputation, so materialize before counting.
    partitioned_df = boundary_hours_df.select("slot", *SERIES_KEY).repartitionByRange(
        "slot", *SERIES_KEY
    )
    with staged(
        partitioned_df.withColumn("slice", F.spark_partition_id()), "city-order"
    ) as staged_df:
        boundary_filter = " OR ".join(
            f"slot = {slot} AND row_no = {row_no}" for _, slot, row_no in rank_positions
        )
        boundary_rows = (
            number_rows(staged_df, ["slot"], "city_name", F.col("slice"))
            .where(boundary_filter)
            .collect()
        )
    city_hex_by_position = {
        (row.slot, row.row_no): row.city_name.encode().hex() for row in boundary_rows
    }
    return {
        rank: f"slot < {slot} OR slot = {slot} AND binary(city_name) <= X'{city_hex_by_position[slot, row_no]}'"
        for rank, slot, row_no in rank_positions
    }


def _training_fraction_trials(
    df: DataFrame, cutoff: SplitCutoff, shares: Sequence[tuple[str, int]]
) -> list[Trial]:
    sizes = {
        (side, percent): cutoff.n_train * percent // 100 for side, percent in shares
    }
    ranks = {
        share: size if share[0] == "oldest" else cutoff.n_train - size
        for share, size in sizes.items()
        if size
    }
    interior_ranks = set(ranks.values()) - {0, cutoff.n_train}
    predicates = {
        0: "false",
        cutoff.n_train: cutoff.train,
        **(
            _rank_cutoff_predicates(df, cutoff.horizon, interior_ranks)
            if interior_ranks
            else {}
        ),
    }
    return [
        Trial.of(
            cutoff,
            train=(
                predicates[rank]
                if side == "oldest"
                else f"{cutoff.train} AND NOT ({predicates[rank]})"
            ),
            n_train=sizes[side, percent],
            tags={"side": side, "share_pct": percent},
        )
        for (side, percent), rank in ranks.items()
    ]


def learning_curve(
    data: SupervisedSet,
    model: Model = ridge,
    shares: Sequence[tuple[str, int]] = TRAINING_SHARES,
) -> DataFrame:
    """Score the model trained on only the ``oldest`` or ``newest`` percentage of the training rows."""
    trials = [
        trial
        for cutoff in data.cuts
        for trial in _training_fraction_trials(data.rows, cutoff, shares)
    ]
    return _score_model(data.rows, trials, model, side="string", share_pct="int")


def feature_ablation(
    data: SupervisedSet,
    model: Model = ridge,
    variants: Mapping[str, Sequence[str]] = FEATURE_VARIANTS,
) -> DataFrame:
    """Score each feature set variant and report its R-squared change relative to the ``full`` set."""
    trials = [
        trial
        for name, features in {"full": FEATURES, **variants}.items()
        for trial in data.holdouts(
            features=tuple(features),
            tags={"variant": name, "n_features": len(features)},
        )
    ]
    calendar_columns = {
        name: part.cast("double")
        for name, part in clock.calendar_parts().items()
        if name not in FEATURES
    }
    scores = _score_model(
        data.rows.withColumns(calendar_columns),
        trials,
        model,
        variant="string",
        n_features="int",
    )
    return scores.drop("n_train", "n_test").withColumn(
        "r2_change", _r2_gain_over("variant = 'full'")
    )


def future_weather_trial(data: SupervisedSet, model: Model = ridge) -> DataFrame:
    """Score the model with and without target-hour weather, on the rows where it is available.

    Observed weather acts as a perfect forecast, so the gain is an upper bound for a real forecast.
    ``data`` must have been built with ``future_weather_at`` set to its horizon.
    """
    data_with_weather = SupervisedSet(
        data.rows.dropna(subset=list(FUTURE_WEATHER)), data.horizons
    )
    return feature_ablation(
        data_with_weather, model, {"with_future_weather": (*FEATURES, *FUTURE_WEATHER)}
    )


def future_weather_by_horizon(data: SupervisedSet, model: Model = ridge) -> DataFrame:
    """Run ``future_weather_trial`` per horizon. ``data`` must be built with all horizons in ``future_weather_at``."""

    def score_horizon(horizon: int) -> DataFrame:
        df = data.rows.withColumnsRenamed(
            dict(zip(future_weather_columns(horizon), FUTURE_WEATHER))
        )
        return future_weather_trial(SupervisedSet(df, [horizon]), model)

    scores = parallel_map(data.rows.sparkSession, score_horizon, data.horizons)
    return reduce(lambda left, right: left.unionByName(right), scores)


def leakage_report(data: SupervisedSet, model: Model = ridge) -> DataFrame:
    """Compare scores with and without purging per horizon to measure the inflation caused by label leakage."""
    trials = data.holdouts(tags={"fit": "purged"})
    trials += [
        Trial.of(
            cutoff,
            train=f"NOT {cutoff.test}",
            n_train=cutoff.n_train + cutoff.n_purged,
            tags={"fit": "unpurged"},
        )
        for cutoff in data.cuts
        if cutoff.n_train
    ]
    metric_columns = [
        F.expr(f"max(IF(fit = '{fit}', {metric}, NULL)) AS {metric}_{fit}")
        for fit in ("purged", "unpurged")
        for metric in ("n_train", "rmse", "r2")
    ]
    return (
        _score_model(data.rows, trials, model, fit="string")
        .groupBy("horizon_hours", "n_test")
        .agg(*metric_columns)
        .selectExpr(
            "horizon_hours",
            "n_train_purged AS n_train",
            "n_train_unpurged - n_train_purged AS n_purged",
            "n_test",
            "rmse_purged",
            "r2_purged",
            "rmse_unpurged",
            "r2_unpurged",
            "r2_unpurged - r2_purged AS r2_inflation",
        )
    )
