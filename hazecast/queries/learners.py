"""Two example user-defined learners for ``hazecast.plans.user_models``."""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.models.ridge import fit_ridge
from hazecast.models.trials import Trial
from hazecast.operators.features import target_column

REDUCED_FEATURES = ("aqi", "aqi_rmean_24", "aqi_rmean_72", "pressure")

_HOUR_OF_WEEK = "int(24 * day_of_week + hour)"


def _make_sql_predictor(prediction_expr: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {prediction_expr} AS prediction FROM __THIS__"
    )


def short_ridge(train: DataFrame) -> SQLTransformer:
    """Fit a ridge regression on the current AQI, its rolling means and pressure."""
    all_rows_trial = Trial(0, "true", "false", features=REDUCED_FEATURES)
    [model] = fit_ridge(
        train.withColumnRenamed("label", target_column(all_rows_trial.horizon)),
        [all_rows_trial],
    )
    return _make_sql_predictor(
        " + ".join(
            [
                f"{model.intercept!r}D",
                *[f"{w!r}D * {name}" for name, w in model.weights.items()],
            ]
        )
    )


def weekly_change(train: DataFrame) -> SQLTransformer:
    """Fit a model that adds the mean delta for the hour of the week to the current AQI, or zero for unseen hours."""
    mean_delta_by_hour = dict(
        train.groupBy(F.expr(_HOUR_OF_WEEK)).agg(F.expr("avg(label - aqi)")).collect()
    )
    delta_literals = ", ".join(
        f"{mean_delta_by_hour.get(hour, 0.0)!r}D" for hour in range(7 * 24)
    )
    return _make_sql_predictor(f"aqi + array({delta_literals})[{_HOUR_OF_WEEK}]")
