import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from hazecast.operators.features import LEVEL, training_frame
from hazecast.operators.splits import purged_split
from hazecast.plans.city_trials import candidate_scores
from hazecast.queries import models
from hazecast.schema import PRIMARY_KEY
from tests import builders as build
from tests.brute_force import split_train_test, load_split_frames
from tests.compare import assert_frames_match, assert_same_table, sql_result, to_pandas


def simulate_arima(coefficients, shocks):
    ar1, ar2, ma1, ma2 = coefficients
    diffs, shocks = [0.0, 0.0], [0.0, 0.0, *shocks]
    for t in range(2, len(shocks)):
        diffs.append(
            ar1 * diffs[-1]
            + ar2 * diffs[-2]
            + shocks[t]
            + ma1 * shocks[t - 1]
            + ma2 * shocks[t - 2]
        )
    return 100 + np.cumsum(diffs[1:])


def dense_gaussian(diffs, coefficients, sigma2, steps=0):
    """Return the Gaussian log-likelihood and forecast of a differenced series, using its full covariance matrix."""
    ar1, ar2, ma1, ma2 = coefficients
    transition = np.array([[ar1, 1, 0], [ar2, 0, 1], [0, 0, 0]])
    loading = np.array([1, ma1, ma2])
    n = len(diffs)
    state_cov = np.linalg.solve(
        np.eye(9) - np.kron(transition, transition),
        sigma2 * np.outer(loading, loading).ravel(),
    ).reshape(3, 3)
    autocov = np.array(
        [
            (np.linalg.matrix_power(transition, lag) @ state_cov)[0, 0]
            for lag in range(n + steps)
        ]
    )
    covariance = autocov[np.abs(np.subtract.outer(np.arange(n + steps), np.arange(n)))]
    weights = np.linalg.solve(covariance[:n], diffs)
    return (
        -(np.linalg.slogdet(2 * np.pi * covariance[:n])[1] + diffs @ weights) / 2,
        covariance[n:] @ weights,
    )


TRUE_COEFFICIENTS = np.array([0.9, -0.5, -0.2, 0.4])


def test_arima_fit_report_gives_local_likelihood_maximum_per_city(spark, tiny_dir):
    hourly = (
        to_pandas(sql_result("continuous_series", tiny_dir))
        .dropna()
        .sort_values("timestamp")
    )
    origins = (
        split_train_test(load_split_frames(tiny_dir, "city_splits")[72])[0]
        .groupby("city_name")
        .timestamp.max()
    )
    report = to_pandas(models.arima_fit_report(spark, tiny_dir))
    assert (
        dict(zip(report.city_name, report.origin_at)) == dict(origins)
        and not report.is_fallback.any()
    )
    for fit in report.itertuples():
        series = hourly[
            (hourly.city_name == fit.city_name) & (hourly.timestamp <= fit.origin_at)
        ].aqi.to_numpy()
        diffs, coefficients = np.diff(series), np.array(
            [fit.ar1, fit.ar2, fit.ma1, fit.ma2]
        )
        log_likelihood, forecast_diffs = dense_gaussian(
            diffs, coefficients, fit.sigma2, steps=72
        )
        assert (fit.n, fit.log_likelihood) == (
            len(diffs),
            pytest.approx(log_likelihood),
        )
        assert fit.predicted_aqi == pytest.approx(series[-1] + forecast_diffs.sum())
        for candidate in [
            np.zeros(4),
            *(coefficients + 1e-3 * np.vstack([np.eye(4), -np.eye(4)])),
        ]:
            if (
                max(
                    *np.abs(np.roots([1, *-candidate[:2]])),
                    *np.abs(np.roots([1, *candidate[2:]])),
                )
                < 1
            ):
                assert (
                    dense_gaussian(diffs, candidate, fit.sigma2)[0]
                    < log_likelihood + 0.01
                )
        assert (
            max(
                dense_gaussian(diffs, coefficients, fit.sigma2 * scale)[0]
                for scale in (0.99, 1.01)
            )
            < log_likelihood
        )


def test_arima_falls_back_when_differences_are_constant(spark, tmp_path):
    feature_rows = build.make_aqi_rows(
        "Flat", dict.fromkeys(range(244), 7)
    ) + build.make_aqi_rows("Line", {h: h for h in range(244)})
    report = models.arima_fit_report(
        spark, build.write_dataset(tmp_path, hourly_features=feature_rows)
    ).drop("origin_at")
    assert sorted(report.collect()) == [
        ("Flat", 79, *[None] * 6, 7, True),
        ("Line", 79, *[None] * 6, 79, True),
    ]


@pytest.mark.parametrize("query", [models.mlp_forecast, models.arima_forecast])
def test_city_models_beat_global_mean_on_held_out_rows(spark, small_dir, query):
    train, test = split_train_test(load_split_frames(small_dir, "city_splits")[72])
    rows = to_pandas(query(spark, small_dir))
    assert_frames_match(rows, test[[*PRIMARY_KEY, LEVEL]])
    train_counts = train.city_name.value_counts()
    train, rows = (df[df.city_name.map(train_counts) >= 500] for df in (train, rows))
    assert (rows.predicted_aqi - rows[LEVEL]).abs().median() < (
        train[LEVEL].mean() - rows[LEVEL]
    ).abs().median()


@pytest.mark.parametrize(
    ("query", "min_train_rows"),
    [
        (models.mlp_forecast, 10),
        (models.arima_forecast, 1),
        (models.city_ridge_forecast, 1),
    ],
)
def test_city_with_too_few_training_rows_falls_back_to_persistence(
    spark, tmp_path, query, min_train_rows
):
    lengths = (145, 235, 236, 246, 247)
    feature_rows = [
        row
        for hours in lengths
        for row in build.make_cyclic_series(f"{hours}", range(hours), 99, 0)
    ]
    data_dir = build.write_dataset(tmp_path, hourly_features=feature_rows)
    train, test = split_train_test(load_split_frames(data_dir, "city_splits")[72])
    rows = to_pandas(query(spark, data_dir)).merge(
        test[[*PRIMARY_KEY, "aqi"]], how="outer"
    )
    n_train = rows.city_name.map(train.city_name.value_counts()).fillna(0)
    assert set(n_train) == {0, 1, 9, 10}
    assert (rows.is_fallback == (n_train < min_train_rows)).all()
    assert (rows.predicted_aqi == rows.aqi)[rows.is_fallback].all() and np.isfinite(
        rows.predicted_aqi
    ).all()


def test_arima_forecasts_from_last_training_row(spark, awkward_dir):
    origins = (
        split_train_test(load_split_frames(awkward_dir, "city_splits")[72])[0]
        .groupby("city_name")
        .timestamp.max()
    )
    rows = to_pandas(models.arima_forecast(spark, awkward_dir).where("NOT is_fallback"))
    assert (rows.origin_at == rows.city_name.map(origins)).all()
    assert (
        rows.steps_ahead
        == (rows.timestamp - rows.origin_at) / pd.Timedelta(hours=1) + 72
    ).all()
    assert set(rows[rows.city_name == "Flat"].predicted_aqi) == {500}


def test_mlp_forecast_is_deterministic(spark, tiny_dir):
    assert_same_table(
        models.mlp_forecast(spark, tiny_dir), models.mlp_forecast(spark, tiny_dir)
    )


def test_candidate_scores_accepts_any_callable_and_validates_prediction_shape(spark):
    features = build.make_df(
        spark, "hourly_features", build.make_cyclic_series("A", range(400), 100, seed=0)
    )
    split_df = purged_split(training_frame(features, 24), 24)
    [row] = candidate_scores(
        split_df, {"yesterday's": lambda train, labels, test: test.aqi_lag_24}
    ).collect()
    assert (row.candidate, row.n_test, row.r2 > 0.9) == ("yesterday's", 61, True)
    with pytest.raises(PythonException, match="'short' returned shape"):
        candidate_scores(
            split_df, {"short": lambda train, labels, test: [1.0]}
        ).collect()
