"""Tests that ridge regression and its experiments match a direct least-squares solution on the same data."""

import pandas as pd
import pytest

from hazecast.models import ridge
from hazecast.models.trials import Trial, supervised_set
from hazecast.operators.features import FUTURE_WEATHER, LEVEL, build_feature_rows
from hazecast.plans import backtests
from hazecast.queries import models
from hazecast.sources.inputs import read_table
from tests.brute_force import ridge_predictions, split_train_test, load_split_frames
from tests.compare import assert_frames_match, to_pandas


def assert_matches_reference(actual, expected):
    expected = (
        pd.concat(expected)
        if isinstance(expected[0], pd.DataFrame)
        else pd.DataFrame(expected)
    )
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_frames_match(to_pandas(actual), expected, tolerance=1e-7)


def make_expected_predictions(test_pdf, predictions, **extra_columns):
    return test_pdf[["city_name", "timestamp", LEVEL]].assign(
        predicted_aqi=predictions, **extra_columns
    )


def test_batched_trial_fit_matches_single_trial_fit(spark, awkward_dir):
    with supervised_set(
        read_table(spark, awkward_dir, "hourly_features"), [24]
    ) as dataset:
        [cutoff] = dataset.cuts
        trials = [
            Trial.of(cutoff, train=f"slot < {cutoff.test_slot - hours}")
            for hours in range(24, 164, 2)
        ]
        batch_fits, [single_fit] = ridge.fit_ridge(
            dataset.rows, trials
        ), ridge.fit_ridge(dataset.rows, trials[-1:])
    assert len(batch_fits) == 70
    assert batch_fits[-1].weights == pytest.approx(single_fit.weights)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_per_city_ridge_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for _, city_pdf in load_split_frames(data_dir, "city_splits")[72].groupby(
        "city_name"
    ):
        train_pdf, test_pdf = split_train_test(city_pdf)
        predictions = (
            test_pdf.aqi if train_pdf.empty else ridge_predictions(train_pdf, test_pdf)
        )
        expected.append(
            make_expected_predictions(
                test_pdf, predictions, is_fallback=train_pdf.empty
            )
        )
    assert_matches_reference(models.city_ridge_forecast(spark, data_dir), expected)


def monthly_folds(data_dir):
    for horizon, pdf in load_split_frames(data_dir).items():
        months = pdf.timestamp.dt.tz_localize(None).dt.to_period("M")
        for month in pd.period_range(end=months.max(), periods=12):
            fold_start = month.start_time.tz_localize("UTC")
            train_pdf = pdf[pdf.timestamp + pd.Timedelta(hours=horizon) < fold_start]
            test_pdf = pdf[months == month]
            if len(train_pdf) and len(test_pdf):
                yield horizon, fold_start, train_pdf, test_pdf


def test_blends_compute_each_prediction_once(spark, awkward_dir):
    prediction_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            prediction_count.add(batch.num_rows)
            yield batch

    def predict_and_count(df, trials):
        predictions_df = ridge.ridge(df, trials)
        return predictions_df.mapInArrow(count_rows, predictions_df.schema)

    with supervised_set(
        read_table(spark, awkward_dir, "hourly_features"), [24]
    ) as dataset:
        blends = backtests.walk_forward_blends(dataset, predict_and_count).collect()
    assert [row.n_test for row in blends] == [prediction_count.value] * 4
