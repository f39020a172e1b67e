import json

import numpy as np
import pytest

from hazecast.operators.features import LEVEL
from hazecast.queries import forecasts, models
from hazecast.schema import MODEL_VERSIONS_SCHEMA
from hazecast.sources.inputs import read_table
from tests import builders as build
from tests.brute_force import compute_ridge_metrics, compute_metrics
from tests.compare import sql_result, to_pandas


def assert_exact_models(metrics, train, test):
    expected = compute_ridge_metrics(train, test)
    assert dict(metrics.loc["Ridge", list(expected)]) == pytest.approx(expected)
    assert dict(metrics.loc["Persistence", list(expected)]) == pytest.approx(
        {**expected, **compute_metrics(test[LEVEL], test.aqi)}
    )
    assert (metrics.mae <= metrics.rmse).all()
    assert list(metrics.index[metrics.is_best]) == [metrics.rmse.idxmin()]


def assert_accurate(rmse, train, test):
    assert rmse < compute_metrics(test[LEVEL], train[LEVEL].mean())["rmse"]
    assert rmse <= 1.25 * compute_metrics(test[LEVEL], test.aqi)["rmse"]


@pytest.fixture(scope="module")
def forest_rmse(spark, small_dir):
    """Return the 72-hour forest RMSE that every job must match, using enough rows to train across multiple tasks."""
    predictions = to_pandas(models.random_forest_forecast(spark, small_dir))
    return pytest.approx(
        compute_metrics(predictions[LEVEL], predictions.predicted_aqi)["rmse"]
    )


@pytest.mark.parametrize(
    ("query", "horizon"),
    [
        (models.train_and_publish, 72),
        (models.compare_models, 72),
        (models.explain_forest, 72),
    ],
)
def test_job_returns_empty_result_without_training_rows(
    spark, tmp_path, query, horizon
):
    sixteen_labelled_hours = build.make_cyclic_series(
        "A", range(72 + 16 + horizon), 100, seed=0
    )
    data_dir = build.write_dataset(tmp_path, hourly_features=sixteen_labelled_hours)
    assert query(spark, data_dir).count() == 0


def test_end_to_end_forecast_uses_newly_published_forests(spark, awkward_dir):
    rows = to_pandas(forecasts.payloads_to_forecast(spark, awkward_dir))
    predictions = rows.dropna(subset="model_version")
    assert set(zip(predictions.horizon_hours, predictions.model_version)) == {
        (24, 11),
        (48, 3),
        (72, 5),
    }
    assert predictions.aqi.between(0, 500).all()

    latest_by_city = {}
    for source in ("on_hour_rows", "backfill_features", "hourly_ingest"):
        for row in sql_result(source, awkward_dir).to_pylist():
            latest = latest_by_city.get(row["city_name"])
            if (
                row["aqi"] is not None
                and row["timestamp"].minute == 0
                and (not latest or row["timestamp"] >= latest[0])
            ):
                latest_by_city[row["city_name"]] = row["timestamp"], row["aqi"]
    assert {
        row.city_name: (row.issued_at, row.aqi)
        for row in rows[rows.horizon_hours == 0].itertuples()
    } == latest_by_city
    assert len(rows) == 4 * len(latest_by_city)
