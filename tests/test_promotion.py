"""Tests for model registration, serving and auditing."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from hazecast.queries import forecasts, models
from hazecast.sources.inputs import read_table
from tests import builders as build
from tests.compare import assert_frames_match, sql_result, to_pandas


def test_blended_forecast_adds_half_of_predicted_delta(spark, awkward_dir):
    actual = to_pandas(forecasts.blended_forecast(spark, awkward_dir))
    latest_pdf = to_pandas(sql_result("forecast_latest", awkward_dir))
    current_pdf = latest_pdf[latest_pdf.horizon_hours == 0][
        ["city_name", "issued_at", "aqi"]
    ].rename(columns={"aqi": "current_aqi"})
    expected = current_pdf.merge(
        latest_pdf[latest_pdf.horizon_hours == 24][["city_name", "is_fallback"]]
    )
    for horizon in (24, 48, 72):
        assert_frames_match(actual[actual.horizon_hours == horizon], expected)
    assert (
        actual.aqi == np.rint(actual.current_aqi + 0.5 * actual.predicted_delta)
    ).all()
    assert set(actual[actual.is_fallback].predicted_delta) == {0}
    assert actual[~actual.is_fallback].predicted_delta.nunique() > 3


def test_serving_falls_back_to_persistence_without_training_data(spark, tmp_path):
    rows = [
        *build.make_aqi_rows("A", dict.fromkeys(range(80), 160)),
        *build.make_aqi_rows("New", {0: 20}),
    ]
    registry_entries = [build.model_version(1, "aqi_winner_48h", 4)]
    data_dir = build.write_dataset(
        tmp_path, hourly_features=rows, model_versions=registry_entries
    )
    alerts_df = forecasts.serve_blend_alerts(spark, data_dir).select(
        "aqi_72", "is_fallback", "alert_horizon", "headline"
    )
    assert sorted(alerts_df.collect()) == [
        (20, True, None, None),
        (160, True, 0, "Unhealthy air quality expected now (AQI 160)"),
    ]
    promoted_df = forecasts.promote_winners(spark, data_dir).where("horizon_hours = 48")
    assert sorted(
        promoted_df.select(
            "aqi", "model", "model_version", "rmse", "is_fallback"
        ).collect()
    ) == [
        (20, "Persistence", 5, None, True),
        (160, "Persistence", 5, None, False),
    ]
