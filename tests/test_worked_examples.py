"""Edge-case tests for the report queries, using small inputs with hand-computed expected results."""

import math

import numpy as np
import pandas as pd
import pytest

from hazecast.operators.correlation import correlation_matrix
from hazecast.queries import forecasts, index, ingest, models, profiling, series
from tests import builders as build


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the selected columns as sorted tuples."""

    def run_query(query, columns: str, **tables) -> list[tuple]:
        result = query(spark, build.write_dataset(tmp_path, **tables)).selectExpr(
            *columns.split()
        )
        return [
            tuple(row)
            for row in result.orderBy(*range(1, len(result.columns) + 1)).collect()
        ]

    return run_query


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def make_forecast_tables(**cases: list[tuple[int, float | None, int]]) -> dict:
    """Build the forecast log and hourly features from each model's (current, predicted, actual) AQI tuples."""
    log, aqi_by_hour = [], {}
    for model, triples in cases.items():
        for current, predicted, actual in triples:
            hour = len(log)
            log.append(
                build.make_logged_forecast(hour, "A", model, hour, 24, predicted)
            )
            aqi_by_hour |= {hour: current, hour + 24: actual}
    return {
        "forecast_log": log,
        "hourly_features": build.make_aqi_rows("A", aqi_by_hour),
    }


def test_alignment_keeps_latest_forecast_even_with_null_prediction(run):
    log = [
        (1, 0, 55.0),
        (2, 0, None),
        (3, 1, math.inf),
        (4, 2, 70.0),
        (4, 2, 70.0),
        (5, 3, 80.0),
    ]
    tables = {
        "forecast_log": [
            build.make_logged_forecast(forecast_id, "A", "m", hour, 24, value)
            for forecast_id, hour, value in log
        ],
        "hourly_features": build.make_aqi_rows(
            "A", {0: 50, 24: 60, 2: 52, 26: 62, 3: 53, 27.01: 63}
        ),
    }
    assert run(
        forecasts.align_forecast,
        "current_aqi predicted_aqi actual_aqi is_scored",
        **tables,
    ) == [
        (None, None, None, False),
        (50, None, 60, False),
        (52, 70, 62, True),
        (53, 80, None, False),
    ]


def test_error_drift_assigns_middle_row_to_first_half(run):
    tables = make_forecast_tables(
        odd=[(0, 11, 10), (0, 3, 10), (0, 13, 10)], single=[(0, 8, 10)]
    )
    rows = run(
        forecasts.error_drift, "model_name n bias rmse_first rmse_second", **tables
    )
    assert rows == [("odd", 3, -1, 5, 3), ("single", 1, -2, 2, None)]


def test_blend_cancels_errors_of_opposite_sign(run):
    columns = "rmse_persistence rmse_model rmse_blend r2_persistence r2_model r2_blend"
    assert run(
        forecasts.blend_fixed,
        columns,
        **make_forecast_tables(m=[(90, 110, 100), (150, 130, 140)]),
    ) == [(10, 10, 0, 0.75, 0.75, 1)]


def test_blend_weight_is_clamped_and_defaults_to_half_when_model_equals_persistence(
    run,
):
    tables = make_forecast_tables(
        bold=[(100, 120, 105), (100, 80, 95), (100, 110, 130)],
        still=[(100, 100, 120), (100, 110, 90)],
        alone=[(100, 110, 120)],
    )
    columns = (
        "model_name n_validation n_test weight test_weight rmse_blend rmse_persistence"
    )
    assert run(forecasts.blend_validation, columns, **tables) == approx_rows(
        ("bold", 2, 1, 0.25, 1, 27.5, 30), ("still", 1, 1, 0.5, 0, 15, 10)
    )


def test_best_model_breaks_ties_by_code_point_and_tie_does_not_beat_persistence(run):
    tied = [(90, 110, 100), (150, 130, 140)]
    tables = make_forecast_tables(alpha=tied, Zeta=tied, unscored=[(1, 5, 5)])
    columns = "model_name n r2 persistence_r2 beats_persistence"
    assert run(forecasts.best_model_per_horizon, columns, **tables) == [
        ("Zeta", 2, 0.75, 0.75, False)
    ]


def test_worst_alert_selects_earliest_horizon_with_highest_severity(run):
    predictions_by_model = {
        "tie": [210, 350, 160],
        "half": [150.5, None, 100.5],
        "calm": [100.5, 20, 20],
    }
    log = [
        build.make_logged_forecast(
            3 * model_index + day, "A", model, 0, 24 * day, value
        )
        for model_index, (model, predictions) in enumerate(predictions_by_model.items())
        for day, value in enumerate(predictions, 1)
    ]
    tables = {"forecast_log": log, "hourly_features": build.make_aqi_rows("A", {0: 90})}
    rows = run(forecasts.worst_alert, "model_name horizon_hours aqi severity", **tables)
    assert rows == [("half", 24, 150, "warning"), ("tie", 24, 210, "critical")]


def test_alerts_are_verified_at_each_severity(run):
    tables = make_forecast_tables(
        m=[(100, 150.5, 151), (101, 100.5, 101), (50, 151.5, 100), (50, 60, 120)]
    )
    columns = "severity n hits misses false_alarms hit_rate false_alarm_ratio onsets onsets_caught"
    assert run(forecasts.alert_verification, columns, **tables) == [
        ("critical", 4, 0, 0, 0, None, None, 0, 0),
        ("serious", 4, 0, 1, 1, 0, 1, 1, 0),
        ("warning", 4, 1, 2, 1, 1 / 3, 0.5, 2, 1),
    ]


def test_stale_streaks_skip_deleted_versions_and_never_match_nan(run):
    scores = {1: 2.0, 3: 2.0, 7: 2.0, 8: math.nan, 9: math.nan, 10: 3.0, 11: 3.0}
    entries = [
        build.model_version(n, "m", n, rmse=1.0, mae=1.0, r2=r2)
        for n, r2 in scores.items()
    ]
    rows = run(
        models.stale_retrains,
        "version previous_version stale_streak",
        model_versions=entries,
    )
    assert rows == [
        (1, None, 0),
        (3, 1, 1),
        (7, 3, 2),
        (8, 7, 0),
        (9, 8, 0),
        (10, 9, 0),
        (11, 10, 1),
    ]


def test_averaged_aqi_uses_time_based_window_and_skips_missing_values(run):
    null_pollutants = dict.fromkeys(build.DEFAULT_POLLUTANTS)
    pm2_5_by_hour = {0: 35.4, 0.5: 300.0, 1: math.nan, 23: -17.4, 24: 128.2, 99: None}
    feature_rows = [
        build.make_feature_row(
            "A", hour, int(hour), **null_pollutants | {"pm2_5": pm2_5}
        )
        for hour, pm2_5 in pm2_5_by_hour.items()
    ]
    rows = run(
        index.averaged_aqi,
        "hourly_aqi averaged_aqi difference",
        hourly_features=feature_rows,
    )
    assert rows == [
        (0, 100, -100),
        (1, 100, -99),
        (23, 50, -27),
        (24, 150, -126),
        (99, None, None),
    ]


def test_backfill_progress_counts_distinct_whole_hours_per_month(run):
    entries = [(hour, {"pm10": 5}) for hour in (191, 192, 192, 192.5, 239, 240)]
    tables = {
        "backfill_requests": [
            build.make_backfill_request(1, "A", "2024-02-28", "2024-03-01")
        ],
        "pollution_archive": [
            build.make_archive_response(1, 1, "A", build.pollution_json(*entries))
        ],
        "weather_archive": [
            build.make_archive_response(
                1, 1, "A", build.make_weather_history_json([192, 193, 194, 241])
            )
        ],
    }
    columns = "expected_hours pollution_hours weather_hours joined_hours needs_fetch"
    assert run(ingest.backfill_progress, columns, **tables) == [
        (24, 1, 1, 0, True),
        (48, 2, 3, 1, False),
    ]


def test_quartiles_interpolate_and_include_duplicate_values(run):
    feature_rows = [
        *build.make_aqi_rows("A", {0: 10, 1: 10, 1.5: 20, 2: 60, 3: None}),
        *build.make_aqi_rows("B", {0: None}),
    ]
    rows = run(
        profiling.describe_series,
        "n mean_aqi std_aqi min_aqi q1 median q3 max_aqi",
        hourly_features=feature_rows,
    )
    assert rows == approx_rows(
        (0, *[None] * 7), (4, 25, math.sqrt(1700 / 3), 10, 10, 15, 30, 60)
    )


def test_histogram_assigns_edge_values_to_upper_bin_and_max_to_last_bin(run):
    feature_rows = [
        *build.make_aqi_rows("A", dict(enumerate([0, 2, 3, 87, 90]))),
        *build.make_aqi_rows("Flat", {0: 7, 1: 7}),
    ]
    rows = run(
        profiling.aqi_histogram, "city_name bin bin_low n", hourly_features=feature_rows
    )
    assert len(rows) == 60
    assert [row for row in rows if row[-1]] == [
        ("A", 0, 0, 2),
        ("A", 1, 3, 1),
        ("A", 29, 87, 2),
        ("Flat", 15, 7, 2),
    ]


def test_value_at_iqr_fence_is_not_an_outlier(run):
    feature_rows = build.make_aqi_rows(
        "A", {24 * day + 0.5: aqi for day, aqi in enumerate([4, 20, 25, 30, 45])}
    )
    columns = "hour n q1 median q3 whisker_low whisker_high n_outliers"
    assert run(profiling.hourly_boxplot, columns, hourly_features=feature_rows) == [
        (0, 5, 20, 25, 30, 20, 45, 1)
    ]


CORRELATION_ROWS = [
    build.make_feature_row("A", hour, aqi, temp=temp, co=co, o3=o3)
    for hour, (aqi, temp, co, o3) in enumerate(
        [(1, 1, 9, 5), (2, 3, 6, None), (3, 2, math.nan, None), (None, 7, 0, 4)]
    )
]


def test_correlation_matrix_uses_pairwise_complete_rows(run):
    rows = run(
        profiling.correlation_matrix,
        "column_a column_b n_pairs correlation",
        hourly_features=CORRELATION_ROWS,
    )
    aqi_correlations = {a: rest for a, b, *rest in rows if b == "aqi"}
    assert [
        aqi_correlations[name] for name in ("aqi", "temp", "co", "o3", "no")
    ] == approx_rows([3, 1], [3, 0.5], [2, -1], [1, None], [3, None])
    assert sorted((b, a, *rest) for a, b, *rest in rows) == rows


def test_correlations_rank_by_signed_value_with_nulls_last_by_name(run):
    rows = run(
        profiling.correlation_ranking,
        "correlation_rank column_name",
        hourly_features=CORRELATION_ROWS,
    )
    assert [name for _, name in rows[:5]] == [
        "aqi",
        "temp",
        "co",
        "clouds",
        "feels_like",
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_merged_correlations_are_numerically_stable_for_large_and_constant_values(
    spark, partitions
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"x": rng.integers(0, 9, 25_000) / 4, "flat": 0.1})
    pdf["y"] = (pdf.x + rng.normal(size=len(pdf))).mask(rng.random(len(pdf)) < 0.3)
    pdf["city_name"] = np.where(pdf.index < 30, "Small", "Busy")
    df = spark.createDataFrame(pdf.assign(x=pdf.x + 1e9)).repartition(partitions)
    correlations = {
        row[:3]: row.correlation
        for row in correlation_matrix(df, ["x", "y", "flat"]).collect()
    }
    for city, city_pdf in pdf.groupby("city_name"):
        assert correlations[city, "x", "y"] == pytest.approx(
            city_pdf.x.corr(city_pdf.y)
        )
        assert correlations[city, "flat", "y"] is None


def test_feature_skew_std_ratio_is_null_for_constant_stored_values(run):
    tables = {
        "hourly_features": [
            *build.make_aqi_rows("A", {0: 40, 1: 60}),
            *build.make_aqi_rows("Unpolled", {0: 1}),
        ],
        "live_polls": [
            build.make_poll(1, "A", 5, 300),
            build.make_poll(2, "A", 5.5, 9.0),
            build.make_poll(3, "A", 6, 35.4),
        ],
    }
    rows = run(
        profiling.feature_skew,
        "column_name n_live mean_stored mean_live std_ratio",
        **tables,
    )
    assert len(rows) == 17
    assert [row for row in rows if row[0] in ("aqi", "co", "pm2_5")] == approx_rows(
        ("aqi", 2, 50, 75, 2.5), ("co", 0, 250, None, None), ("pm2_5", 2, 6, 22.2, None)
    )


def test_dashboard_uses_issue_hour_pollutant_and_serving_model(run):
    feature_rows = build.make_aqi_rows("A", dict.fromkeys(range(80), 90))
    feature_rows += [
        build.make_feature_row("A", 80, 120, dominant_pollutant="o3"),
        *build.make_aqi_rows("A", {80.5: 400, 81: None}),
    ]
    leaf = [{"tree_no": 0, "node_no": 0, "leaf_value": 160.5, "cover": 1}]
    entries = [
        build.model_version(n, "aqi_random_forest_48h", n, leaf, rmse=10.0 * n)
        for n in (1, 2)
    ]
    columns = "horizon_hours label aqi dominant_pollutant rmse is_fallback is_alert"
    assert run(
        forecasts.forecast_dashboard,
        columns,
        hourly_features=feature_rows,
        model_versions=entries,
    ) == [
        (0, "Now", 120, "o3", None, False, False),
        (24, "+24h", 120, "o3", None, True, False),
        (48, "+48h", 160, "o3", 20, False, True),
        (72, "+72h", 120, "o3", None, True, False),
    ]


def test_stuck_run_requires_six_consecutive_hours_of_equal_aqi(run):
    aqi_by_hour = dict.fromkeys([*range(6), *range(7, 12), *range(13, 20)], 500) | {
        2.5: 9,
        12: None,
        20: 499,
    }
    feature_rows = build.make_aqi_rows("A", aqi_by_hour)
    stuck_runs = run(
        profiling.stuck_stretches,
        "unix_seconds(start_at) n_hours",
        hourly_features=feature_rows,
    )
    assert stuck_runs == [(build.epoch_seconds(0), 6), (build.epoch_seconds(13), 7)]


def test_regime_shift_compares_yearly_mean_to_first_year_per_city(run):
    feature_rows = build.make_aqi_rows(
        "A", {0: 100, 0.5: 140, 1: None, 9000: 60}
    ) + build.make_aqi_rows("B", {0: 0, 9000: 5})
    assert run(
        profiling.regime_shift, "*", hourly_features=feature_rows
    ) == approx_rows(
        ("A", 2024, 2, 120, math.sqrt(800), 0),
        ("A", 2025, 1, 60, None, -0.5),
        ("B", 2024, 1, 0, None, None),
        ("B", 2025, 1, 5, None, None),
    )


def test_split_shift_compares_test_period_to_train_period(run):
    # Hours 72 to 171 have features and a label: 72 to 79 are train rows, and 152 onward are test rows.
    feature_rows = build.make_aqi_rows("A", {hour: hour for hour in range(244)})
    expected = ("A", 8, 20, 75.5, math.sqrt(6), 161.5, math.sqrt(35), 161.5 / 75.5 - 1)
    assert run(profiling.split_shift, "*", hourly_features=feature_rows) == approx_rows(
        expected
    )


def test_off_hour_row_is_labeled_only_from_same_minute_offset(run):
    feature_rows = build.make_aqi_rows(
        "A", {0: None, 24: 1, 48: None, 72: 1, 0.25: 1, 24.5: 1, 48.25: 1}
    )
    audit = run(profiling.alignment_audit, "*", hourly_features=feature_rows)
    assert audit == [("A", False, 3, 0, 1, 0), ("A", True, 4, 2, 1, 1)]


def test_freshness_counts_rejected_polls_and_unstored_hours(run):
    polls = [
        build.make_poll(poll_id, "A", hours)
        for poll_id, hours in ((1, 3.2), (1, 3.2), (2, 3.7), (3, 8))
    ]
    polls += [
        build.make_poll(4, "A", 9, weather_json=None),
        build.make_poll(5, "B", 9, weather_json=None),
    ]
    columns = "n_polls n_rejected polled_hours unstored_hours lag_hours"
    feature_rows = build.make_aqi_rows("A", {3: 1, 8.5: 1})
    report = run(
        profiling.ingest_freshness,
        columns,
        live_polls=polls,
        hourly_features=feature_rows,
    )
    assert report == [(1, 1, 0, 0, None), (4, 1, 2, 1, 5)]


def test_dominant_pollutants_are_ranked_by_count_and_then_by_name(run):
    names = ["so2", "so2", "pm10", "o3", None]
    feature_rows = [
        build.make_feature_row("A", hour / 2, 1, dominant_pollutant=name)
        for hour, name in enumerate(names)
    ]
    ranking = run(
        profiling.dominant_counts,
        "frequency_rank dominant_pollutant n share",
        hourly_features=feature_rows,
    )
    assert ranking == [(1, "so2", 2, 0.5), (2, "o3", 1, 0.25), (3, "pm10", 1, 0.25)]


def test_duplicate_timestamps_conflict_only_if_values_differ(run):
    first = build.make_archive_response(
        1,
        None,
        "A",
        build.pollution_json((0, {"co": 1}), (1, {"co": 1}), (2, {"co": 1})),
    )
    second = build.make_archive_response(
        2, 7, "A", build.pollution_json((0, {"co": 1}), (1, {"co": 1, "no": 0}))
    )
    assert run(
        profiling.duplicate_timestamps, "*", pollution_archive=[first, first, second]
    ) == [("A", 5, 3, 2, 1)]


def test_readings_at_scale_bounds_are_not_out_of_range(run):
    response = build.make_archive_response(
        1,
        None,
        "A",
        build.pollution_json(*[(0, {"pm10": value}) for value in (-1, 0, 604, 605)]),
    )
    assert run(index.out_of_range_readings, "*", pollution_archive=[response]) == [
        ("A", "pm10", 4, 1, 1, -1, 605)
    ]


def test_latest_row_does_not_forward_fill_nulls(run):
    feature_rows = build.make_aqi_rows(
        "A", {5: 80, 5.5: None, 1: 90}
    ) + build.make_aqi_rows("a", {0: 7})
    assert run(
        series.latest_row, "city_name hour aqi", hourly_features=feature_rows
    ) == [("A", 5, None), ("a", 0, 7)]


def test_latest_model_version_selects_highest_version_regardless_of_metrics(run):
    entries = [
        build.model_version(1, "m", 10),
        build.model_version(2, "m", 9, rmse=1),
        build.model_version(3, "M", 1),
    ]
    latest = run(
        models.latest_model_version,
        "name model_id version n_versions rmse",
        model_versions=entries,
    )
    assert latest == [("M", 3, 1, 1, None), ("m", 1, 10, 2, None)]
