import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.functions.stats import regression_scores
from hazecast.operators import features, grid, ordering, splits
from hazecast.operators.features import FEATURES
from hazecast.operators.history import with_history
from hazecast.sources.inputs import read_table
from tests.builders import make_aqi_rows, at, make_feature_row, make_df
from tests.compare import assert_frames_match, assert_same_table, to_pandas


def series(spark, aqi_by_hour):
    """Build the given series for city A, plus a city B series with different gaps that must not affect it."""
    other_city_rows = make_aqi_rows("B", {hour: 400 for hour in range(0, 12, 2)})
    return make_df(
        spark, "hourly_features", make_aqi_rows("A", aqi_by_hour) + other_city_rows
    )


def values(df, column):
    return [
        row[0]
        for row in df.where("city_name = 'A'")
        .orderBy("timestamp")
        .select(column)
        .collect()
    ]


def test_fill_gaps_interpolates_only_first_six_hours(spark):
    filled_df = grid.fill_gaps(series(spark, {0: 0, 10: 100}), ["aqi"])
    assert values(filled_df, "aqi") == [
        0,
        10,
        20,
        30,
        40,
        50,
        60,
        None,
        None,
        None,
        100,
    ]


def test_fill_gaps_skips_gaps_longer_than_max_gap(spark):
    filled_df = grid.fill_gaps(series(spark, {0: 0, 3: 30, 7: 70}), ["aqi"], max_gap=2)
    assert values(filled_df, "aqi") == [0, 10, 20, 30, None, None, None, 70]


def test_continuous_series_keeps_leading_nulls_and_forward_fills_trailing_nulls(spark):
    filled_df = grid.continuous_series(series(spark, {0: None, 1: 5, 2.5: 99, 3: None}))
    assert values(filled_df, "aqi") == [None, 5, 5, 5]
    assert values(filled_df, "is_filled") == [False, False, True, True]


READING_STRATEGY = st.one_of(st.none(), st.just(math.nan), st.floats(-50, 50))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 60), READING_STRATEGY, min_size=1, max_size=40),
        min_size=8,
        max_size=12,
    )
)
def test_interpolation_lags_and_rolling_windows_match_pandas(spark, cities):
    rows = [
        make_feature_row(str(n), hour, 1, temp=temp)
        for n, city in enumerate(cities)
        for hour, temp in city.items()
    ]
    expected = []
    for city, city_pdf in (
        pd.DataFrame(rows).astype({"temp": float}).groupby("city_name")
    ):
        temp = (
            city_pdf.set_index("timestamp")
            .temp.sort_index()
            .resample("h")
            .first()
            .interpolate(limit=6)
        )
        lags_pdf = pd.concat([temp.shift(hours) for hours in (1, 2, 3)], axis=1)
        rolling_stats = {
            "temp_rmean_3": lags_pdf.mean(axis=1, skipna=False),
            "temp_rstd_3": lags_pdf.std(axis=1, skipna=False),
        }
        expected.append(
            temp.to_frame()
            .assign(city_name=city, temp_lag_2=temp.shift(2), **rolling_stats)
            .reset_index()
        )
    filled_df = grid.fill_gaps(make_df(spark, "hourly_features", rows), ["temp"])
    assert_frames_match(
        to_pandas(with_history(filled_df, "temp", [2], [3])), pd.concat(expected)
    )


def test_rolling_window_excludes_current_hour(spark):
    df = with_history(
        grid.fill_gaps(series(spark, dict(enumerate([1, 2, 4, 8]))), ["aqi"])
    )
    assert values(df, "aqi_rmean_3") == [None, None, None, pytest.approx(7 / 3)]
    assert values(df, "aqi_rstd_3") == [
        None,
        None,
        None,
        pytest.approx(1.5275, abs=1e-4),
    ]


@pytest.mark.parametrize("hours", [1, 2, 13, 14, 36])
def test_rolling_stats_are_numerically_stable_for_large_low_variance_values(
    spark, hours
):
    readings = 1e9 + np.random.default_rng(hours).integers(0, 5, 40)
    df = with_history(
        grid.fill_gaps(series(spark, dict(enumerate(map(int, readings)))), ["aqi"]),
        windows=[hours],
    )
    window = readings[-hours - 1 : -1]
    assert values(df, f"aqi_rmean_{hours}")[-1] == window.mean()
    assert values(df, f"aqi_rstd_{hours}")[-1] == (
        pytest.approx(window.std(ddof=1)) if hours > 1 else None
    )


def test_outlier_timestamp_does_not_inflate_feature_row_count(spark):
    df = features.build_feature_rows(
        series(spark, {-400_000: 1, **dict.fromkeys(range(100), 50)}), [24]
    )
    assert df.count() < 200
    assert df.where("is_complete").count() == 100 - 72


@pytest.mark.parametrize("last_hour", [10_000, 10_001, 25_000])
def test_hourly_grid_spans_gaps_longer_than_a_year(spark, last_hour):
    df = series(spark, {0: 0, last_hour: last_hour})
    assert values(grid.continuous_series(df), "aqi") == list(range(last_hour + 1))
    assert values(grid.find_missing_hours(df), "gap_hours") == [last_hour - 1] * (
        last_hour - 1
    )


def test_serving_features_match_training_features(spark, awkward_dir):
    hourly_df = read_table(spark, awkward_dir, "hourly_features")
    issue_hours_df = features.get_latest_issue_hours(hourly_df)
    columns = ["city_name", "slot", "is_complete", *FEATURES]
    expected = features.build_feature_rows(hourly_df).join(
        issue_hours_df.withColumnRenamed("issued_slot", "slot"), columns[:2]
    )
    assert_same_table(
        features.build_features_at_issue(hourly_df, issue_hours_df).select(columns),
        expected.select(columns),
    )


def test_fill_gaps_supports_composite_keys(spark):
    df = make_df(
        spark, "hourly_features", make_aqi_rows("A", {0: 0, 1: 500, 2: 20, 3: 700})
    )
    filled_df = grid.fill_gaps(
        df.withColumn("station", F.col("hour") % 2),
        ["aqi"],
        keys=["city_name", "station"],
    )
    assert values(filled_df.where("station = 0"), "aqi") == [0, 10, 20]
    assert values(filled_df.where("station = 1"), "aqi") == [500, 600, 700]


def test_change_rate_requires_preceding_row_one_hour_earlier(spark):
    readings = {22: 100, 23: 110, 24: 115, 26: 150, 27: 140, 27.5: 1, 28: 160}
    df = ordering.with_change_from_preceding_row(series(spark, readings))
    assert values(df, "aqi_change_rate") == [0, 10, 5, 0, -10, 0, 0]


def test_labels_match_by_time_not_by_position(spark):
    df = ordering.horizon_targets(
        series(spark, {0: 100, 1: 110, 1.5: 7, 3: 150, 3.5: 8, 4: 140}), [2]
    )
    assert values(df, "target_2") == [None, 150, 8, None, None, None]


def test_split_purges_rows_with_labels_in_test_period(spark):
    df = spark.range(500).selectExpr(
        "'A' AS city_name", "id AS slot", "1D AS aqi_target"
    )
    split_ranges = (
        splits.purged_split(df, 72)
        .groupBy("split")
        .agg(F.min("slot"), F.max("slot"))
        .collect()
    )
    assert sorted(map(tuple, split_ranges)) == [
        ("purged", 328, 399),
        ("test", 400, 499),
        ("train", 0, 327),
    ]
    assert splits.compute_pooled_cutoffs(df, {72: "aqi_target"}) == [
        splits.SplitCutoff(72, 400, 499, 328, 72, 100)
    ]


def test_standardize_uses_only_training_statistics(spark):
    rows = [
        ("train", 1.0, 5.0),
        ("train", 3.0, 5.0),
        ("purged", 50.0, 0.0),
        ("test", 10.0, 7.0),
    ]
    split_df = spark.createDataFrame(
        rows, "split string, varying double, constant double"
    )
    scaled_rows = splits.standardize(split_df, ["varying", "constant"]).collect()
    assert sorted(map(tuple, scaled_rows)) == [
        ("test", 8, 2),
        ("train", -1, 0),
        ("train", 1, 0),
    ]
    assert (
        splits.standardize(split_df.where("split != 'train'"), ["varying"]).count() == 0
    )


@pytest.mark.parametrize(
    ("labels", "predictions", "expected"),
    [
        ([1, 2, 3], [1, 2, 5], (np.sqrt(4 / 3), 2 / 3, -1)),
        ([4, 4], [4, 4], (0, 0, 1)),
        ([4, 4], [4, 6], (np.sqrt(2), 1, 0)),
        ([4], [5], (1, 1, None)),
    ],
)
def test_regression_scores(spark, labels, predictions, expected):
    df = spark.createDataFrame(
        list(zip(labels, predictions)), "label long, prediction long"
    )
    assert tuple(
        df.agg(*regression_scores("label", "prediction")).first()
    ) == pytest.approx(expected)


def test_missing_hours_include_gap_start_and_length(spark):
    missing_df = grid.find_missing_hours(series(spark, {0: 1, 1.5: 1, 3: None}))
    assert values(missing_df, "gap_hours") == [2, 2]
    assert values(missing_df, F.unix_seconds("gap_start")) == [at(1).timestamp()] * 2
