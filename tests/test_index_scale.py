import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hazecast.functions import aqi
from hazecast.operators.scoring import SUB_INDEX_COLUMNS, with_aqi
from hazecast.schema import POLLUTANTS
from tests.builders import DEFAULT_POLLUTANTS, START


def compute_sub_indices(spark, pollutant, *concentrations):
    """Return the sub-indices for concentrations already converted to breakpoint units."""
    df = spark.range(1).select(
        F.explode(F.lit([float(value) for value in concentrations])).alias("converted")
    )
    df = df.withColumn("cut", aqi.truncated(pollutant, "converted"))
    return [
        row[0] for row in df.select(aqi.compute_sub_index(pollutant, "cut")).collect()
    ]


def make_reading_df(spark, **concentrations):
    return spark.range(1).select(
        *[
            F.lit(concentrations.get(name)).cast("double").alias(name)
            for name in POLLUTANTS
        ]
    )


@pytest.mark.parametrize("pollutant", aqi.POLLUTANT_SCALES)
def test_breakpoints_map_to_aqi_category_bounds(spark, pollutant):
    breakpoints = [
        bound
        for segment in aqi.POLLUTANT_SCALES[pollutant].segments
        for bound in segment
    ]
    assert (
        compute_sub_indices(spark, pollutant, *breakpoints)
        == [0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, 500][: len(breakpoints)]
    )


@pytest.mark.parametrize("pollutant", aqi.POLLUTANT_SCALES)
def test_out_of_range_readings_are_clamped(spark, pollutant):
    assert (
        compute_sub_indices(spark, pollutant, -9999, -0.5, 10_000, math.inf)
        == [0, 0] + [300 if pollutant == "o3" else 500] * 2
    )


def test_value_between_segments_uses_lower_segment(spark):
    assert compute_sub_indices(spark, "pm10", 54, 54.7, 55) == [50, 50, 51]
    assert compute_sub_indices(spark, "pm2_5", 9.0, 9.09, 9.1, 35.4) == [
        50,
        50,
        51,
        100,
    ]


def test_sub_index_rounds_half_to_even(spark):
    assert compute_sub_indices(spark, "o3", 72) == [104]


def test_unit_conversion_applies_only_to_gases(spark):
    columns = [aqi.convert_units(name) for name in ("o3", "co", "pm10")]
    assert make_reading_df(spark, o3=100, co=2801, pm10=7).select(
        columns
    ).first() == pytest.approx((50.9375, 2.445, 7))


def test_aqi_is_maximum_sub_index(spark):
    row = with_aqi(
        make_reading_df(
            spark, **{**DEFAULT_POLLUTANTS, "pm2_5": 150, "so2": -1.2, "nh3": 1e6}
        )
    ).first()
    assert (row.aqi, row.dominant_pollutant) == (225, "pm2_5")
    assert row.aqi == max(row[name] for name in SUB_INDEX_COLUMNS)


def test_dominant_pollutant_ties_break_by_pollutant_order(spark):
    row = with_aqi(make_reading_df(spark, pm2_5=5.0, o3=60.0)).first()
    assert (row.o3_index, row.pm2_5_index, row.dominant_pollutant) == (28, 28, "o3")


def test_nan_is_treated_as_missing(spark):
    row = with_aqi(make_reading_df(spark, co=math.nan, pm10=54)).first()
    assert (row.co_index, row.aqi) == (None, 50)


def test_unscorable_reading_is_null_or_raises_in_strict_mode(spark):
    unscorable_df = make_reading_df(spark, no=2.0, nh3=1.0)
    assert with_aqi(unscorable_df).select("aqi", "dominant_pollutant").first() == (
        None,
        None,
    )
    with pytest.raises(SparkRuntimeException, match="no pollutant to score"):
        with_aqi(unscorable_df, strict=True).count()
    assert with_aqi(make_reading_df(spark, pm10=0), strict=True).first().aqi == 0
