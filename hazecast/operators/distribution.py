"""Column distribution statistics: summaries, histograms, box plots and yearly averages.

Exact statistics are computed from value counts, which are partially aggregated before the shuffle. AQI has
about 500 distinct values, so the window functions see at most that many rows per series, whatever its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.functions.stats import sample_std
from hazecast.schema import MEASURE_COLUMNS, SERIES_KEY

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
HISTOGRAM_BINS = 30
WHISKER_IQR_FACTOR = 1.5

# A KLL sketch of this size has a rank error below 0.2%, with 99% confidence.
_SKETCH_SIZE = 2048


def _value_counts(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Count rows per group and ``value`` as ``weight``. Nulls get weight 0, which preserves all-null groups."""
    return df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count(column).alias("weight")
    )


def _with_quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's ``n``, ``mean`` and linearly interpolated quartiles to each value count."""
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    cumulative_counts = counts.selectExpr(
        "*",
        f"sum(weight) OVER (PARTITION BY {', '.join(keys)} ORDER BY value) AS upto",
        f"sum(weight) {group_window} AS n",
        f"try_divide(sum(double(value) * weight) {group_window}, sum(weight) {group_window}) AS mean",
    )
    quartile_exprs = []
    for name, quantile in QUARTILES.items():
        position = f"({quantile}D * (n - 1))"
        lower, upper = (
            f"min(IF(upto > {round_fn}{position}, double(value), NULL)) {group_window}"
            for round_fn in ("floor", "ceil")
        )
        quartile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({position} - floor{position}) AS {name}"
        )
    return cumulative_counts.selectExpr("*", *quartile_exprs)


def describe_series(
    features: DataFrame, column: str = "aqi", keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each series."""
    sum_of_squares = "sum(weight * (value - mean) * (value - mean))"
    return (
        _with_quartiles(_value_counts(features, column, keys), keys)
        .groupBy(*keys, "n")
        .agg(
            F.first("mean").alias(f"mean_{column}"),
            F.expr(f"IF(n > 1, sqrt({sum_of_squares} / (n - 1)), NULL)").alias(
                f"std_{column}"
            ),
            F.min("value").alias(f"min_{column}"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.max("value").alias(f"max_{column}"),
        )
    )


def hourly_boxplot(
    features: DataFrame, column: str = "aqi", keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per series and UTC hour of day."""
    group_keys = [*keys, "hour"]
    non_null_df = features.filter(F.isnotnull(column)).withColumn(
        "hour", clock.utc_hour("timestamp").cast("int")
    )
    fence_margin = f"{WHISKER_IQR_FACTOR}D * (q3 - q1)"
    is_inlier = f"value BETWEEN q1 - {fence_margin} AND q3 + {fence_margin}"
    return (
        _with_quartiles(_value_counts(non_null_df, column, group_keys), group_keys)
        .groupBy(*group_keys, "n", *QUARTILES)
        .agg(
            F.expr(f"least(q1, min(IF({is_inlier}, value, NULL))) AS whisker_low"),
            F.expr(f"greatest(q3, max(IF({is_inlier}, value, NULL))) AS whisker_high"),
            F.expr(f"sum(IF({is_inlier}, 0, weight)) AS n_outliers"),
        )
    )


def aqi_histogram(
    features: DataFrame, bins: int = HISTOGRAM_BINS, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Count each series' AQI values in equal-width bins between its min and max, including empty bins.

    Bins are assigned with integer arithmetic, so a value on a bin edge always goes to the upper bin. A
    constant series gets a range of width one centred on its value.
    """
    series_window = Window.partitionBy(*keys)
    bin_index = f"IF(low = high, {bins // 2}, least({bins} * (value - low) DIV (high - low), {bins - 1}))"
    bin_counts = (
        _value_counts(features.filter("aqi IS NOT NULL"), "aqi", keys)
        .withColumn("value", F.col("value").cast("decimal(20)"))
        .withColumns(
            {
                "low": F.min("value").over(series_window),
                "high": F.max("value").over(series_window),
            }
        )
        .groupBy(*keys, "low", "high", F.expr(f"int({bin_index}) AS bin"))
        .agg(F.sum("weight").alias("n"))
        .groupBy(*keys, "low", "high")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, n))) AS counts"))
    )
    range_start = "double(low) - IF(low = high, 0.5D, 0D)"
    range_width = "IF(low = high, 1D, double(high - low))"
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *keys,
        "bin",
        f"{range_start} + bin * {range_width} / {bins} AS bin_low",
        f"{range_start} + (bin + 1) * {range_width} / {bins} AS bin_high",
        "coalesce(try_element_at(counts, bin), 0) AS n",
    )


def dominant_pollutant_counts(
    features: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Rank each series' pollutants by how often they were the dominant pollutant."""
    series_window = Window.partitionBy(*keys)
    return (
        features.filter("dominant_pollutant IS NOT NULL")
        .groupBy(*keys, "dominant_pollutant")
        .agg(F.count("*").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(series_window))
        .withColumn(
            "frequency_rank",
            F.row_number().over(
                series_window.orderBy(F.desc("n"), "dominant_pollutant")
            ),
        )
    )


def regime_shift(features: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute AQI mean and standard deviation per series and UTC year, and the mean's relative change from the first year."""
    first_year_mean = F.first("mean_aqi").over(
        Window.partitionBy(*keys).orderBy("year")
    )
    return (
        features.filter("aqi IS NOT NULL")
        .groupBy(*keys, F.year(clock.utc_date("timestamp")).alias("year"))
        .agg(
            F.count("*").alias("n"),
            F.avg("aqi").alias("mean_aqi"),
            sample_std("aqi").alias("std_aqi"),
        )
        .withColumn("change_from_first", F.try_divide("mean_aqi", first_year_mean) - 1)
    )


def split_shift(split_df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compare each series' AQI statistics between its train and test splits."""
    aqi_by_split = {
        split: f"IF(split = '{split}', aqi, NULL)" for split in ("train", "test")
    }
    count_aggs = [
        F.expr(f"count({value}) AS n_{split}") for split, value in aqi_by_split.items()
    ]
    stat_aggs = [
        statistic
        for split, value in aqi_by_split.items()
        for statistic in (
            F.expr(f"avg({value}) AS mean_{split}"),
            sample_std(value).alias(f"std_{split}"),
        )
    ]
    summary = split_df.groupBy(*keys).agg(*count_aggs, *stat_aggs).filter("n_train > 0")
    return summary.withColumn(
        "relative_change", F.try_divide("mean_test", "mean_train") - 1
    )


def approx_yearly_quantiles(
    features: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per UTC year and column across all series."""
    summary_structs = ", ".join(
        f"""struct('{name}' AS column_name, count({name}) AS n, min({name}) AS min_value, max({name}) AS max_value,
                   kll_sketch_agg_double({name}, {_SKETCH_SIZE}) AS sketch)"""
        for name in columns
    )
    quartile_exprs = [
        f"kll_sketch_get_quantile_double(sketch, {quantile}D) AS {name}"
        for name, quantile in QUARTILES.items()
    ]
    return (
        features.selectExpr(
            "timestamp", *[f"nanvl(double({name}), NULL) AS {name}" for name in columns]
        )
        .groupBy(F.year(clock.utc_date("timestamp")).alias("year"))
        .agg(F.expr(f"array({summary_structs}) AS summaries"))
        .selectExpr("year", "inline(summaries)")
        .filter("n > 0")
        .selectExpr(
            "year", "column_name", "n", "min_value", *quartile_exprs, "max_value"
        )
    )
