"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from hazecast.operators import evaluation, features, ordering
from hazecast.queries import forecasts, index, ingest, models, profiling, series
from hazecast.schema import READING_COLUMNS
from hazecast.sources.inputs import read_table, deduplicate_responses
from hazecast.sources.scratch import materialize
from tests.compare import to_pandas


def get_formatted_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_shuffle_keys(df) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", get_formatted_plan(df))
    ]


def count_shuffled_rows(df) -> list[int]:
    """Execute the plan and return the number of records written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return counts


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def stored(spark, tiny_dir):
    return read_table(spark, tiny_dir, "hourly_features")


@pytest.mark.parametrize(
    "query",
    [
        index.compute_aqi,
        index.averaged_aqi,
        ingest.backfill_progress,
        series.interpolate_limited,
        series.series_timeline,
        profiling.hourly_boxplot,
        profiling.feature_skew,
        models.persistence_forecast,
        forecasts.worst_alert,
        forecasts.alert_verification,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, tiny_dir, query
):
    plan = get_formatted_plan(query(spark, tiny_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_city_ridge_forecast_shuffles_once_by_city(spark, tiny_dir):
    assert get_shuffle_keys(models.city_ridge_forecast(spark, tiny_dir)) == [
        "city_name"
    ]


def test_off_hour_rows_are_filtered_before_shuffle(stored):
    plan = get_formatted_plan(features.training_frame(stored))
    assert plan.index("% 3600000000") < plan.index("hashpartitioning")


@pytest.mark.parametrize(
    "operator", [ordering.horizon_targets, ordering.with_change_from_preceding_row]
)
def test_raw_rows_are_never_shuffled_by_city_alone(stored, operator):
    [keys] = get_shuffle_keys(operator(stored))
    assert keys.startswith("city_name, ")


def test_skewed_city_is_distributed_evenly_across_partitions(spark):
    skewed_city_df = spark.range(40_000).selectExpr(
        "'Busy' AS city_name", "timestamp_seconds(id * 787) AS timestamp"
    )
    other_cities_df = spark.range(80_000).selectExpr(
        "string(id % 400)", "timestamp_seconds(id DIV 400 * 3600)"
    )
    df = skewed_city_df.union(other_cities_df).withColumn("aqi", F.lit(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        for operator in (ordering.series_timeline, ordering.horizon_targets):
            partition_ids = to_pandas(
                operator(df).withColumn("task", F.spark_partition_id())
            ).task
            assert partition_ids.value_counts(normalize=True).max() < 1.3 / 8
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_deduplication_shuffles_only_duplicates_by_fetch_id(
    spark, small_dir, no_automatic_broadcast
):
    archive_df = read_table(spark, small_dir, "pollution_archive")
    deduplicated_df = deduplicate_responses(archive_df)
    assert get_shuffle_keys(deduplicated_df) == ["fetch_id"]
    assert 0 < max(count_shuffled_rows(deduplicated_df)) < archive_df.count() / 10


def test_correlations_shuffle_one_partial_aggregate_per_city_and_task(spark, small_dir):
    matrix_df = profiling.correlation_matrix(spark, small_dir)
    assert count_shuffled_rows(matrix_df) == [matrix_df.count() // 256]


@pytest.fixture(scope="module")
def history(spark):
    """Return 100 days of hourly readings for each of 20 cities, with staggered end dates."""
    key_exprs = [
        "string(id % 20) AS city_name",
        "timestamp_seconds((id DIV 20 + id % 20 * 120) * 3600) AS timestamp",
    ]
    return spark.range(48_000).selectExpr(
        *key_exprs,
        *[f"id AS {name}" for name in READING_COLUMNS],
        "'o3' AS dominant_pollutant",
    )


def test_forecast_shuffles_only_latest_days_per_city(history, no_automatic_broadcast):
    latest_df = features.build_features_at_issue(
        history, materialize(features.get_latest_issue_hours(history), "test")
    )
    assert max(count_shuffled_rows(latest_df)) == 20 * 4 * 24


def test_forecast_evaluation_shuffles_only_issue_and_target_days(
    spark, history, no_automatic_broadcast
):
    issue_exprs = [
        "string(id) AS city_name",
        "'m' AS model_name",
        "timestamp_seconds(id * 5 * 86400) AS issued_at",
    ]
    log_df = spark.range(20).selectExpr(
        "id AS forecast_id", *issue_exprs, "48 AS horizon_hours", "1D AS predicted_aqi"
    )
    assert (
        max(count_shuffled_rows(evaluation.align_forecasts(log_df, history)))
        == 20 * 2 * 24
    )


def test_point_lookup_pushes_down_timestamp_filter(spark, tiny_dir):
    assert re.search(
        r"PushedFilters: .*LessThan\(timestamp",
        get_formatted_plan(series.point_lookup(spark, tiny_dir)),
    )


def test_scan_prunes_unused_columns(spark, tiny_dir):
    plan = get_formatted_plan(series.lag_rolling_features(spark, tiny_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<city_name:string,timestamp:timestamp,aqi:bigint>"
    ]
