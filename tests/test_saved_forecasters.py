import numpy as np
import pyarrow.compute as pc
from pyspark.ml import PipelineModel

from hazecast.models.stages import build_forecaster
from hazecast.plans import bulk_scoring
from hazecast.sources.inputs import read_table
from tests import builders as build
from tests.compare import assert_frames_match, assert_same_table, sql_result, to_pandas


def test_loaded_pipeline_matches_registry_forecasts(spark, warehouse, awkward_dir):
    bulk_scoring.save_forecasters(
        warehouse.registry.entries(), warehouse.forecasters, [24]
    )
    bulk_scoring.save_forecasters(
        read_table(spark, awkward_dir, "model_versions"), warehouse.forecasters, [72]
    )
    [loaded_model] = bulk_scoring.load_forecasters(warehouse.forecasters)
    features_df = read_table(spark, awkward_dir, "hourly_features")
    expected = sql_result("score_stored_history", awkward_dir).filter(
        pc.field("horizon_hours") == 72
    )
    assert_same_table(loaded_model.transform(features_df), expected)

    for _ in range(2):
        bulk_scoring.run_bulk_scoring(
            features_df, warehouse.forecasters, warehouse.table("scored")
        )
    assert_same_table(warehouse.table("scored").read(), expected)
    actual_latest = (
        to_pandas(warehouse.table("scored").read())
        .sort_values("issued_at")
        .groupby("city_name")
        .tail(1)
    )
    expected_latest = to_pandas(sql_result("forecast_latest", awkward_dir)).query(
        "horizon_hours == 72"
    )
    columns = ["city_name", "issued_at", "model_version", "is_fallback", "aqi"]
    assert_frames_match(
        actual_latest.assign(aqi=np.rint(actual_latest.predicted_aqi)),
        expected_latest[columns],
    )


def test_feature_stage_params_are_saved_with_pipeline(spark, tmp_path):
    leaf = {"tree_no": 0, "node_no": 0, "leaf_value": 7.5, "cover": 1}
    model = build_forecaster(
        build.make_df(spark, "model_versions", [{"nodes": [leaf]}]).selectExpr(
            "inline(nodes)"
        ),
        24,
        3,
    )
    rows_with_10h_gap = build.make_aqi_rows(
        "A", dict.fromkeys([*range(30), *range(40, 73)], 50)
    )
    features_df = build.make_df(spark, "hourly_features", rows_with_10h_gap)
    assert model.transform(features_df).where("NOT is_fallback").isEmpty()

    model.stages[0].set(model.stages[0].limit, 10)
    model.save(str(tmp_path / "model"))
    [row] = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(features_df)
        .where("NOT is_fallback")
        .collect()
    )
    assert (row.current_aqi, row.predicted_aqi, row.model_version) == (50, 7.5, 3)
