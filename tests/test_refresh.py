"""Tests that an incremental training set refresh matches a full rebuild while recomputing only affected days."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hazecast.operators import influence
from hazecast.operators.features import FEATURES, LEVEL, training_frame
from hazecast.plans.refresh import run_refresh, with_change_types
from hazecast.queries import series
from hazecast.schema import PRIMARY_KEY
from hazecast.sources import scratch
from hazecast.sources.inputs import table_path
from hazecast.sources.training_set import TRAINING_SET_SCHEMA, TrainingSet
from hazecast.sources.warehouse import Warehouse
from tests import builders as build
from tests.compare import assert_frames_match, assert_same_table, sql_result, to_pandas


def test_refresh_query_matches_full_rebuild_diff(spark, small_dir, tmp_path):
    updated_dir = build.write_dataset(tmp_path)
    pq.write_table(
        sql_result("upsert_features", small_dir),
        table_path(updated_dir, "hourly_features"),
    )
    before, after = (
        to_pandas(sql_result("training_frame", d)).set_index(list(PRIMARY_KEY))
        for d in (small_dir, updated_dir)
    )
    before, after = before.align(after)
    numeric_columns = [*FEATURES, LEVEL]
    is_changed = ((before[numeric_columns] - after[numeric_columns]).abs() > 1e-6).any(
        axis=1
    ) | (before.is_imputed != after.is_imputed)
    change_types = np.select(
        [before.aqi.isna(), after.aqi.isna(), is_changed],
        ["added", "removed", "changed"],
        "unchanged",
    )
    assert len(set(change_types)) >= 3
    actual = to_pandas(series.refresh_training_set(spark, small_dir))
    expected = after.assign(change_type=change_types)
    assert_frames_match(
        *(
            pdf.astype({"is_imputed": "boolean"})
            for pdf in (actual, expected.reset_index())
        )
    )


def test_refresh_propagates_across_long_gaps_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def refresh(*writes):
        writes_df = build.make_df(spark, "feature_writes", writes)
        changes_pdf = to_pandas(
            run_refresh(writes_df, feature_table, training_set, warehouse.quarantine)
        )
        assert_same_table(
            training_set.read(),
            training_frame(feature_table.read(), 30).select(*TRAINING_SET_SCHEMA.names),
        )
        hours = (changes_pdf.timestamp - build.START) // pd.Timedelta(hours=1)
        return (
            hours.groupby([changes_pdf.city_name, changes_pdf.change_type])
            .agg(sorted)
            .to_dict()
        )

    warehouse = Warehouse(spark, str(tmp_path), "month")
    feature_table = warehouse.features()
    training_set = warehouse.training_set(30)
    missing_temp_rows = [
        build.make_feature_row("A", hour, 50, temp=None if hour > 150 else 0.0)
        for hour in range(1500)
    ]
    missing_co_rows = [
        build.make_feature_row("B", hour, 50, co=None if 100 < hour < 107 else 1.0)
        for hour in range(200)
    ]
    feature_table.create(
        build.make_df(spark, "hourly_features", missing_temp_rows + missing_co_rows)
    )

    writes = [
        build.write(1, "A", 1400, 50, temp=99.0),
        build.write(2, "B", 107, 50, co=None),
    ]
    assert refresh(
        *writes, build.write(3, "B", 2000, 50), build.write(4, "B", 90, None)
    ) == {
        ("A", "added"): list(range(1400, 1407)),
        ("A", "changed"): list(range(151, 157)),
        ("B", "added"): list(range(170, 176)),
        ("B", "removed"): [107],
    }
    assert warehouse.quarantine.read("writes").count() == 1

    writes = [
        build.write(5, "A", 149, 80, temp=0.0),
        build.write(6, "B", 107, 50),
        build.write(7, "B", 20.5, 400),
    ]
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(TrainingSet, "apply")
        refresh(*writes)
    assert refresh(*writes)["B", "added"] == [107]
    assert refresh(*writes) == {}


def test_recomputes_only_affected_days(spark):
    features_df = build.make_df(
        spark,
        "hourly_features",
        build.make_aqi_rows("A", dict.fromkeys(range(0, 2400, 6), 50)),
    )
    day_index = influence.build_day_index(features_df)
    affected_days = influence.find_affected_days(
        features_df.where(features_df.timestamp == build.at(1200)), day_index, 72
    )
    assert (
        affected_days.count(),
        influence.find_input_days(affected_days, day_index, 72).count(),
    ) == (9, 17)


def test_day_bitmaps_fit_broadcast_limit_and_filter_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 2000)
    key_exprs = (
        "string(id & 1) AS city_name",
        "timestamp_seconds(id * 43200) AS timestamp",
    )
    df = spark.range(-400, 400).selectExpr("id", *key_exprs)
    day_bitmaps = scratch.materialize_lookup_table(
        influence.to_day_bitmaps(influence.with_day_no(df.where("id % 3 = 0"))), "days"
    )
    for keep_matches in (True, False):
        filtered_df = influence.filter_by_day_bitmaps(df, day_bitmaps, keep_matches)
        assert sorted(row.id for row in filtered_df.collect()) == [
            n for n in range(-400, 400) if (n % 3 == 0) == keep_matches
        ]
        assert (
            "hashpartitioning"
            not in filtered_df._jdf.queryExecution().executedPlan().toString()
        )


def test_unchanged_days_bypass_shuffle(spark):
    hourly_df = spark.range(0, 240, 1, 1).selectExpr(
        "'A' city_name", "timestamp_seconds(id * 3600) timestamp", "id"
    )
    changes_df = hourly_df.where("id IN (5, 239)").selectExpr(
        *PRIMARY_KEY, "IF(id = 5, 'changed', 'removed') AS change_type"
    )
    rows = (
        with_change_types(hourly_df.where("id < 239"), changes_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    expected = dict.fromkeys(range(239), "unchanged") | {5: "changed", None: "removed"}
    assert len(rows) == 240 and {row.id: row.change_type for row in rows} == expected
    join_partition_ids = {row.task for row in rows if row.change_type != "unchanged"}
    assert not join_partition_ids & {
        row.task for row in rows if row.id in range(24, 216)
    }


@pytest.mark.parametrize(("period", "n_files"), [("month", 3), ("day", 1)])
def test_training_set_write_skips_repartition_for_long_periods(
    spark, tmp_path, period, n_files
):
    numeric_exprs = [
        f"1D AS {name}" for name in TRAINING_SET_SCHEMA.names[len(PRIMARY_KEY) : -1]
    ]
    key_exprs = "'A' AS city_name", "timestamp_seconds(id * 3600) AS timestamp"
    df = spark.range(0, 24, 1, 3).selectExpr(
        *key_exprs, *numeric_exprs, "false AS is_imputed"
    )
    training_set = TrainingSet(spark, str(tmp_path), period=period)
    training_set.create(df)
    assert len(training_set.read().inputFiles()) == n_files
    assert_same_table(training_set.read(), df)
