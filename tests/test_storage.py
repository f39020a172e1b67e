import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazecast.operators.lookup import point_lookup
from hazecast.sources import scratch
from hazecast.sources.feature_store import FeatureTable
from hazecast.sources.folder import Folder
from hazecast.sources.tables import KeyedTable, list_superseded_folders
from tests.builders import make_aqi_rows, at, make_df

MARCH, APRIL = 300, 1100


def rows(spark, aqi_by_hour):
    return make_df(spark, "hourly_features", make_aqi_rows("A", aqi_by_hour))


def collect_aqi(df):
    return [row.aqi for row in df.orderBy("timestamp").collect()]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_upsert_updates_inserts_and_preserves_unmatched_rows(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("hazecast.sources.tables.BROADCAST_KEY_BYTES", broadcast_bytes)
    table = warehouse.features()
    table.upsert(rows(spark, {0: 10, 1: 11, MARCH: 30}))
    for _ in range(2):
        assert collect_aqi(table.upsert(rows(spark, {1: None, APRIL: 40}))) == [
            None,
            40,
        ]
        assert collect_aqi(table.read()) == [10, None, 30, 40]


def test_large_upsert_shuffles_only_partitions_whose_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    table = warehouse.features()
    uses_broadcast = []
    original_write = KeyedTable._write

    def record_join_strategies(keyed_table, revisions, *dfs):
        uses_broadcast.extend(
            "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()
            for df in dfs
        )
        return original_write(keyed_table, revisions, *dfs)

    existing = dict.fromkeys(range(0, 120, 6), 1)
    updates = dict.fromkeys([0, 25, 48, 72, 73, 74, 78, APRIL], 2)
    table.create(rows(spark, existing))
    monkeypatch.setattr("hazecast.sources.tables.BROADCAST_KEY_BYTES", 150)
    monkeypatch.setattr(KeyedTable, "_write", record_join_strategies)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert collect_aqi(table.upsert(rows(spark, updates))) == [2] * len(updates)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert uses_broadcast == [True, True, False]
    assert collect_aqi(table.read()) == [
        aqi for _, aqi in sorted((existing | updates).items())
    ]


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshot(
    spark, warehouse
):
    table = warehouse.features()
    table.create(rows(spark, {0: 10, 24: 30}))
    snapshot_df = table.read()
    table.upsert(rows(spark, {24: 31}))
    [shared_file] = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert "2024-02-20" in shared_file
    assert collect_aqi(snapshot_df) == [10, 30]


def test_upsert_filesystem_calls_do_not_grow_with_revision_count(
    spark, warehouse, monkeypatch
):
    def count_upsert_and_read_calls(aqi):
        calls, original_hadoop = [], Folder.hadoop
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder,
                "hadoop",
                lambda folder: calls.append(folder) or original_hadoop(folder),
            )
            warehouse.features().upsert(rows(spark, {MARCH: aqi}))
            assert collect_aqi(warehouse.features().read()) == [10, aqi]
        return len(calls)

    warehouse.features().create(rows(spark, {0: 10, MARCH: 30}))
    baseline_calls = count_upsert_and_read_calls(31)
    table_dir = Path(warehouse.path("features/v2"))
    for revision in range(3, 1001):
        shutil.copytree(
            table_dir / "revision=000002", table_dir / f"revision={revision:06d}"
        )
    assert count_upsert_and_read_calls(32) == baseline_calls


def test_superseded_folders_contain_no_current_rows(spark, warehouse):
    table = warehouse.features()
    path = warehouse.path("features/v2")
    for aqi_by_hour in ({0: 10, MARCH: 30}, {MARCH: 31}, {MARCH: 32}):
        table.upsert(rows(spark, aqi_by_hour))
    assert list_superseded_folders(spark, path) == [
        f"{path}/revision=000002",
        f"{path}/revision=000001/part=2024-03-03",
    ]


def test_failure_before_commit_marker_leaves_table_unchanged(
    spark, warehouse, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    table = warehouse.features()
    table.create(rows(spark, {0: 10, 1: 11}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "touch", fail_commit)
        table.upsert(rows(spark, {1: 99, MARCH: 30}))
    assert collect_aqi(table.read()) == [10, 11]
    table.upsert(rows(spark, {1: 99, MARCH: 30}))
    assert collect_aqi(table.read()) == [10, 99, 30]


def test_upsert_does_not_overwrite_concurrent_commit(spark, warehouse):
    table = warehouse.features()
    table.create(rows(spark, {0: 10}))

    def commit_concurrent_upsert(candidates_df):
        warehouse.features().upsert(rows(spark, {1: 11}))
        return candidates_df

    with pytest.raises(PySparkException, match="already exists"):
        table.table.upsert(
            rows(spark, {2: 12}).withColumn("poll_id", F.lit(1).cast("long")),
            commit_concurrent_upsert,
        )
    assert collect_aqi(table.read()) == [10, 11]


def test_stale_writer_does_not_commit(spark, warehouse, monkeypatch):
    table = warehouse.table("report")

    def write_with_concurrent_commit(df, folder):
        monkeypatch.undo()
        scratch.write_through(df, folder)
        table.write(spark.range(2))

    monkeypatch.setattr(
        "hazecast.sources.tables.write_through", write_with_concurrent_commit
    )
    with pytest.raises(RuntimeError, match="in the meantime"):
        table.write(spark.range(1))
    assert table.read().count() == 2


def test_upsert_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(TypeError, match="pressure"):
        warehouse.features().upsert(
            rows(spark, {0: 10}).withColumn("pressure", F.lit(997.8))
        )
    assert not warehouse.features().exists()


def test_replayed_poll_does_not_overwrite_newer_poll(spark, warehouse):
    table = warehouse.features()
    table.create(rows(spark, {0: 1}))
    for poll_id, aqi in ((7, 70), (5, 50)):
        table.upsert_polled(
            rows(spark, {0: aqi}).withColumn("poll_id", F.lit(poll_id).cast("long"))
        )
    assert collect_aqi(table.read()) == [70]


def test_time_range_read_prunes_partitions(spark, tmp_path):
    FeatureTable(spark, str(tmp_path), period="day").create(
        rows(spark, {0: 10, 24: 20, 25.5: 21, 48: 30})
    )
    table = FeatureTable(spark, str(tmp_path))
    assert len(table.read(at(24), at(47)).inputFiles()) == 1
    assert [
        table.aqi_at(city, at(hour)) for city, hour in (("A", 24), ("A", 25), ("a", 24))
    ] == [20, None, None]


def test_lookup_finds_no_match_in_empty_table_and_raises_on_missing_or_corrupt_table(
    spark, warehouse
):
    table = warehouse.features()
    with pytest.raises(FileNotFoundError):
        table.aqi_at("A", at(0))
    table.create(rows(spark, {}))
    lookup_keys_df = spark.createDataFrame(
        [("A", at(0))], "city_name string, wanted timestamp"
    )
    assert point_lookup(lookup_keys_df, table.read(), "wanted").select(
        "found", "aqi"
    ).collect() == [(False, None)]
    table.upsert(rows(spark, {0: 10}))
    # Deliberately corrupt the data file to trigger a read failure.
    next(Path(warehouse.root).rglob("part=*/*.parquet")).write_bytes(
        b"not a Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.aqi_at("A", at(0))


def test_overwritten_table_returns_only_latest_revision(spark, warehouse):
    table = warehouse.table("report")
    table.write(spark.range(3))
    table.write(spark.range(0))
    assert table.read().count() == 0
    assert list_superseded_folders(spark, warehouse.path("report")) == [
        warehouse.path("report/revision=000001")
    ]


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_context_exit(spark):
    with scratch.staged(spark.range(3), "test") as staged_df:
        path = staged_df.inputFiles()[0].removeprefix("file://")
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert Path(path).is_relative_to(checkpoint_dir.removeprefix("file:"))
        assert staged_df.count() == 3
    assert not os.path.exists(path)


def test_materialize_small_limits_file_count_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 200)
    counts_df = scratch.materialize_small(
        session.range(1000).selectExpr("id % 500 AS key").groupBy("key").count(), "test"
    )
    assert counts_df.count() == 500
    assert len(counts_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "test"
        )
