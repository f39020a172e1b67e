"""Tests that streaming results match batch results regardless of batching, arrival order, replays or failures."""

import os
import shutil
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hazecast.sources.feature_store import FeatureTable
from hazecast.sources.folder import Folder
from hazecast.sources.inputs import read_table, table_path
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming import day_state, features, hours
from hazecast.streaming.features import (
    open_forecasts_table,
    ingest,
    ingest_and_forecast,
    update_previous_hours,
)
from hazecast.streaming.polls import run_available_now, read_poll_stream
from tests import builders as build
from tests.compare import assert_same_table, sql_result


@pytest.fixture
def deliver(spark, tmp_path, awkward_dir, monkeypatch):
    """Return a function that runs a streaming job on polls split randomly across three files.

    The second micro-batch fails once before commit, and the third file's modification time is backdated by 30 days.
    """

    def fail_commit(*_):
        raise InterruptedError

    def run_job(make_job):
        polls = pq.read_table(table_path(awkward_dir, "live_polls"))
        landing_dir = tmp_path / "landing"
        checkpoint_dir = str(tmp_path / "checkpoint")
        landing_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(3).permutation(polls.num_rows), 3)
        ):
            pq.write_table(
                polls.take(row_indices), landing_dir / f"{file_index}.parquet"
            )
            if file_index == 2:
                os.utime(landing_dir / "2.parquet", (time.time() - 30 * 86_400,) * 2)
            job = make_job(
                read_poll_stream(spark, str(landing_dir), max_files_per_batch=1)
            )
            if file_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Folder, "touch", fail_commit)
                    run_available_now(job, checkpoint_dir)
            else:
                run_available_now(job, checkpoint_dir)

    return run_job


def test_ingest_matches_batch(spark, warehouse, awkward_dir, deliver):
    previous_hour_index = update_previous_hours(
        warehouse, table_path(awkward_dir, "pollution_archive")
    )
    deliver(
        lambda polls: ingest(
            polls, previous_hour_index, warehouse.features(), warehouse.quarantine
        )
    )
    assert_same_table(
        warehouse.features().read(), sql_result("hourly_ingest", awkward_dir)
    )
    n_rejected = sum(
        sql_result("ingest_freshness", awkward_dir)["n_rejected"].to_pylist()
    )
    assert warehouse.quarantine.read("polls").count() == n_rejected


@pytest.mark.parametrize(
    "order", [("live_polls", "pollution_archive"), ("pollution_archive", "live_polls")]
)
def test_ingest_is_independent_of_poll_and_archive_arrival_order(
    spark, tmp_path, awkward_dir, order
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "month")
    landing_dirs = [tmp_path / name for name in sorted(order)]
    for landing_dir in landing_dirs:
        landing_dir.mkdir()
    for name in order:
        shutil.copy(table_path(awkward_dir, name), tmp_path / name)
        features.run_recurring_ingest(warehouse, *map(str, landing_dirs))
    assert_same_table(
        features.read_polled_hours(warehouse),
        sql_result("stream_polls_and_archive", awkward_dir),
    )


def test_late_reading_corrects_stored_change_rate_even_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    polls_dir = tmp_path / "polls"
    archive_dir = tmp_path / "archive"
    for landing_dir in (polls_dir, archive_dir):
        landing_dir.mkdir()

    def write_archive_response(fetch_id, components):
        response = build.make_archive_response(
            fetch_id,
            None,
            "A",
            build.pollution_json(*[(hour, components) for hour in (4, 6, 30)]),
        )
        pq.write_table(
            build.make_arrow_table("pollution_archive", [response]),
            archive_dir / f"{fetch_id}.parquet",
        )

    def collect_change_rates():
        return [
            row.aqi_change_rate
            for row in warehouse.features().read().orderBy("timestamp").collect()
        ]

    def ingest_all():
        features.run_recurring_ingest(warehouse, str(polls_dir), str(archive_dir))
        return collect_change_rates()

    backfilled_row = build.make_feature_row("A", 7, 80, aqi_change_rate=3.0)
    warehouse.features().create(
        build.make_df(spark, "hourly_features", [backfilled_row])
    )
    pq.write_table(
        build.make_arrow_table("live_polls", [build.make_poll(1, "A", 5, pm2_5=35.4)]),
        polls_dir / "1.parquet",
    )
    assert ingest_all() == [0, 3]
    write_archive_response(9, {"pm10": 54})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(FeatureTable, "upsert_polled")
        ingest_all()
    assert ingest_all() == [50, 3]
    write_archive_response(2, {"nh3": 1})
    update_previous_hours(warehouse, str(archive_dir))
    assert collect_change_rates() == [0, 3]


def test_incremental_run_parses_only_new_responses_and_reads_only_polled_days(
    spark, warehouse, tmp_path
):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()

    def ingest_response(fetch_id, *entries):
        response = build.make_archive_response(
            fetch_id, None, "A", build.pollution_json(*entries)
        )
        pq.write_table(
            build.make_arrow_table("pollution_archive", [response]),
            archive_dir / f"{fetch_id}.parquet",
        )
        return update_previous_hours(warehouse, str(archive_dir))

    ingest_response(5, (0, {"pm10": 54}), (48, {"pm10": 54}), (240, {"pm10": 54}))
    # Deliberately corrupt the processed file so that any attempt to reread it fails.
    (archive_dir / "5.parquet").write_bytes(b"not a Parquet file")
    ingest_response(9, (0, {"pm10": 154}))
    previous_hour_index = ingest_response(2, (240, {"pm10": 154}))
    polled_df = build.make_df(
        spark, "hourly_features", build.make_aqi_rows("A", {1: 0, 241: 0})
    )
    rows = previous_hour_index.read_parts_of(polled_df).orderBy("timestamp").collect()
    assert [(row.fetch_id, row.previous_aqi) for row in rows] == [(5, 50), (2, 100)]


def test_hourly_readings_match_batch(spark, warehouse, awkward_dir, deliver):
    table = hours.open_readings_table(spark, warehouse.path("readings"))
    deliver(lambda polls: hours.write_hourly_readings(polls, table))
    assert_same_table(table.read(), sql_result("stream_hourly_dedupe", awkward_dir))


def test_hourly_changes_match_batch(spark, warehouse, awkward_dir, deliver):
    table = hours.open_changes_table(spark, warehouse.path("changes"))
    deliver(lambda polls: hours.write_hourly_changes(polls, table))
    assert_same_table(
        table.read().drop("poll_id"), sql_result("stream_change_rate", awkward_dir)
    )


def test_stateful_changes_match_batch(spark, warehouse, awkward_dir, deliver):
    table = hours.open_changes_table(spark, warehouse.path("changes"))
    deliver(lambda polls: day_state.write_stateful_changes(polls, table))
    assert_same_table(
        table.read().drop("poll_id"), sql_result("stream_change_rate", awkward_dir)
    )


@pytest.mark.parametrize(
    ("lateness", "corrected"), [(None, [(2, 100, 100), (4, 0, 0)]), ("2 days", [])]
)
def test_late_poll_corrects_change_rate_across_midnight_unless_state_expired(
    spark, tmp_path, lateness, corrected
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def process_polls(*polls):
        updates = []
        pq.write_table(
            build.make_arrow_table("live_polls", polls),
            landing_dir / f"{polls[0]['poll_id']}.parquet",
        )
        writer = day_state.compute_change_updates(
            read_poll_stream(spark, str(landing_dir)), lateness
        ).writeStream
        writer = writer.outputMode("update").foreachBatch(
            lambda batch_df, _: updates.extend(batch_df.collect())
        )
        run_available_now(writer, str(tmp_path / "checkpoint"))
        return sorted((row.poll_id, row.aqi, row.aqi_change_rate) for row in updates)

    first_poll = build.make_poll(1, "A", 23, pm2_5=9.0)
    assert process_polls(first_poll, build.make_poll(2, "A", 24, pm2_5=35.4)) == [
        (1, 50, 0),
        (2, 100, 50),
    ]
    assert process_polls(build.make_poll(3, "A", 500, pm2_5=0), first_poll) == [
        (3, 0, 0)
    ]
    assert process_polls(build.make_poll(4, "A", 23.5, pm2_5=0)) == corrected


def test_recent_readings_update_hour_until_watermark_passes(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def process_polls(*polls):
        updates = []
        pq.write_table(
            build.make_arrow_table("live_polls", polls),
            landing_dir / f"{polls[0]['poll_id']}.parquet",
        )
        writer = hours.get_recent_readings(
            read_poll_stream(spark, str(landing_dir)), "6 hours"
        ).writeStream
        writer = writer.outputMode("update").foreachBatch(
            lambda batch_df, _: updates.extend(batch_df.collect())
        )
        run_available_now(writer, str(tmp_path / "checkpoint"))
        return sorted((row.poll_id, row.aqi) for row in updates)

    assert process_polls(
        build.make_poll(1, "A", 11.32), build.make_poll(2, "A", 11.33, pm2_5=9.0)
    ) == [(2, 50)]
    assert process_polls(
        build.make_poll(3, "A", 11.9, pm2_5=35.4), build.make_poll(4, "A", 30, pm2_5=0)
    ) == [(3, 100), (4, 0)]
    assert process_polls(build.make_poll(5, "A", 11.95)) == []
