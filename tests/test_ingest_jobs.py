import datetime
import logging
import math

import pytest
from pyspark.errors import SparkRuntimeException
from hazecast.plans import ingest
from hazecast.sources import payloads
from tests import builders as build
from tests.builders import make_df
from tests.compare import assert_same_table


def collect_stored_rows(table, *columns):
    return [
        tuple(row)
        for row in table.read()
        .orderBy("city_name", "timestamp")
        .select(*columns)
        .collect()
    ]


def test_response_must_be_single_well_formed_json_object(spark):
    valid = build.weather_json(0)
    # Synthetic responses, deliberately malformed for this test.
    malformed = [
        valid[:-1],
        valid + " x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        "",
    ]
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],[{"_seal":""}]] junk',
        "],[{}",
        "]] junk",
    ]
    malformed += ["null", "]]", *[valid + suffix for suffix in suffixes]]
    responses = [valid, *malformed, build.weather_json(0, dt=10**17)]
    polls = make_df(
        spark,
        "live_polls",
        [
            build.make_poll(n, "A", 0, weather_json=text)
            for n, text in enumerate(responses)
        ],
    )
    rows = payloads.parse_current_weather(polls).orderBy("poll_id").collect()
    assert [row.problem for row in rows] == [
        None,
        *["unreadable_weather"] * len(malformed),
        "weather_without_time",
    ]
    assert [row.response for row in rows] == [None, *responses[1:]]


def test_backfill_writes_quarantines_logs_and_is_idempotent(spark, warehouse, caplog):
    table = warehouse.features()
    quarantine = warehouse.quarantine
    table.create(
        make_df(spark, "hourly_features", build.make_aqi_rows("A", {-1: 400, 0: 400}))
    )
    entries = [
        (0, {"pm10": 54}),
        (1, {"pm10": 55}),
        (2, {"nh3": 1}),
        (None, {"pm10": 1}),
        (3, {"pm10": 9}),
    ]
    pollution = [
        build.make_archive_response(1, 1, "A", build.pollution_json(*entries)),
        build.make_archive_response(2, 1, "A", "<html>"),
    ]
    weather = [
        build.make_archive_response(
            1,
            1,
            "A",
            build.make_weather_history_json(
                range(4), relative_humidity_2m=[62.5, 63.5, 1, None]
            ),
        ),
        build.make_archive_response(
            2, 1, "A", build.make_weather_history_json(range(4))
        ),
        build.make_archive_response(
            3, 1, "A", build.make_weather_history_json(range(4), cloud_cover=[1])
        ),
    ]
    inputs = (
        make_df(
            spark,
            "backfill_requests",
            [build.make_backfill_request(1, "A", "2024-02-20", "2024-02-20")],
        ),
        make_df(spark, "pollution_archive", pollution),
        make_df(spark, "weather_archive", weather),
    )
    with caplog.at_level(logging.INFO, "hazecast"):
        for _ in range(2):
            ingest.run_backfill(*inputs, table, quarantine)
    assert collect_stored_rows(table, "aqi", "aqi_change_rate", "humidity") == [
        (400, 0, 60),
        (50, 0, 62),
        (51, 1, 64),
    ]
    assert "2 rows, 2024-02-20 00:00:00 to 2024-02-20 01:00:00" in caplog.text
    sources = ("pollution_history", "weather_history")
    rejection_reasons = [
        row.problem for source in sources for row in quarantine.read(source).collect()
    ]
    assert sorted(rejection_reasons) == [
        "entry_without_time",
        "ragged_weather_arrays",
        "unreadable_pollution",
    ]
    assert [
        row.entry_no for row in quarantine.read("unscorable_readings").collect()
    ] == [2]


def test_hourly_ingest_creates_table_and_records_rejection_reasons(spark, warehouse):
    polls = [
        build.make_poll(1, "A", 1.32, pm2_5=9.0),
        build.make_poll(2, "A", 1.33, pm2_5=35.4),
        build.make_poll(3, "A", 1.4, weather_json=None),
        build.make_poll(4, "A", 1.4, weather_json=build.weather_json(1, clouds={})),
        build.make_poll(5, "A", 1.4, pollution_json=build.pollution_json()),
        build.make_poll(
            6,
            "A",
            1.4,
            pollution_json=build.pollution_json((1, {"no": 1}), (1, {"pm10": 1})),
        ),
    ]
    archive = [
        build.make_archive_response(
            1, None, "A", build.pollution_json((0, {"pm10": 54}))
        ),
        build.make_archive_response(2, None, "A", ""),
    ]
    inputs = make_df(spark, "live_polls", polls), make_df(
        spark, "pollution_archive", archive
    )
    for _ in range(2):
        ingest.run_hourly_ingest(*inputs, warehouse.features(), warehouse.quarantine)
    assert collect_stored_rows(
        warehouse.features(), "hour", "aqi", "aqi_change_rate"
    ) == [(1, 100, 50)]
    assert [
        row.fetch_id for row in warehouse.quarantine.read("pollution_lookups").collect()
    ] == [2]
    assert [
        row.problem
        for row in warehouse.quarantine.read("polls").orderBy("poll_id").collect()
    ] == [
        "unreadable_weather",
        "incomplete_weather",
        "no_pollution_entries",
        "nothing_to_score",
    ]


WRITES = [
    build.write(1, "A", 0, 10.9, pressure=997.8, temp=math.inf),
    build.write(2, "A", 1, 20),
    build.write(3, "A", 1, 30),
    build.write(4, "A", 1, math.nan),
    build.write(5, None, 1, 50),
]


def test_incremental_writes_match_single_batch(spark, warehouse):
    for batch in (WRITES[:2], WRITES[2:], WRITES):
        ingest.run_pending_writes(
            make_df(spark, "feature_writes", batch),
            warehouse.features(),
            warehouse.quarantine,
        )
    assert collect_stored_rows(warehouse.features(), "aqi", "pressure", "temp") == [
        (10, 997, None),
        (30, 1012, 18.5),
    ]
    rejected = warehouse.quarantine.read("writes").orderBy("write_id").collect()
    assert [(row.write_id, row.offending_column) for row in rejected] == [
        (4, "aqi"),
        (5, "city_name"),
    ]


def test_invalid_write_in_strict_mode_raises_and_stores_nothing(spark, warehouse):
    pending_df = make_df(spark, "feature_writes", WRITES[:4])
    with pytest.raises(SparkRuntimeException, match="Write 4 has no usable aqi"):
        ingest.run_pending_writes(
            pending_df, warehouse.features(), warehouse.quarantine, strict=True
        )
    assert not warehouse.features().exists()


def test_upgrade_preserves_v1_and_never_overwrites_v2(spark, warehouse):
    legacy_df = make_df(
        spark,
        "legacy_features",
        build.make_aqi_rows("A", {0: 100, 1: 110, 3: 150, 4: 140}),
    )
    warehouse.features(1).create(legacy_df)
    ingest.run_upgrade(warehouse.features(1).read(), warehouse.features(2))
    with pytest.raises(FileExistsError):
        ingest.run_upgrade(legacy_df.limit(1), warehouse.features(2))
    assert collect_stored_rows(warehouse.features(2), "hour", "aqi_change_rate") == [
        (0, 0),
        (1, 10),
        (3, 0),
        (4, -10),
    ]
    assert_same_table(warehouse.features(1).read(), legacy_df)


def test_repair_keeps_latest_row_per_hour_and_is_idempotent(spark, warehouse, caplog):
    rows = build.make_aqi_rows(
        "A", {-0.5: 90, 0: 100, 0.25: 105, 0.75: 110, 1: None, 2: 130, 4.5: 150, 5: 140}
    )
    warehouse.features().create(make_df(spark, "hourly_features", rows))
    with caplog.at_level(logging.INFO, "hazecast"):
        for _ in range(2):
            repaired_df = ingest.run_repair(
                warehouse.features().read(), warehouse.features(3)
            )
    assert collect_stored_rows(
        warehouse.features(3), "day", "hour", "aqi", "aqi_change_rate", "n_merged"
    ) == [
        (19, 23, 90, 0, 1),
        (20, 0, 110, 20, 3),
        (20, 1, None, 0, 1),
        (20, 2, 130, 0, 1),
        (20, 4, 150, 0, 1),
        (20, 5, 140, -10, 1),
    ]
    assert "moved 3 rows onto their hour and displaced 2" in caplog.text
    assert warehouse.features().read().count() == len(rows)
    expected_df = repaired_df.drop("source_at", "n_merged")
    assert_same_table(
        ingest.run_repair(expected_df, warehouse.features(3)).select(
            expected_df.columns
        ),
        expected_df,
    )
