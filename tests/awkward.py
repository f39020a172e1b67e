"""Generate a small dataset with many edge cases.

All data, including the truncated and malformed responses, is synthetic.
"""

import json
import math
import random
from pathlib import Path

from hazecast.schema import POLLUTANTS, READING_COLUMNS, INTEGER_COLUMNS
from tests import builders as build

HOT_CITY = "Busy"
CITIES = (HOT_CITY, "busy", "Busy ", "Café", "Café", 'O\'Hare/North, "Old"')

MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "<html>Bad gateway</html>",
    '{"cod": 429}',
    '{"list": []}',
    '{"list": null}',
)
EDGE_CASE_PREDICTIONS = (None, math.nan, math.inf, 150.5, 100.5, -12.0)
FOREST_SPLITS = {
    "aqi": (60, 220),
    "aqi_rmean_72": (80, 200),
    "temp": (10, 25),
    "hour": (0, 23),
    "nh3": (2, 8),
}


def _corrupt_payload(payload: str, rng: random.Random) -> str | None:
    if rng.random() > 0.25:
        return payload
    variants = [
        payload[:-1],
        payload[: len(payload) // 2],
        payload + "}",
        payload + payload,
        f"[{payload}]",
        f" {payload}\n",
    ]
    return rng.choice([*MALFORMED_PAYLOADS, *variants])


def _generate_components(rng: random.Random) -> dict | None:
    if rng.random() < 0.12:
        return rng.choice([None, {}, {"no": 1, "nh3": 2.5}])
    edge_values = [None, -9999, -0.4, 0, 1e7, 35.45, 54.7]
    return {
        name: rng.choice(edge_values) if rng.random() < 0.1 else rng.uniform(0, 140)
        for name in POLLUTANTS
    }


def _features(rng: random.Random) -> list[dict]:
    rows = []
    for city_index, city in enumerate(CITIES):
        outages = {
            hour
            for start in (200, 620)
            for hour in range(start, start + (3, 6, 7, 75, 80, 150)[city_index])
        }
        hour_range = range(40 * city_index, 1100 - 60 * city_index)
        hours = [
            hour for hour in hour_range if hour not in outages and rng.random() > 0.05
        ]
        rows += build.make_cyclic_series(city, hours, 90 + 25 * city_index, city_index)
    for _ in range(150):
        column, start = rng.choice(READING_COLUMNS), rng.randrange(len(rows))
        missing_value = (
            None if column in INTEGER_COLUMNS else rng.choice([None, math.nan])
        )
        for row in rows[start : start + rng.choice([1, 1, 2, 6, 9])]:
            row[column] = missing_value
    # Skew the data: one city's off-hour readings make up a third of all rows. Some are a whole number of hours apart.
    offsets = (1e-7, 0.25, 0.5, 0.9999)
    rows += build.make_cyclic_series(
        HOT_CITY,
        [h + o for h in range(900) for o in offsets if rng.random() < 0.7],
        140,
        9,
    )
    rows += build.make_aqi_rows("Flat", dict.fromkeys(range(800, 1100), 500))
    rows += build.make_aqi_rows("Zero", {-1300: 0, -1299: 0, 5: 10})
    rows += build.make_aqi_rows("Single", {7: 151})
    rows += build.make_aqi_rows("Off the hour", {1.5: 700, 2.5: -3, 25.5: 51})
    rows += build.make_aqi_rows(
        "Before the epoch", {-474_560.5: 60, -474_560: 61, -474_556: 65, -474_536: 70}
    )
    rows += build.make_aqi_rows(
        "Ends in nulls",
        {0: None, **{hour: 100 + hour % 7 for hour in range(1, 150)}, 152: None},
    )
    rows += [
        build.make_feature_row("Blank", hour, None, dominant_pollutant=None, temp=None)
        for hour in range(3)
    ]
    rng.shuffle(rows)
    return rows


def _generate_polls(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id in rng.sample(range(10_000), 500):
        city = rng.choice([HOT_CITY, HOT_CITY, *CITIES, "Newcomer"])
        hours = rng.uniform(1085, 1115) if rng.random() < 0.9 else rng.uniform(200, 260)
        overrides = rng.choice(
            [{}] * 12
            + [{"wind": {"speed": 1}}, {"wind": None}, {"dt": None}, {"clouds": {}}]
        )
        entries = [
            (rng.choice([hours, None, 0]), _generate_components(rng))
            for _ in range(rng.choice([1, 1, 2]))
        ]
        weather = _corrupt_payload(build.weather_json(hours, **overrides), rng)
        pollution = _corrupt_payload(build.pollution_json(*entries), rng)
        rows.append(
            build.make_poll(
                poll_id, city, hours, weather_json=weather, pollution_json=pollution
            )
        )
    rows.append(build.make_poll(10_001, "Always rejected", 1100, weather_json=None))
    return rows + rng.sample(rows, 40) + rows[:1] * 30


def _generate_archives(rng: random.Random) -> tuple[list[dict], list[dict], list[dict]]:
    requests = [
        build.make_backfill_request(1, HOT_CITY, "2024-02-28", "2024-03-01"),
        build.make_backfill_request(
            2, HOT_CITY, "2024-02-29", None, requested_at=build.at(263.99)
        ),
        build.make_backfill_request(3, "busy", None, "2024-02-29"),
        build.make_backfill_request(4, "Newcomer", "2024-03-01", "2024-03-01"),
        build.make_backfill_request(5, CITIES[3], "2024-03-01", "2024-02-28"),
        build.make_backfill_request(6, CITIES[4], "2019-01-01", "2020-11-26"),
    ]
    pollution, weather = [], []
    for fetch_id in rng.sample(range(1000), 45):
        request = rng.choice(requests)
        request_id = rng.choice([request["request_id"]] * 8 + [99])
        city = rng.choice([request["city_name"]] * 8 + ["Elsewhere"])
        hours = [
            rng.choice([hour] * 12 + [hour - 1, hour + 0.5])
            for hour in range(186, 270)
            if rng.random() < 0.8
        ]
        entries = [
            (rng.choice([hour] * 20 + [None]), _generate_components(rng))
            for hour in hours
        ]
        pollution.append(
            build.make_archive_response(
                fetch_id,
                request_id,
                city,
                _corrupt_payload(build.pollution_json(*entries), rng),
            )
        )
        humidity = [rng.choice([62.5, 63.5, 70.2, 71, -0.5, None]) for _ in hours]
        body = json.loads(
            build.make_weather_history_json(hours, relative_humidity_2m=humidity)
        )
        body["hourly"]["time"][:6] = [
            None,
            "",
            "2024-02-30T01:00",
            "2024-2-28T1:00",
            "2024-02-28T24:00",
            "2024-02-28",
        ]
        body["hourly"].update(
            rng.choice([{}] * 8 + [{"cloud_cover": [1]}, {"wind_speed_10m": None}])
        )
        weather.append(
            build.make_archive_response(
                fetch_id, request_id, city, _corrupt_payload(json.dumps(body), rng)
            )
        )
    for fetch_id in range(1000, 1300):
        lookup_payload = build.pollution_json(
            (rng.randrange(1084, 1115), _generate_components(rng))
        )
        pollution.append(
            build.make_archive_response(
                fetch_id,
                None,
                rng.choice([*CITIES, "Newcomer"]),
                _corrupt_payload(lookup_payload, rng),
            )
        )
    return requests, pollution + rng.sample(pollution, 30), weather + weather[:5]


def _generate_writes(rng: random.Random) -> list[dict]:
    rows = []
    for write_id in rng.sample(range(1000), 200):
        city = rng.choice([*CITIES, "Newcomer", None])
        hours = rng.choice([0, 1, 1.25, 300, 301, 1500, -9000])
        edge_case = {
            rng.choice(READING_COLUMNS): rng.choice(
                [None, math.nan, math.inf, -math.inf, 2.0**63, -(2.0**63), -7.9]
            )
        }
        rows.append(
            {**build.write(write_id, city, hours, rng.uniform(0, 400)), **edge_case}
        )
    return rows + rows[:15] + [build.write(1001, HOT_CITY, 0, 50, timestamp=None)]


def _generate_forecast_log(rng: random.Random) -> list[dict]:
    rows = []
    for forecast_id in rng.sample(range(100_000), 3000):
        city = rng.choice([HOT_CITY, HOT_CITY, *CITIES, "Flat", "Unknown"])
        model = rng.choice(["ridge", "Ridge", "forest"])
        hours = rng.randrange(0, 1100, 12) + rng.choice([0, 0, 0, 0.25])
        prediction = (
            rng.choice(EDGE_CASE_PREDICTIONS)
            if rng.random() < 0.1
            else rng.gauss(140, 50)
        )
        rows.append(
            build.make_logged_forecast(
                forecast_id, city, model, hours, rng.choice([24, 48, 72]), prediction
            )
        )
    rows += [
        build.make_logged_forecast(200_000 + hour, "Flat", "exact", hour, 24, 500.0)
        for hour in range(900, 1000, 9)
    ]
    return (
        rows
        + rows[:50]
        + [build.make_logged_forecast(300_000, "Ends in nulls", "once", 3, 48, 90.0)]
    )


def _generate_model_versions() -> list[dict]:
    def make_forest(seed: int) -> list[dict]:
        return build.make_random_forest_nodes(
            FOREST_SPLITS, trees=3, depth=4, seed=seed
        )

    base_metrics = {"rmse": 20.0, "mae": 12.0, "r2": 0.5}
    entries = [
        ("aqi_random_forest_24h", 9, make_forest(1), base_metrics),
        ("aqi_random_forest_24h", 10, make_forest(2), base_metrics),
        ("aqi_random_forest_24h", 2, make_forest(3), base_metrics),
        ("aqi_random_forest_48h", 1, make_forest(4), {**base_metrics, "r2": math.nan}),
        ("aqi_random_forest_48h", 2, [], {**base_metrics, "r2": math.nan}),
        ("aqi_random_forest_72h", 1, None, {}),
        ("aqi_random_forest_72h", 4, make_forest(5), {}),
        ("AQI_random_forest_72h", 7, make_forest(6), base_metrics),
    ]
    return [
        build.model_version(index, *entry[:3], **entry[3])
        for index, entry in enumerate(entries)
    ]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    features = _features(rng)
    requests, pollution, weather = _generate_archives(rng)
    return build.write_dataset(
        data_dir,
        hourly_features=features,
        legacy_features=features[::2],
        feature_writes=_generate_writes(rng),
        live_polls=_generate_polls(rng),
        backfill_requests=requests,
        pollution_archive=pollution,
        weather_archive=weather,
        forecast_log=_generate_forecast_log(rng),
        model_versions=_generate_model_versions(),
    )
