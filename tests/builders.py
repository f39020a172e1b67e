"""Builders for small input tables. All cities, readings and provider responses are synthetic."""

import datetime
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hazecast.schema import POLLUTANTS, WEATHER_COLUMNS
from hazecast.sources.inputs import SCHEMAS, table_path
from hazecast.sources.payloads import ARCHIVE_WEATHER_FIELDS

START = datetime.datetime(2024, 2, 20, tzinfo=datetime.UTC)
DEFAULT_POLLUTANTS = dict(zip(POLLUTANTS, (250.0, 0.2, 4.0, 40.0, 2.0, 6.0, 12.0, 3.0)))
DEFAULT_WEATHER = dict(zip(WEATHER_COLUMNS, (18.5, 17.0, 60, 1012, 2.5, 180, 40)))


def at(hours: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=hours)


def epoch_seconds(hours: float) -> int:
    return int(at(hours).timestamp())


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_feature_row(city: str, hours: float, aqi: int | None, **overrides) -> dict:
    timestamp = at(hours)
    key_fields = {
        "city_name": city,
        "timestamp": timestamp,
        "hour": timestamp.hour,
        "day": timestamp.day,
        "month": timestamp.month,
    }
    aqi_fields = {"dominant_pollutant": "pm2_5", "aqi": aqi, "aqi_change_rate": 0.0}
    return {
        **key_fields,
        **DEFAULT_WEATHER,
        **DEFAULT_POLLUTANTS,
        **aqi_fields,
        **overrides,
    }


def make_aqi_rows(city: str, aqi_by_hour: Mapping[float, int | None]) -> list[dict]:
    return [make_feature_row(city, hours, aqi) for hours, aqi in aqi_by_hour.items()]


def make_cyclic_series(
    city: str, hours: Iterable[float], mean_aqi: float, seed: int
) -> list[dict]:
    """Generate feature rows whose AQI follows a daily cycle around ``mean_aqi``, with a little Gaussian noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for hour in hours:
        aqi = round(mean_aqi + 40 * np.sin(2 * np.pi * hour / 24) + rng.normal(0, 4))
        readings = {
            name: round(value * rng.uniform(0.5, 3), 2)
            for name, value in DEFAULT_POLLUTANTS.items()
        }
        readings.update(
            temp=round(rng.normal(18, 5), 1),
            humidity=int(rng.integers(20, 90)),
            pm2_5=aqi / 2.7,
        )
        rows.append(
            make_feature_row(
                city, hour, aqi, aqi_change_rate=float(rng.integers(-9, 9)), **readings
            )
        )
    return rows


def weather_json(hours: float, **overrides) -> str:
    main = {
        name: DEFAULT_WEATHER[name]
        for name in ("temp", "feels_like", "humidity", "pressure")
    }
    body = {
        "dt": epoch_seconds(hours),
        "main": main,
        "wind": {"speed": 2.5, "deg": 180},
        "clouds": {"all": 40},
    }
    return json.dumps({**body, **overrides})


def pollution_json(*entries: tuple[float | None, Mapping | None]) -> str:
    records = [
        {"dt": None if hours is None else epoch_seconds(hours), "components": values}
        for hours, values in entries
    ]
    return json.dumps({"list": records})


def make_weather_history_json(hours: Iterable[float], **overrides) -> str:
    timestamps = [at(hour).strftime("%Y-%m-%dT%H:%M") for hour in hours]
    arrays = {
        name: [value] * len(timestamps)
        for name, value in zip(ARCHIVE_WEATHER_FIELDS, DEFAULT_WEATHER.values())
    }
    return json.dumps({"hourly": {"time": timestamps, **arrays, **overrides}})


def make_poll(
    poll_id: int, city: str, hours: float, pm2_5: float = 6.0, **overrides
) -> dict:
    responses = {
        "weather_json": weather_json(hours),
        "pollution_json": pollution_json((hours, {"pm2_5": pm2_5})),
    }
    return {
        "poll_id": poll_id,
        "city_name": city,
        "polled_at": at(hours + 0.01),
        **responses,
        **overrides,
    }


def make_archive_response(
    fetch_id: int, request_id: int | None, city: str, payload: str | None
) -> dict:
    return {
        "fetch_id": fetch_id,
        "request_id": request_id,
        "city_name": city,
        "fetched_at": START,
        "payload": payload,
    }


def make_backfill_request(
    request_id: int, city: str, start: str | None, end: str | None, requested_at=START
) -> dict:
    start_date, end_date = (
        day and datetime.date.fromisoformat(day) for day in (start, end)
    )
    dates = {
        "requested_at": requested_at,
        "start_date": start_date,
        "end_date": end_date,
    }
    return {"request_id": request_id, "city_name": city, **dates}


def write(
    write_id: int, city: str | None, hours: float, aqi: float | None, **overrides
) -> dict:
    return {
        "write_id": write_id,
        "written_at": START,
        **make_feature_row(city, hours, aqi, **overrides),
    }


def make_logged_forecast(
    forecast_id: int,
    city: str,
    model: str,
    hours: float,
    horizon: int,
    prediction: float | None,
) -> dict:
    forecast_fields = {
        "issued_at": at(hours),
        "horizon_hours": horizon,
        "predicted_aqi": prediction,
    }
    return {
        "forecast_id": forecast_id,
        "city_name": city,
        "model_name": model,
        **forecast_fields,
    }


def make_random_forest_nodes(
    split_ranges: Mapping[str, tuple[float, float]], trees: int, depth: int, seed: int
) -> list[dict]:
    """Generate nodes for unbalanced trees, sampling split features and thresholds from ``split_ranges``."""
    rng = np.random.default_rng(seed)
    nodes = []

    def build_subtree(tree_no: int, node_no: int, remaining_depth: int) -> int:
        node = {"tree_no": tree_no, "node_no": node_no}
        if remaining_depth == 0 or (node_no and rng.random() < 0.2):
            node.update(leaf_value=rng.uniform(20, 320), cover=int(rng.integers(1, 50)))
        else:
            feature = str(rng.choice(list(split_ranges)))
            left, right = 2 * node_no + 1, 2 * node_no + 2
            cover = build_subtree(tree_no, left, remaining_depth - 1) + build_subtree(
                tree_no, right, remaining_depth - 1
            )
            threshold = float(round(rng.uniform(*split_ranges[feature])))
            node.update(
                feature=feature,
                threshold=threshold,
                left_no=left,
                right_no=right,
                cover=cover,
            )
        nodes.append(node)
        return node["cover"]

    for tree_no in range(trees):
        build_subtree(tree_no, 0, depth)
    return nodes


def model_version(
    model_id: int, name: str, version: int, nodes: list | None = None, **overrides
) -> dict:
    return {
        "model_id": model_id,
        "name": name,
        "version": version,
        "registered_at": START,
        "nodes": nodes,
        **overrides,
    }
