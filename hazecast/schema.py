"""Column groups and explicit schemas for all tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES_KEY = ("city_name",)
PRIMARY_KEY = (*SERIES_KEY, "timestamp")

CALENDAR_COLUMNS = ("hour", "day", "month")
WEATHER_COLUMNS = (
    "temp",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "clouds",
)
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
MEASURE_COLUMNS = (*WEATHER_COLUMNS, *POLLUTANTS, "aqi")
READING_COLUMNS = (*MEASURE_COLUMNS, "aqi_change_rate")
INTEGER_COLUMNS = (
    *CALENDAR_COLUMNS,
    "humidity",
    "pressure",
    "wind_deg",
    "clouds",
    "aqi",
)

SCORED_COLUMNS = (
    *PRIMARY_KEY,
    *CALENDAR_COLUMNS,
    *WEATHER_COLUMNS,
    *POLLUTANTS,
    "dominant_pollutant",
    "aqi",
)
FEATURE_TABLE_COLUMNS = (*SCORED_COLUMNS, "aqi_change_rate")

HORIZONS = (24, 48, 72)
DEFAULT_HORIZON = 72


def _build_struct_type(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_feature_types(integer_column_type: DataType) -> dict[str, DataType]:
    type_overrides = {
        "city_name": StringType(),
        "timestamp": TimestampType(),
        "dominant_pollutant": StringType(),
    }
    type_overrides.update(dict.fromkeys(INTEGER_COLUMNS, integer_column_type))
    return {
        name: type_overrides.get(name, DoubleType()) for name in FEATURE_TABLE_COLUMNS
    }


HOURLY_FEATURES_SCHEMA = _build_struct_type(**_get_feature_types(LongType()))

LEGACY_FEATURES_SCHEMA = StructType(
    [
        field
        for field in HOURLY_FEATURES_SCHEMA
        if field.name not in (*CALENDAR_COLUMNS, "aqi_change_rate")
    ]
)

REPAIRED_FEATURES_SCHEMA = _build_struct_type(
    **_get_feature_types(LongType()), source_at=TimestampType(), n_merged=LongType()
)

FEATURE_WRITES_SCHEMA = _build_struct_type(
    write_id=LongType(), written_at=TimestampType(), **_get_feature_types(DoubleType())
)

LIVE_POLLS_SCHEMA = _build_struct_type(
    poll_id=LongType(),
    city_name=StringType(),
    polled_at=TimestampType(),
    weather_json=StringType(),
    pollution_json=StringType(),
)

BACKFILL_REQUESTS_SCHEMA = _build_struct_type(
    request_id=LongType(),
    city_name=StringType(),
    requested_at=TimestampType(),
    start_date=DateType(),
    end_date=DateType(),
)

ARCHIVE_SCHEMA = _build_struct_type(
    fetch_id=LongType(),
    request_id=LongType(),
    city_name=StringType(),
    fetched_at=TimestampType(),
    payload=StringType(),
)

FORECAST_LOG_SCHEMA = _build_struct_type(
    forecast_id=LongType(),
    city_name=StringType(),
    model_name=StringType(),
    issued_at=TimestampType(),
    horizon_hours=IntegerType(),
    predicted_aqi=DoubleType(),
)

TREE_NODE_SCHEMA = _build_struct_type(
    tree_no=IntegerType(),
    node_no=IntegerType(),
    feature=StringType(),
    threshold=DoubleType(),
    left_no=IntegerType(),
    right_no=IntegerType(),
    leaf_value=DoubleType(),
    cover=LongType(),
)

MODEL_VERSIONS_SCHEMA = _build_struct_type(
    model_id=LongType(),
    name=StringType(),
    version=LongType(),
    horizon_hours=IntegerType(),
    registered_at=TimestampType(),
    rmse=DoubleType(),
    mae=DoubleType(),
    r2=DoubleType(),
    features=ArrayType(StringType()),
    description=StringType(),
    input_example=StringType(),
    nodes=ArrayType(TREE_NODE_SCHEMA),
)
