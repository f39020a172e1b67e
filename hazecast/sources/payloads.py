"""Parse the JSON responses of the weather and pollution providers into typed rows.

Every parser adds a ``problem`` column: null for a valid row, otherwise the rejection reason.
Use ``filter_valid`` and ``filter_rejected`` to separate the two. The ``response`` column holds the
raw text of a rejected response, for the quarantine table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.schema import POLLUTANTS, WEATHER_COLUMNS

# The weather archive's field names, in the same order as the corresponding live weather columns.
ARCHIVE_WEATHER_FIELDS = (
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "cloud_cover",
)

CURRENT_WEATHER_SCHEMA = """struct<
    dt: bigint,
    main: struct<temp: double, feels_like: double, humidity: bigint, pressure: bigint>,
    wind: struct<speed: double, deg: bigint>,
    clouds: struct<`all`: bigint>>"""
_COMPONENT_FIELDS_DDL = ", ".join(f"`{name}`: double" for name in POLLUTANTS)
POLLUTION_SCHEMA = f"struct<list: array<struct<dt: bigint, components: struct<{_COMPONENT_FIELDS_DDL}>>>>"
_ARCHIVE_ARRAYS_DDL = ", ".join(
    f"{name}: array<double>" for name in ARCHIVE_WEATHER_FIELDS
)
WEATHER_HISTORY_SCHEMA = (
    f"struct<hourly: struct<`time`: array<string>, {_ARCHIVE_ARRAYS_DDL}>>"
)

ARCHIVE_ENTRY_COLUMNS = ("fetch_id", "entry_no", "request_id", "city_name", "timestamp")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ARCHIVE_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def filter_valid(df: DataFrame) -> DataFrame:
    """Return a parser's valid rows without the rejection columns."""
    return df.filter("problem IS NULL").drop("problem", "response")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter("problem IS NOT NULL")


def _parse_json_column(
    df: DataFrame, json_col: str, schema_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, which is null unless the input is exactly one complete object.

    ``from_json`` stops reading after the first value, so it would accept trailing garbage. The input
    is therefore wrapped in an envelope that ends with a sentinel, ``_seal``. The sentinel is the input's
    own MD5 digest, so the input cannot forge it to close the envelope early. Passing the result through
    a generator blocks predicate pushdown, which would make each later filter parse the JSON again.
    """
    envelope = F.concat(
        F.lit("[["), json_col, F.lit('],[{"_seal":"'), F.md5(json_col), F.lit('"}]]')
    )
    parsed = F.from_json(
        envelope,
        f"array<array<{schema_ddl.removesuffix('>')}, _seal: string>>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_envelope = f"size(_envelope) = 2 AND size(_envelope[0]) = 1 AND get(_envelope[1], 0)._seal = md5({json_col})"
    body = F.expr(f"IF({is_valid_envelope}, _envelope[0][0], NULL)")
    return (
        df.withColumn("_envelope", F.explode_outer(F.array(parsed)))
        .withColumn(output_col, body)
        .drop("_envelope")
    )


def with_current_weather(polls_df: DataFrame) -> DataFrame:
    """Add ``observed_at``, ``timestamp`` (truncated to the hour), the weather columns and ``weather_problem``."""
    observed_at = clock.epoch_to_timestamp("_weather.dt")
    columns = {
        "observed_at": observed_at,
        "timestamp": clock.floor_to_hour(observed_at),
        **{
            name: F.expr(f"_weather.main.{name}")
            for name in ("temp", "feels_like", "humidity", "pressure")
        },
        "wind_speed": F.expr("_weather.wind.speed"),
        # The provider omits the wind direction in calm conditions.
        "wind_deg": F.expr("coalesce(_weather.wind.deg, 0)"),
        "clouds": F.expr("_weather.clouds.`all`"),
        "weather_problem": F.when(F.isnull("_weather"), "unreadable_weather").when(
            observed_at.isNull(), "weather_without_time"
        ),
    }
    return (
        _parse_json_column(polls_df, "weather_json", CURRENT_WEATHER_SCHEMA, "_weather")
        .withColumns(columns)
        .drop("_weather")
    )


def with_current_pollution(polls_df: DataFrame) -> DataFrame:
    """Add ``measured_at``, the pollutant columns and ``pollution_problem`` from the first list entry."""
    first_entry = "get(_pollution.list, 0)"
    columns = {
        "measured_at": clock.epoch_to_timestamp(F.expr(f"{first_entry}.dt")),
        **{name: F.expr(f"{first_entry}.components.`{name}`") for name in POLLUTANTS},
        "pollution_problem": _pollution_rejection_reason(),
    }
    return (
        _parse_json_column(polls_df, "pollution_json", POLLUTION_SCHEMA, "_pollution")
        .withColumns(columns)
        .drop("_pollution")
    )


def _pollution_rejection_reason() -> Column:
    return F.expr("""
        CASE WHEN _pollution IS NULL THEN 'unreadable_pollution'
             WHEN _pollution.list IS NULL OR size(_pollution.list) = 0 THEN 'no_pollution_entries'
        END""")


def parse_current_weather(polls_df: DataFrame) -> DataFrame:
    """Flatten the weather responses into one row per poll."""
    parsed_df = with_current_weather(polls_df).withColumnRenamed(
        "weather_problem", "problem"
    )
    return parsed_df.select(
        "poll_id",
        "city_name",
        "observed_at",
        "timestamp",
        *WEATHER_COLUMNS,
        *_rejection_columns("weather_json"),
    )


def parse_current_pollution(polls_df: DataFrame) -> DataFrame:
    """Flatten the pollution responses into one row of pollutant concentrations per poll."""
    parsed_df = with_current_pollution(polls_df).withColumnRenamed(
        "pollution_problem", "problem"
    )
    return parsed_df.select(
        "poll_id",
        "city_name",
        "measured_at",
        *POLLUTANTS,
        *_rejection_columns("pollution_json"),
    )


def _rejection_columns(json_col: str) -> list[Column]:
    return [
        F.expr("problem"),
        F.expr(f"IF(problem IS NULL, NULL, {json_col}) AS response"),
    ]


def pollution_history(archive_df: DataFrame) -> DataFrame:
    """Explode each archive response into one row per list entry, or a single rejected row if it is invalid."""
    responses_df = _parse_json_column(
        archive_df, "payload", POLLUTION_SCHEMA, "_pollution"
    ).withColumn("problem", _pollution_rejection_reason())
    entries_df = _explode_entries(
        responses_df, F.col("_pollution.list"), clock.epoch_to_timestamp("_entry.dt")
    )
    return entries_df.select(
        *ARCHIVE_ENTRY_COLUMNS, "_entry.components.*", "problem", "response"
    )


def weather_history(archive_df: DataFrame) -> DataFrame:
    """Explode each response's parallel arrays into one row per index, or a single rejected row if it is invalid.

    Arrays of unequal length cannot be aligned with the timestamps, so the whole response is rejected.
    """
    array_cols = [
        f"_weather.hourly.`{name}`" for name in ("time", *ARCHIVE_WEATHER_FIELDS)
    ]
    lengths_match = " AND ".join(
        f"array_size({array_col}) = array_size({array_cols[0]})"
        for array_col in array_cols[1:]
    )
    rejection_reason = F.expr(f"""
        CASE WHEN _weather IS NULL THEN 'unreadable_weather'
             WHEN coalesce(array_size({array_cols[0]}), 0) = 0 THEN 'no_weather_hours'
             WHEN ({lengths_match}) IS NOT TRUE THEN 'ragged_weather_arrays'
        END""")
    responses_df = _parse_json_column(
        archive_df, "payload", WEATHER_HISTORY_SCHEMA, "_weather"
    ).withColumn("problem", rejection_reason)
    raw_time = F.col("_entry.time")
    timestamp = F.when(
        raw_time.rlike(_ARCHIVE_TIME_PATTERN),
        F.concat(raw_time, F.lit(":00Z")).try_cast("timestamp"),
    )
    entries_df = _explode_entries(responses_df, F.arrays_zip(*array_cols), timestamp)
    return entries_df.select(
        *ARCHIVE_ENTRY_COLUMNS,
        *[f"_entry.{name}" for name in ARCHIVE_WEATHER_FIELDS],
        "problem",
        "response",
    )


def _explode_entries(
    responses_df: DataFrame, entries: Column, timestamp: Column
) -> DataFrame:
    """Explode the entries of valid responses into ``_entry`` and reject entries without a timestamp."""
    exploded = F.posexplode_outer(F.when(F.isnull("problem"), entries)).alias(
        "entry_no", "_entry"
    )
    return (
        responses_df.select("*", _rejection_columns("payload")[1])
        .select("fetch_id", "request_id", "city_name", "problem", "response", exploded)
        .withColumn("timestamp", timestamp)
        .withColumn(
            "problem",
            F.expr(
                "coalesce(problem, IF(timestamp IS NULL, 'entry_without_time', NULL))"
            ),
        )
    )
