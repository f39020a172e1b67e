WITH parsed AS (
    SELECT fetch_id, request_id, city_name,
           unnest(from_json(try_cast(payload AS JSON) -> '$.hourly', '{"time": ["VARCHAR"],
               "temperature_2m": ["DOUBLE"], "apparent_temperature": ["DOUBLE"], "relative_humidity_2m": ["DOUBLE"],
               "surface_pressure": ["DOUBLE"], "wind_speed_10m": ["DOUBLE"], "wind_direction_10m": ["DOUBLE"],
               "cloud_cover": ["DOUBLE"]}'))
    FROM (SELECT DISTINCT * FROM weather_archive)
), listed AS (
    SELECT fetch_id, request_id, city_name, generate_subscripts(time, 1) - 1 AS entry_no,
           unnest(COLUMNS(* EXCLUDE (fetch_id, request_id, city_name)))
    FROM parsed
    WHERE len(COLUMNS(* EXCLUDE (fetch_id, request_id, city_name))) = len(time)
)
SELECT fetch_id, entry_no::INT AS entry_no, request_id, city_name,
       try_strptime(time, '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS timestamp,
       * EXCLUDE (fetch_id, entry_no, request_id, city_name, time)
FROM listed
WHERE strftime(try_strptime(time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = time
