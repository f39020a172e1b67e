-- uses: read_weather_history
WITH firsts AS (
    SELECT request_id, city_name, timestamp, temperature_2m AS temp, apparent_temperature AS feels_like,
           round_even(relative_humidity_2m, 0)::BIGINT AS humidity,
           round_even(surface_pressure, 0)::BIGINT AS pressure,
           wind_speed_10m AS wind_speed,
           round_even(wind_direction_10m, 0)::BIGINT AS wind_deg,
           round_even(cloud_cover, 0)::BIGINT AS clouds
    FROM read_weather_history
    QUALIFY row_number() OVER (PARTITION BY request_id, city_name, timestamp ORDER BY fetch_id, entry_no) = 1
)
SELECT * FROM firsts WHERE COLUMNS(*) IS NOT NULL
