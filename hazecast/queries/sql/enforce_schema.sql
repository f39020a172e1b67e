WITH typed AS (
    SELECT DISTINCT write_id, city_name, timestamp, dominant_pollutant,
           try_cast(trunc(COLUMNS('^(hour|day|month|humidity|pressure|wind_deg|clouds|aqi)$')) AS BIGINT) AS "\1",
           list_filter(
               [COLUMNS('^(temp|feels_like|wind_speed|co|no|no2|o3|so2|pm2_5|pm10|nh3|aqi_change_rate)$')],
               lambda number: isfinite(number)
           )[1] AS "\1"
    FROM feature_writes
)
SELECT write_id, city_name, timestamp, hour, day, month,
       temp, feels_like, humidity, pressure, wind_speed, wind_deg, clouds,
       co, no, no2, o3, so2, pm2_5, pm10, nh3, dominant_pollutant, aqi, aqi_change_rate
FROM typed
WHERE COLUMNS('^(city_name|timestamp|hour|day|month|humidity|pressure|wind_deg|clouds|aqi)$') IS NOT NULL
