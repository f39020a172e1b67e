SELECT city_name, timestamp, unnest(date_part(['hour', 'day', 'month'], timestamp AT TIME ZONE 'UTC')),
       * EXCLUDE (city_name, timestamp),
       coalesce(
           CASE WHEN epoch_us(timestamp) - epoch_us(lag(timestamp) OVER series) = 3600000000
                THEN aqi - lag(aqi) OVER series END,
           0
       )::DOUBLE AS aqi_change_rate
FROM legacy_features
WINDOW series AS (PARTITION BY city_name ORDER BY timestamp)
