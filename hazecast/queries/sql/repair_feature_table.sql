WITH winners AS (
    SELECT * EXCLUDE (timestamp, hour, day, month, aqi_change_rate, on_hour), on_hour AS timestamp,
           timestamp AS source_at, count(*) OVER same_hour AS n_merged
    FROM (SELECT *, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS on_hour
          FROM hourly_features) f
    WINDOW same_hour AS (PARTITION BY city_name, on_hour)
    QUALIFY f.timestamp = max(f.timestamp) OVER same_hour
)
SELECT w.city_name, w.timestamp, unnest(date_part(['hour', 'day', 'month'], w.timestamp AT TIME ZONE 'UTC')),
       w.* EXCLUDE (city_name, timestamp, source_at, n_merged),
       coalesce(w.aqi - earlier.aqi, 0)::DOUBLE AS aqi_change_rate, w.source_at, w.n_merged
FROM winners w
LEFT JOIN winners earlier ON earlier.city_name = w.city_name AND earlier.timestamp = w.timestamp - to_hours(1)
