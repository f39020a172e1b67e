WITH parsed AS (
    SELECT poll_id, city_name, try_cast(weather_json AS JSON) AS body
    FROM (SELECT DISTINCT * FROM live_polls)
)
SELECT poll_id, city_name,
       to_timestamp((body ->> '$.dt')::BIGINT) AS observed_at,
       to_timestamp(floor((body ->> '$.dt')::BIGINT / 3600) * 3600) AS timestamp,
       (body ->> '$.main.temp')::DOUBLE AS temp,
       (body ->> '$.main.feels_like')::DOUBLE AS feels_like,
       (body ->> '$.main.humidity')::BIGINT AS humidity,
       (body ->> '$.main.pressure')::BIGINT AS pressure,
       (body ->> '$.wind.speed')::DOUBLE AS wind_speed,
       coalesce((body ->> '$.wind.deg')::BIGINT, 0) AS wind_deg,
       (body ->> '$.clouds.all')::BIGINT AS clouds
FROM parsed
WHERE (body ->> '$.dt') IS NOT NULL
