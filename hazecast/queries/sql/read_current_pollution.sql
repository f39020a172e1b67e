WITH parsed AS (
    SELECT poll_id, city_name, try_cast(pollution_json AS JSON) -> '$.list' AS entries
    FROM (SELECT DISTINCT * FROM live_polls)
)
SELECT poll_id, city_name, to_timestamp((entries ->> '$[0].dt')::BIGINT) AS measured_at,
       unnest(from_json(entries -> '$[0].components', '{"co": "DOUBLE", "no": "DOUBLE", "no2": "DOUBLE",
           "o3": "DOUBLE", "so2": "DOUBLE", "pm2_5": "DOUBLE", "pm10": "DOUBLE", "nh3": "DOUBLE"}'))
FROM parsed
WHERE json_array_length(entries) > 0
