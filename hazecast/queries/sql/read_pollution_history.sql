WITH parsed AS (
    SELECT fetch_id, request_id, city_name, json_extract(try_cast(payload AS JSON), '$.list[*]') AS entries
    FROM (SELECT DISTINCT * FROM pollution_archive)
), listed AS (
    SELECT fetch_id, request_id, city_name, generate_subscripts(entries, 1) - 1 AS entry_no, unnest(entries) AS entry
    FROM parsed
)
SELECT fetch_id, entry_no::INT AS entry_no, request_id, city_name,
       to_timestamp((entry ->> '$.dt')::BIGINT) AS timestamp,
       unnest(from_json(entry -> '$.components', '{"co": "DOUBLE", "no": "DOUBLE", "no2": "DOUBLE",
           "o3": "DOUBLE", "so2": "DOUBLE", "pm2_5": "DOUBLE", "pm10": "DOUBLE", "nh3": "DOUBLE"}'))
FROM listed
WHERE (entry ->> '$.dt') IS NOT NULL
