-- uses: read_pollution_history
WITH times AS (
    SELECT city_name, count(*) AS copies, count(DISTINCT [co, no, no2, o3, so2, pm2_5, pm10, nh3]) AS variants
    FROM read_pollution_history
    GROUP BY city_name, timestamp
)
SELECT city_name, sum(copies)::BIGINT AS n_readings, count(*) AS n_timestamps,
       n_readings - n_timestamps AS n_duplicates, count(*) FILTER (variants > 1) AS n_conflicts
FROM times
GROUP BY city_name
