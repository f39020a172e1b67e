-- uses: grid_rows
SELECT city_name, timestamp, min(timestamp) OVER gap AS gap_start, count(*) OVER gap AS gap_hours
FROM (SELECT *, count(*) FILTER (is_observed) OVER (PARTITION BY city_name ORDER BY slot) AS seen FROM grid_rows)
WHERE NOT is_observed
WINDOW gap AS (PARTITION BY city_name, seen)
