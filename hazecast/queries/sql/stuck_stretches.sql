-- uses: hourly_grid
WITH marked AS (
    SELECT *, (aqi = lag(aqi) OVER (PARTITION BY city_name ORDER BY timestamp)) IS NOT TRUE AS is_start FROM hourly_grid
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY city_name ORDER BY timestamp) AS stretch FROM marked
)
SELECT city_name, min(timestamp) AS start_at, max(timestamp) AS end_at, count(*) AS n_hours, aqi
FROM numbered
GROUP BY city_name, stretch, aqi
HAVING n_hours >= 6
