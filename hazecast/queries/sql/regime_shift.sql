WITH years AS (
    SELECT city_name, year(timestamp AT TIME ZONE 'UTC')::INT AS year,
           count(*) AS n, avg(aqi) AS mean_aqi, stddev_samp(aqi) AS std_aqi
    FROM hourly_features
    WHERE aqi IS NOT NULL
    GROUP BY ALL
)
SELECT *, mean_aqi / nullif(first(mean_aqi) OVER (PARTITION BY city_name ORDER BY year), 0) - 1 AS change_from_first
FROM years
