WITH readings AS (
    SELECT city_name, hour(timestamp AT TIME ZONE 'UTC')::INT AS hour, aqi FROM hourly_features WHERE aqi IS NOT NULL
), boxes AS (
    SELECT city_name, hour, count(*) AS n,
           quantile_cont(aqi, 0.25) AS q1, quantile_cont(aqi, 0.5) AS median, quantile_cont(aqi, 0.75) AS q3
    FROM readings
    GROUP BY ALL
)
SELECT city_name, hour, n, q1, median, q3,
       least(q1, min(aqi) FILTER (aqi >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(aqi) FILTER (aqi <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (aqi NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM readings JOIN boxes USING (city_name, hour)
GROUP BY city_name, hour, n, q1, median, q3
