-- uses: city_splits
SELECT city_name, horizon_hours, count(*) AS n_test, sqrt(avg(aqi_delta ^ 2)) AS rmse, avg(abs(aqi_delta)) AS mae,
       CASE WHEN n_test = 1 THEN NULL
            WHEN count(DISTINCT aqi_target) = 1 THEN (mae = 0)::DOUBLE
            ELSE 1 - avg(aqi_delta ^ 2) / var_pop(aqi_target) END AS r2
FROM city_splits
WHERE split = 'test'
GROUP BY city_name, horizon_hours
