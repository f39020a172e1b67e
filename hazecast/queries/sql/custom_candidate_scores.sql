-- uses: city_splits
WITH train AS (
    SELECT * FROM city_splits WHERE horizon_hours = 72 AND split = 'train'
), overall AS (
    SELECT city_name, count(*) AS n_train, avg(aqi_target) AS mean, median(aqi_target) AS middle FROM train GROUP BY ALL
), hourly AS (
    SELECT city_name, hour, median(aqi_target) AS hour_middle FROM train GROUP BY ALL
), errors AS (
    SELECT city_name, n_train, aqi_target, unnest(['train_mean', 'hour_median']) AS candidate,
           unnest([mean, coalesce(hour_middle, middle)]) - aqi_target AS miss
    FROM city_splits JOIN overall USING (city_name) LEFT JOIN hourly USING (city_name, hour)
    WHERE horizon_hours = 72 AND split = 'test'
)
SELECT city_name, candidate, n_train, count(*) AS n_test, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN n_test = 1 THEN NULL
            WHEN count(DISTINCT aqi_target) = 1 THEN (mae = 0)::DOUBLE
            ELSE 1 - avg(miss ^ 2) / var_pop(aqi_target) END AS r2
FROM errors
GROUP BY city_name, candidate, n_train
