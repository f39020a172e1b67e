-- uses: city_splits
SELECT city_name, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       avg(aqi) FILTER (split = 'train') AS mean_train, stddev_samp(aqi) FILTER (split = 'train') AS std_train,
       avg(aqi) FILTER (split = 'test') AS mean_test, stddev_samp(aqi) FILTER (split = 'test') AS std_test,
       mean_test / nullif(mean_train, 0) - 1 AS relative_change
FROM city_splits
WHERE horizon_hours = 72
GROUP BY city_name
HAVING n_train > 0
