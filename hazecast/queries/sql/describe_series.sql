SELECT city_name, count(aqi) AS n, avg(aqi) AS mean_aqi, stddev_samp(aqi) AS std_aqi, min(aqi) AS min_aqi,
       quantile_cont(aqi, 0.25) AS q1, quantile_cont(aqi, 0.5) AS median, quantile_cont(aqi, 0.75) AS q3,
       max(aqi) AS max_aqi
FROM hourly_features
GROUP BY city_name
