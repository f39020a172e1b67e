-- uses: interpolate_limited
SELECT city_name, timestamp,
       lag(aqi, 1) OVER series AS aqi_lag_1, lag(aqi, 2) OVER series AS aqi_lag_2,
       lag(aqi, 3) OVER series AS aqi_lag_3, lag(aqi, 6) OVER series AS aqi_lag_6,
       lag(aqi, 12) OVER series AS aqi_lag_12, lag(aqi, 24) OVER series AS aqi_lag_24,
       if(count(aqi) OVER past_3 = 3, avg(aqi) OVER past_3, NULL) AS aqi_rmean_3,
       if(count(aqi) OVER past_3 = 3, stddev_samp(aqi) OVER past_3, NULL) AS aqi_rstd_3,
       if(count(aqi) OVER past_24 = 24, avg(aqi) OVER past_24, NULL) AS aqi_rmean_24,
       if(count(aqi) OVER past_24 = 24, stddev_samp(aqi) OVER past_24, NULL) AS aqi_rstd_24,
       if(count(aqi) OVER past_72 = 72, avg(aqi) OVER past_72, NULL) AS aqi_rmean_72,
       if(count(aqi) OVER past_72 = 72, stddev_samp(aqi) OVER past_72, NULL) AS aqi_rstd_72
FROM interpolate_limited
WINDOW series AS (PARTITION BY city_name ORDER BY timestamp),
       past_3 AS (PARTITION BY city_name ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       past_24 AS (PARTITION BY city_name ORDER BY timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       past_72 AS (PARTITION BY city_name ORDER BY timestamp ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING)
