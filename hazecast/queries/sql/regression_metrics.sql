-- uses: scored_forecasts
SELECT city_name, model_name, horizon_hours, count(*) AS n, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN n = 1 THEN NULL
            WHEN count(DISTINCT actual_aqi) = 1 THEN (mae = 0)::DOUBLE
            ELSE 1 - avg(miss ^ 2) / var_pop(actual_aqi) END AS r2
FROM scored_forecasts
GROUP BY city_name, model_name, horizon_hours
