-- uses: scored_forecasts
SELECT city_name, model_name, horizon_hours, count(*) AS n, avg(miss) AS bias,
       sqrt(avg(miss ^ 2) FILTER (half = 1)) AS rmse_first, sqrt(avg(miss ^ 2) FILTER (half = 2)) AS rmse_second
FROM scored_forecasts
GROUP BY ALL
