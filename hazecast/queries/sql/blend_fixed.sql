-- uses: scored_forecasts
WITH errors AS (
    SELECT model_name, horizon_hours, count(*) AS n,
           if(count(DISTINCT actual_aqi) > 1, var_pop(actual_aqi), NULL) AS variance,
           avg(e ^ 2) AS mse_persistence, avg(miss ^ 2) AS mse_model,
           avg((current_aqi + 0.5 * d - actual_aqi) ^ 2) AS mse_blend
    FROM scored_forecasts
    GROUP BY ALL
)
SELECT model_name, horizon_hours, n, sqrt(COLUMNS('mse_(.*)')) AS "rmse_\1",
       if(n > 1, coalesce(1 - COLUMNS('mse_(.*)') / variance, (COLUMNS('mse_(.*)') = 0)::DOUBLE), NULL) AS "r2_\1"
FROM errors
