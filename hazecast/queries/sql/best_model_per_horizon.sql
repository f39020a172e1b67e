-- uses: regression_metrics
SELECT city_name, horizon_hours, model_name, n, r2,
       if(count(DISTINCT actual_aqi) = 1, (max(abs(e)) = 0)::DOUBLE, 1 - avg(e ^ 2) / var_pop(actual_aqi))
           AS persistence_r2,
       r2 > persistence_r2 AS beats_persistence
FROM scored_forecasts JOIN regression_metrics USING (city_name, model_name, horizon_hours)
WHERE r2 IS NOT NULL
GROUP BY city_name, horizon_hours, model_name, n, r2
QUALIFY row_number() OVER (PARTITION BY city_name, horizon_hours ORDER BY r2 DESC, model_name) = 1
