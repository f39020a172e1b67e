-- uses: scored_forecasts
WITH weights AS (
    SELECT city_name, model_name, horizon_hours, half, count(*) AS n,
           least(greatest(coalesce(sum(d * e) / nullif(sum(d * d), 0), 0.5), 0), 1) AS weight
    FROM scored_forecasts
    GROUP BY ALL
)
SELECT city_name, model_name, horizon_hours, chosen.n AS n_validation, hindsight.n AS n_test,
       chosen.weight, hindsight.weight AS test_weight,
       sqrt(avg((chosen.weight * d - e) ^ 2)) AS rmse_blend, sqrt(avg(e ^ 2)) AS rmse_persistence
FROM scored_forecasts s
JOIN weights chosen USING (city_name, model_name, horizon_hours)
JOIN weights hindsight USING (city_name, model_name, horizon_hours)
WHERE s.half = 2 AND chosen.half = 1 AND hindsight.half = 2
GROUP BY ALL
