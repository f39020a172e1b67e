-- uses: scored_forecasts
WITH dated AS (
    SELECT *, date_trunc('month', issued_at AT TIME ZONE 'UTC') AS month FROM scored_forecasts
), evidence AS (
    SELECT model_name, horizon_hours, month + INTERVAL 1 MONTH AS month, count(*) AS n,
           sum(d * e) / nullif(sum(d * d), 0) AS slope
    FROM dated
    WHERE date_trunc('month', target_at AT TIME ZONE 'UTC') = dated.month
    GROUP BY ALL
)
SELECT city_name, model_name, issued_at, horizon_hours, coalesce(n, 0) AS n_evidence,
       least(greatest(coalesce(slope, 0.5), 0), 1) AS weight, current_aqi + weight * d AS blended_aqi
FROM dated LEFT JOIN evidence USING (model_name, horizon_hours, month)
