WITH winners AS (
    SELECT city_name, model_name, issued_at, horizon_hours, issued_at + to_hours(horizon_hours) AS target_at,
           if(isfinite(predicted_aqi), predicted_aqi, NULL) AS predicted_aqi
    FROM forecast_log
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city_name, model_name, issued_at, horizon_hours ORDER BY forecast_id DESC
    )
)
SELECT w.*, issued.aqi AS current_aqi, due.aqi AS actual_aqi,
       predicted_aqi + issued.aqi + due.aqi IS NOT NULL AS is_scored
FROM winners w
LEFT JOIN hourly_features issued ON issued.city_name = w.city_name AND issued.timestamp = issued_at
LEFT JOIN hourly_features due ON due.city_name = w.city_name AND due.timestamp = target_at
