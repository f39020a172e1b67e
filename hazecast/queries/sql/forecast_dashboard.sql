-- uses: forecast_alerts
SELECT f.*, if(f.horizon_hours = 0, 'Now', '+' || f.horizon_hours || 'h') AS label, dominant_pollutant, rmse, mae, r2,
       a.city_name IS NOT NULL AS is_alert
FROM forecast_latest f
JOIN hourly_features h ON h.city_name = f.city_name AND h.timestamp = f.issued_at
LEFT JOIN model_versions ON name = 'aqi_random_forest_' || f.horizon_hours || 'h' AND version = model_version
LEFT JOIN forecast_alerts a ON a.city_name = f.city_name AND a.horizon_hours = f.horizon_hours
