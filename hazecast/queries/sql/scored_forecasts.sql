-- uses: align_forecast
-- d is the predicted change and e the actual one.
SELECT *, predicted_aqi - actual_aqi AS miss, predicted_aqi - current_aqi AS d, actual_aqi - current_aqi AS e,
       ntile(2) OVER (PARTITION BY city_name, model_name, horizon_hours ORDER BY issued_at) AS half
FROM align_forecast
WHERE is_scored
