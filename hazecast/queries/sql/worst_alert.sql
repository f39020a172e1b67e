-- uses: align_forecast, health_categories
WITH candidates AS (
    SELECT city_name, model_name, issued_at, 0 AS horizon_hours, current_aqi AS aqi FROM align_forecast
    UNION
    SELECT city_name, model_name, issued_at, horizon_hours, round_even(predicted_aqi, 0)::BIGINT FROM align_forecast
)
SELECT candidates.*, category, severity
FROM candidates JOIN health_categories ON aqi BETWEEN low AND high AND severity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name, model_name, issued_at ORDER BY severity_rank DESC, horizon_hours) = 1
