-- uses: model_inputs
-- The training frames of all three horizons.
SELECT horizon_hours, f.* EXCLUDE (horizon_hours, is_imputed),
       later.aqi AS aqi_target, later.aqi - f.aqi AS aqi_delta, f.is_imputed
FROM (SELECT *, unnest([24, 48, 72]) AS horizon_hours FROM model_inputs WHERE COLUMNS(*) IS NOT NULL) f
JOIN model_inputs later ON later.city_name = f.city_name AND later.timestamp = f.timestamp + to_hours(horizon_hours)
WHERE later.aqi IS NOT NULL
