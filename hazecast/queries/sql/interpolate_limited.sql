-- uses: interpolated_cells
SELECT * EXCLUDE (is_observed), NOT is_observed AS is_imputed
FROM (
    PIVOT (SELECT * EXCLUDE (age) REPLACE (if(age <= 6, value, NULL) AS value) FROM interpolated_cells)
    ON name IN ('temp', 'feels_like', 'humidity', 'pressure', 'wind_speed', 'wind_deg', 'clouds',
                'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3', 'aqi', 'aqi_change_rate')
    USING max(value)
)
