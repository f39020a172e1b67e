-- uses: stored_cells
SELECT column_name, count(value + aqi) AS n_pairs,
       CASE WHEN min(value + 0 * aqi) < max(value + 0 * aqi) AND min(aqi + 0 * value) < max(aqi + 0 * value)
            THEN corr(value, aqi) END AS correlation,
       row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name)::INT AS correlation_rank
FROM unnest(['temp', 'feels_like', 'humidity', 'pressure', 'wind_speed', 'wind_deg', 'clouds',
             'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3', 'aqi']) AS measures (column_name)
LEFT JOIN stored_cells USING (column_name)
LEFT JOIN hourly_features USING (city_name, timestamp)
GROUP BY column_name
