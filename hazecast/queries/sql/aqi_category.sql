-- uses: health_categories
SELECT city_name, timestamp, aqi, category, severity, color, severity_rank
FROM hourly_features LEFT JOIN health_categories ON aqi BETWEEN low AND high
