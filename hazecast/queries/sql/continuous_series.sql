-- uses: interpolated_cells
SELECT city_name, timestamp, value AS aqi, coalesce(age > 0, false) AS is_filled
FROM interpolated_cells
WHERE name = 'aqi'
