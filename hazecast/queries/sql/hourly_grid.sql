-- uses: grid_rows
SELECT city_name, timestamp, is_observed, aqi FROM grid_rows
