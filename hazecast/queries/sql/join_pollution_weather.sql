-- uses: read_pollution_history, clean_weather_hours
WITH firsts AS (
    SELECT * EXCLUDE (fetch_id, entry_no)
    FROM read_pollution_history
    QUALIFY row_number() OVER (PARTITION BY request_id, city_name, timestamp ORDER BY fetch_id, entry_no) = 1
)
SELECT * FROM clean_weather_hours JOIN firsts USING (request_id, city_name, timestamp)
