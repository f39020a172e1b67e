-- uses: join_pollution_weather, month_ranges, compute_aqi
WITH scores AS (
    SELECT request_id, r.city_name, r.timestamp, dominant_pollutant, aqi
    FROM read_pollution_history r JOIN compute_aqi USING (fetch_id, entry_no)
    QUALIFY row_number() OVER (PARTITION BY request_id, r.city_name, r.timestamp ORDER BY fetch_id, entry_no) = 1
), winners AS (
    SELECT j.*, dominant_pollutant, aqi
    FROM join_pollution_weather j
    JOIN scores USING (request_id, city_name, timestamp)
    JOIN month_ranges USING (request_id, city_name)
    WHERE epoch(timestamp) BETWEEN start_epoch AND end_epoch AND aqi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_name, timestamp ORDER BY request_id DESC) = 1
)
SELECT w.city_name, w.timestamp, unnest(date_part(['hour', 'day', 'month'], w.timestamp AT TIME ZONE 'UTC')),
       w.* EXCLUDE (request_id, city_name, timestamp), coalesce(w.aqi - earlier.aqi, 0)::DOUBLE AS aqi_change_rate
FROM winners w
LEFT JOIN winners earlier ON earlier.city_name = w.city_name AND epoch(earlier.timestamp) = epoch(w.timestamp) - 3600
