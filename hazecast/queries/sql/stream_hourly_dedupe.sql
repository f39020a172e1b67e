-- uses: live_feature_rows
SELECT city_name, timestamp, poll_id, min(poll_id) OVER city_hour AS first_poll_id, polled_at, aqi, dominant_pollutant
FROM live_feature_rows JOIN (SELECT DISTINCT poll_id, polled_at FROM live_polls) USING (poll_id)
WINDOW city_hour AS (PARTITION BY city_name, timestamp)
QUALIFY poll_id = max(poll_id) OVER city_hour
