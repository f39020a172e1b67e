-- uses: live_feature_rows, compute_aqi
SELECT h.city_name, h.timestamp, fetch_id, a.aqi AS previous_aqi
FROM (SELECT DISTINCT city_name, timestamp FROM live_feature_rows) h
LEFT JOIN compute_aqi a ON a.city_name = h.city_name AND epoch(a.timestamp) = epoch(h.timestamp) - 3600
QUALIFY row_number() OVER (PARTITION BY h.city_name, h.timestamp ORDER BY fetch_id, entry_no) = 1
