-- uses: live_feature_rows, on_hour_rows
SELECT p.city_name, count(*) AS n_polls, count(*) FILTER (l.poll_id IS NULL) AS n_rejected,
       count(DISTINCT l.timestamp) AS polled_hours,
       count(DISTINCT l.timestamp) FILTER (f.timestamp IS NULL) AS unstored_hours,
       max(l.timestamp) AS newest_polled, newest_stored,
       ((epoch(newest_polled) - epoch(newest_stored)) / 3600)::BIGINT AS lag_hours
FROM (SELECT DISTINCT poll_id, city_name FROM live_polls) p
LEFT JOIN (SELECT city_name, max(timestamp) AS newest_stored FROM on_hour_rows GROUP BY ALL) USING (city_name)
LEFT JOIN live_feature_rows l ON l.poll_id = p.poll_id
LEFT JOIN hourly_features f ON f.city_name = l.city_name AND f.timestamp = l.timestamp
GROUP BY p.city_name, newest_stored
