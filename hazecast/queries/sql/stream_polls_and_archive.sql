-- uses: hourly_ingest
SELECT *
FROM hourly_ingest
JOIN (SELECT city_name, timestamp, max(poll_id) AS poll_id FROM live_feature_rows GROUP BY ALL)
    USING (city_name, timestamp)
JOIN previous_hour_aqi USING (city_name, timestamp)
