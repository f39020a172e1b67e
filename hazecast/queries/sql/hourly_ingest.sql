-- uses: previous_hour_aqi
SELECT l.* EXCLUDE (poll_id), coalesce(aqi - previous_aqi, 0)::DOUBLE AS aqi_change_rate
FROM live_feature_rows l JOIN previous_hour_aqi USING (city_name, timestamp)
QUALIFY row_number() OVER (PARTITION BY city_name, timestamp ORDER BY poll_id DESC) = 1
