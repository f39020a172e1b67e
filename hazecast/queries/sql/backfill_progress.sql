-- uses: month_ranges, join_pollution_weather
WITH arrived AS (
    SELECT 'pollution' AS kind, request_id, city_name, epoch(timestamp) AS seconds FROM read_pollution_history
    UNION SELECT 'weather', request_id, city_name, epoch(timestamp) FROM clean_weather_hours
    UNION SELECT 'joined', request_id, city_name, epoch(timestamp) FROM join_pollution_weather
)
SELECT m.request_id, chunk_no, m.city_name, chunk_start, chunk_end,
       24 * (chunk_end - chunk_start + 1) AS expected_hours,
       count(*) FILTER (kind = 'pollution') AS pollution_hours,
       count(*) FILTER (kind = 'weather') AS weather_hours,
       count(*) FILTER (kind = 'joined') AS joined_hours,
       count(*) FILTER (kind = 'joined') = 0 AS needs_fetch
FROM month_ranges m
LEFT JOIN arrived a ON a.request_id = m.request_id AND a.city_name = m.city_name
    AND seconds BETWEEN start_epoch AND end_epoch AND seconds % 3600 = 0
GROUP BY ALL
