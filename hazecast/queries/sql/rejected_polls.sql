-- uses: live_feature_rows
SELECT DISTINCT p.poll_id, p.city_name, polled_at,
       CASE WHEN json_type(try_cast(weather_json AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_weather'
            WHEN w.poll_id IS NULL THEN 'weather_without_time'
            WHEN json_type(try_cast(pollution_json AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_pollution'
            WHEN c.poll_id IS NULL THEN 'no_pollution_entries'
            WHEN temp + feels_like + humidity + pressure + wind_speed + clouds IS NULL THEN 'incomplete_weather'
            ELSE 'nothing_to_score' END AS problem
FROM live_polls p
LEFT JOIN read_current_weather w ON w.poll_id = p.poll_id
LEFT JOIN read_current_pollution c ON c.poll_id = p.poll_id
WHERE p.poll_id NOT IN (SELECT poll_id FROM live_feature_rows)
