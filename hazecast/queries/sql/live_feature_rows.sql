-- uses: read_current_weather, read_current_pollution, index_scale
WITH scored AS (
    SELECT poll_id, first(s.pollutant ORDER BY s.sub_index DESC, s.tie_order) AS dominant_pollutant,
           max(s.sub_index) AS aqi
    FROM (UNPIVOT read_current_pollution ON co, no2, o3, so2, pm2_5, pm10 INTO NAME pollutant VALUE c) r
    JOIN index_scale u ON u.pollutant = r.pollutant AND u.step = 0
    JOIN index_scale s ON s.pollutant = r.pollutant
        AND s.step = floor(least(greatest(c * u.volume / u.mass / u.divisor, 0), u.top) * u.steps)
    GROUP BY ALL
)
SELECT poll_id, city_name, timestamp, unnest(date_part(['hour', 'day', 'month'], timestamp AT TIME ZONE 'UTC')),
       * EXCLUDE (poll_id, city_name, timestamp, observed_at, measured_at)
FROM (SELECT * FROM read_current_weather WHERE COLUMNS(*) IS NOT NULL)
JOIN read_current_pollution USING (poll_id, city_name)
JOIN scored USING (poll_id)
